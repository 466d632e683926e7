"""Convert feature tables into model training data."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from cardloom.functions.text import quoted
from cardloom.operators.encoding import Vocabulary
from cardloom.operators.imputation import MedianImputer
from cardloom.operators.quantiles import Summary
from cardloom.operators.reshape import replace_columns
from cardloom.operators.tasks import Result, run_concurrently
from cardloom.sources.filesystem import Folder
from cardloom.sources.scratch import freeze, new_scratch_path


@dataclass(frozen=True)
class InputEncoder:
    """Fitted preprocessing state: medians and scales for numeric features, and codes for categorical features."""

    key: str
    fill: MedianImputer
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        categorical: Sequence[str],
        continuous: Sequence[str],
    ) -> InputEncoder:
        """Fit the imputer and vocabulary on ``df``, a materialized table of training rows."""
        fit_tasks = [
            partial(MedianImputer.fit, df, continuous),
            partial(Vocabulary.fit, df, categorical),
        ]
        return cls(key, *run_concurrently(df.sparkSession, fit_tasks))

    @property
    def category_sizes(self) -> list[int]:
        """The cardinality (highest code) of each categorical feature."""
        return list(self.vocabulary.sizes.values())

    def prepare(self, df: DataFrame) -> DataFrame:
        """Encode, impute and scale the features, and add missing-value indicators.

        All resulting values are finite. Other columns pass through unchanged.
        """
        numeric_exprs = {
            name: f"_numbers[{i}]" for i, name in enumerate(self.fill.medians)
        }
        flag_exprs = {
            f"{name}_na": f"_numbers[{i}] = 1"
            for i, name in enumerate(self.fill.flagged, len(numeric_exprs))
        }
        return replace_columns(self._as_arrays(df), numeric_exprs | flag_exprs).drop(
            "_numbers"
        )

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with a single preprocessed ``inputs`` array.

        The array holds category codes, then numeric features, then missing-value indicators. Single precision
        halves the data read during training and masks rounding differences in sums between runs.
        """
        codes_expr = f"array({', '.join(map(quoted, self.vocabulary.sizes))})"
        arrays_sql = ", ".join(
            f"CAST({expr} AS ARRAY<FLOAT>)" for expr in (codes_expr, "_numbers")
        )
        packed_df = self._as_arrays(df).selectExpr(
            "*", f"concat({arrays_sql}) AS inputs"
        )
        return packed_df.drop("_numbers", *self.vocabulary.sizes)

    def _as_arrays(self, df: DataFrame) -> DataFrame:
        """Encode categorical columns, and pack scaled numeric values and missing-value indicators into ``_numbers``."""
        encoded_df = self.vocabulary.encode(df, self.key)
        return encoded_df.withColumn("_numbers", self.fill.scaled_with_flags()).drop(
            *self.fill.medians
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the encoder to a new folder."""
        folder = Folder(spark, location)
        self.vocabulary.save(spark, folder.path("vocabulary"))
        folder.write_json("numbers.json", {"key": self.key, **asdict(self.fill)})

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> InputEncoder:
        """Load an encoder written by ``save``."""
        folder = Folder(spark, location)
        metadata = folder.read_json("numbers.json")
        summaries = {
            name: Summary(**stats) for name, stats in metadata["filled"].items()
        }
        imputer = MedianImputer(metadata["medians"], metadata["flagged"], summaries)
        return cls(
            metadata["key"], imputer, Vocabulary.load(spark, folder.path("vocabulary"))
        )


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training rows (``label``, ``weight``, ``inputs``) and their label statistics.

    ``inputs`` starts with one category code per entry in ``category_sizes``. ``ticket`` is a hash of the row's key,
    used as a pseudorandom shuffle key.
    """

    rows: DataFrame
    labels: Summary
    category_sizes: tuple[int, ...] = ()
    dealt: bool = True
    _forms: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        label: str,
        weight: str = "1",
        category_sizes: Sequence[int] = (),
        deal: bool = True,
    ) -> TrainingSet:
        """Build a training set by shuffling a DataFrame with ``inputs`` into balanced, randomly ordered partitions.

        Partitioning and order depend only on the unique ``key`` and the row count, so training is reproducible
        regardless of input layout or cluster size. If ``deal`` is false, ``rows`` keeps its existing layout and only
        ``vectors`` and ``segments`` are shuffled, which saves a copy for callers that use those.
        """
        rows_df = df.select(
            xxhash64(*key).alias("ticket"),
            F.expr(f"double({label}) AS label"),
            F.expr(f"double({weight}) AS weight"),
            "inputs",
        )
        count, mean, low, high = rows_df.agg(
            F.count("*"), avg("label"), F.min("label"), F.max("label")
        ).first()
        rows_df = freeze(_shuffle_rows(rows_df, count)) if deal else rows_df
        return cls(
            rows_df, Summary(count, mean, None, low, high), tuple(category_sizes), deal
        )

    @property
    def vary(self) -> bool:
        """Whether there are at least two distinct labels to train on."""
        return self.labels.minimum != self.labels.maximum

    @property
    def vectors(self) -> DataFrame:
        """Shuffled ``label`` and ``features`` rows, materialized because MLlib reads them several times per fit."""
        shuffled_df = (
            self.rows if self.dealt else _shuffle_rows(self.rows, self.labels.count)
        )
        return self._shared(
            "vectors",
            lambda: freeze(add_feature_vector(shuffled_df).select("label", "features")),
        )

    def _shared(self, cache_key: Hashable, build: Callable[[], Result]) -> Result:
        """Return a cached representation of the rows, building it only once even across concurrent fits."""
        with self._lock:
            if cache_key not in self._forms:
                self._forms[cache_key] = build()
            return self._forms[cache_key]

    def segments(self, num_tasks: int, rows_per_task: int) -> list[DataFrame]:
        """Split the rows into random segments that can be read independently.

        Each segment has ``num_tasks`` partitions of up to roughly ``rows_per_task`` rows. The result is cached, so
        later epochs and fits need no further shuffle.
        """
        return self._shared(
            (num_tasks, rows_per_task), partial(self._deal, num_tasks, rows_per_task)
        )

    def _deal(self, num_tasks: int, rows_per_task: int) -> list[DataFrame]:
        num_segments = math.ceil(self.labels.count / (num_tasks * rows_per_task))
        df = self.rows.withColumn(
            "segment", pmod(xxhash64("ticket"), lit(num_segments))
        )
        if num_segments > 1:
            location = new_scratch_path(df.sparkSession)
            df.write.partitionBy("segment").parquet(location, compression="zstd")
            df = df.sparkSession.read.schema(df.schema).parquet(location)
        partition_id = pmod("ticket", lit(num_tasks)).cast("int")
        segments = (
            df.filter(col("segment") == segment_id)
            for segment_id in range(num_segments)
        )
        shuffled = (
            segment.repartitionById(num_tasks, partition_id).sortWithinPartitions(
                "ticket"
            )
            for segment in segments
        )
        return run_concurrently(
            df.sparkSession, [partial(freeze, segment) for segment in shuffled]
        )


def _shuffle_rows(df: DataFrame, row_count: int) -> DataFrame:
    return df.repartition(
        _choose_partition_count(row_count), "ticket"
    ).sortWithinPartitions("ticket")


def _choose_partition_count(row_count: int) -> int:
    """Use 4 to 64 small partitions to keep a few dozen cores busy, and more only to cap the partition size."""
    return max(4, min(row_count // 10_000, 64), math.ceil(row_count / 200_000))


def add_feature_vector(df: DataFrame) -> DataFrame:
    """Add a ``features`` column containing the ``inputs`` array as an MLlib vector."""
    return df.withColumn("features", array_to_vector("inputs"))
