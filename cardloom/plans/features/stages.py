"""The preparation pipeline as seven materialised stages. A rerun rebuilds only missing or stale stages."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from cardloom.catalog import job
from cardloom.operators.parcels import bucket_count
from cardloom.operators.reshape import stack_frames
from cardloom.operators.rollup import FeatureSpec, summarise
from cardloom.operators.tasks import run_concurrently, short_rows
from cardloom.plans.features.cards import build_card_features
from cardloom.plans.features.recipes import WIDE_RECIPES
from cardloom.plans.preparation.merchants import consolidate_merchants
from cardloom.plans.preparation.purchases import clean_purchases, enrich_clean_purchases
from cardloom.sources.outputs import Output, log
from cardloom.sources.tables import read_table_at, table_locations
from cardloom.sources.versioned import VersionDirectories

STAGES = (
    "merchants",
    "historical_clean",
    "new_clean",
    "historical_enriched",
    "new_enriched",
    "train_features",
    "test_features",
)


@dataclass(frozen=True)
class VersionedDataset:
    """A raw table or stage output with a version ID (``edition``) that changes whenever it is reloaded or rebuilt."""

    rows: DataFrame
    edition: str


class PreparationPipeline:
    """A single pipeline run that reads the raw tables at ``inputs`` and writes to the ``output`` folder.

    Each stage is stored under a hash of its input versions and recipe, and reused while that hash is unchanged.
    ``actions`` records whether each stage was 'built' or 'reused' as the run progresses.
    """

    def __init__(
        self, spark: SparkSession, inputs: Mapping[str, str], output: str | None = None
    ):
        self.spark = spark
        self.output = Output(spark, output)
        self.tables = _read_raw_tables(spark, inputs)
        self.actions: dict[str, str] = {}

    def run(
        self, recipes: Mapping[str, FeatureSpec] = WIDE_RECIPES
    ) -> PreparationPipeline:
        """Bring all stages up to date."""
        return self.enrich().describe(recipes)

    def enrich(self) -> PreparationPipeline:
        """Build or reuse the cleaned merchants and the cleaned and enriched purchases."""
        clean = partial(clean_purchases, packed=True)
        self._together(
            ("merchants", consolidate_merchants, ["merchants_raw"]),
            ("historical_clean", clean, ["historical_transactions_raw"]),
            ("new_clean", clean, ["new_merchant_transactions_raw"]),
        )
        self._together(
            (
                "historical_enriched",
                enrich_clean_purchases,
                ["historical_clean", "merchants"],
            ),
            ("new_enriched", enrich_clean_purchases, ["new_clean", "merchants"]),
        )
        return self

    def describe(self, recipes: Mapping[str, FeatureSpec]) -> PreparationPipeline:
        """Build or reuse the train and test feature tables. Call after ``enrich``.

        Each source's per-card summary is also materialised, so the train and test features share it and new data in
        one source does not invalidate the other's summary.
        """
        summarise_by_card = partial(summarise, key="card_id", packed=True)
        self._together(
            *(
                (
                    f"{source}_summary",
                    partial(summarise_by_card, recipe=recipe),
                    [f"{source}_enriched"],
                    recipe,
                )
                for source, recipe in recipes.items()
            )
        )
        get_all_features = cache(partial(self._describe_all_cards, recipes))
        lock = Lock()

        def build_split(dataset: str, cards: DataFrame, *_: DataFrame) -> DataFrame:
            with lock:
                df = get_all_features().filter(f"dataset = '{dataset}'").drop("dataset")
            return df if "target" in cards.columns else df.drop("target")

        self._together(
            (
                "train_features",
                partial(build_split, "train"),
                ["train_cards_raw", "historical_summary", "new_summary"],
            ),
            (
                "test_features",
                partial(build_split, "test"),
                ["test_cards_raw", "historical_summary", "new_summary"],
            ),
        )
        return self

    def features(self) -> DataFrame:
        """Union the stored train and test features, labelled by ``dataset``. Call after ``describe``."""
        return stack_frames(
            {name: self.tables[f"{name}_features"].rows for name in ("train", "test")},
            "dataset",
        )

    def stage(
        self,
        name: str,
        build: Callable[..., DataFrame],
        inputs: Sequence[str],
        recipe: FeatureSpec = FeatureSpec(),
    ) -> None:
        """Materialise stage ``name`` with ``build``, or reuse it if its ``inputs`` and ``recipe`` are unchanged."""
        sources = [self.tables[source] for source in inputs]
        hash_inputs = [
            *(source.edition for source in sources),
            *map(repr, recipe.features),
        ]
        digest = hashlib.sha256(" ".join(hash_inputs).encode()).hexdigest()[:16]
        versions = VersionDirectories(self.spark, self.output.path(name))
        if committed_paths := versions.finished(digest):
            location, self.actions[name] = committed_paths[-1], "reused"
        else:
            df = build(*(source.rows for source in sources))
            location = versions.publish(digest, partial(self.write, name, df))
            self.actions[name] = "built"
        log.info("stage %s: %s", name, self.actions[name])
        self.tables[name] = VersionedDataset(
            self.spark.read.parquet(location), location.rpartition("/")[2]
        )

    def write(self, name: str, df: DataFrame, location: str) -> None:
        """Write a stage's output as Parquet. The stage is committed only after this returns."""
        log.info("stage %s: writing %s", name, location)
        df.write.option("parquet.writer.version", "v2").parquet(
            location, compression="zstd"
        )

    def report(self) -> DataFrame:
        """Return the ``action`` taken and the stored ``row_count`` for each ``stage`` of a completed run."""
        counts = {
            name: self.tables[name].rows.selectExpr(
                f"'{self.actions[name]}' AS action", "count(*) AS row_count"
            )
            for name in STAGES
        }
        return stack_frames(counts, "stage")

    def _describe_all_cards(self, recipes: Mapping[str, FeatureSpec]) -> DataFrame:
        """Build the train and test features together so that the summaries are shuffled only once."""
        cards = stack_frames(
            {name: self.tables[f"{name}_cards_raw"].rows for name in ("train", "test")},
            "dataset",
        )
        dfs = [
            cards,
            self.tables["historical_summary"].rows,
            self.tables["new_summary"].rows,
        ]
        num_columns = sum(len(df.columns) for df in dfs)
        return build_card_features(
            *dfs,
            recipes=recipes,
            buckets=max(bucket_count(df, num_columns) for df in dfs),
        )

    def _together(self, *stages: tuple) -> None:
        with short_rows(self.spark):
            run_concurrently(
                self.spark, [partial(self.stage, *stage) for stage in stages]
            )


def _read_raw_tables(
    spark: SparkSession, inputs: Mapping[str, str]
) -> dict[str, VersionedDataset]:
    """Load the raw tables as ``NAME_raw``. Versions hash file paths, sizes and mtimes without reading file contents."""
    files = {
        name: spark.read.format("binaryFile").load(location)
        for name, location in inputs.items()
    }
    file_hashes = stack_frames(files, "name").selectExpr(
        "name", "xxhash64(path, length, modificationTime) AS mark"
    )
    versions = dict(file_hashes.groupBy("name").agg({"mark": "bit_xor"}).collect())
    return {
        f"{name}_raw": VersionedDataset(
            read_table_at(spark, inputs[name], name), str(versions.get(name))
        )
        for name in files
    }


@job
def process_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipes: Mapping[str, FeatureSpec] = WIDE_RECIPES,
) -> DataFrame:
    """Run or resume the preparation pipeline and return the wide features of all cards, labelled by ``dataset``."""
    return (
        PreparationPipeline(spark, table_locations(data_dir), output)
        .run(recipes)
        .features()
    )
