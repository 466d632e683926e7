"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target size determines the expected number of copies of each of its documents. The integer part is used
directly. Fractional parts are rounded in pairs: mass is randomly transferred between two documents until one of them
is fully rounded up or down. Each step preserves both expected values and the pair's total word count, so a source
deviates from its target by less than one document.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cardloom.llm.documents import count_matches, document_key, packed, flatten_row
from cardloom.operators.numbering import number_rows
from cardloom.operators.reshape import union_all
from cardloom.operators.sampling import repeat_rows
from cardloom.operators.skew import (
    find_heavy_keys,
    find_heavy_keys_from_counts,
    lookup_join,
)
from cardloom.operators.tasks import Batches, map_batches
from cardloom.sources.scratch import store

# Approximate number of documents per reduction tree node. Each node passes one residual document to its parent.
FAN_IN = 512
# Fixed-point units per word. Mass is stored as an integer so that transfers are exact.
_UNITS = 1 << 20


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    sources = number_rows(
        docs.select("source").distinct(), ["source IS NULL", "source"]
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return sources.select(
        "source",
        weights[((col("position") - 1) % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_factor: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` per document.

    A budget of ``size_factor`` times the total word count is allocated to sources according to ``weights``, a
    DataFrame of ``source`` and ``weight``. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources by weight.

    Null is treated as a regular source. Sources with no positive weight or no words get no copies. Null and empty
    texts have size 0 and are rounded independently at random. Rows with the same id, text and source get the same
    number of copies and count as one document in the error bound. The result depends on the rows and the seed, not
    on row order or partitioning. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    plan = repeat_rows(
        _build_mix_plan(docs, weights, size_factor, max_epochs, seed), "rows"
    )
    return plan.select(
        "key.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size_factor: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` the number of times given by ``plan_mix``, preserving all columns."""
    plan = _build_mix_plan(docs, weights, size_factor, max_epochs, seed)
    join_keys = ["key", "origin"]
    heavy_keys = find_heavy_keys_from_counts(
        plan.withColumnRenamed("rows", "count"), join_keys
    )
    copies = plan.select(*join_keys, "copies")
    # Avoid shuffling heavily duplicated rows. Their part of the plan has at most one row per heavy key.
    joined = heavy_keys.route(
        packed(docs, key=document_key(), origin=struct("source")),
        light=lambda df: df.join(copies, join_keys),
        heavy=lambda df: df.join(
            (
                copies
                if heavy_keys.overflowed
                else broadcast(copies.where(heavy_keys.condition))
            ),
            join_keys,
        ),
    )
    return flatten_row(joined.select("row", explode(array_repeat("copies", "copies"))))


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    size_factor: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Build one plan row per distinct document. ``origin`` wraps the source in a struct for null-safe joins."""
    origin = struct("source").alias("origin")
    doc_sizes = docs.select(
        document_key().alias("key"), origin, count_matches("text").alias("size")
    )
    distinct_docs = store(
        doc_sizes.groupBy("key", "origin", "size").agg(count("*").alias("rows"))
    )
    source_totals = distinct_docs.groupBy("origin").agg(
        expr("sum(size * rows) AS source_size"), count("*").alias("units")
    )
    source_weights = (
        weights.where("weight > 0").groupBy(origin).agg(F.sum("weight").alias("weight"))
    )
    sources = store(
        source_totals.join(source_weights, "origin", "left").fillna({"weight": 0})
    )

    targets = _add_target_sizes(sources, size_factor, max_epochs)
    distinct_docs = lookup_join(
        distinct_docs, targets, find_heavy_keys(distinct_docs, ["origin"]), "key"
    )
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    word_count = greatest(col("size") * col("rows"), lit(1))
    sample_hash = xxhash64(lit(seed), "key")
    sampling_columns = {
        "whole": floor(epochs),
        "mass": word_count * _UNITS,
        "held": word_count * F.round((epochs - floor(epochs)) * _UNITS).cast("bigint"),
        "ticket": sample_hash,
        "node": pmod(sample_hash, ceil(col("units") / FAN_IN)),
    }
    max_source_docs = sources.agg(F.max("units")).first()[0] or 0
    rounded = _reduce(
        distinct_docs.withColumns(sampling_columns).drop("units", "weight"),
        max_source_docs,
    )
    has_extra_copy = pmod(xxhash64("ticket"), "mass") < col("held")
    copies = (col("whole") + has_extra_copy.cast("int")).cast("int")
    return rounded.select(
        "key", "origin", "size", "rows", "source_size", "target", copies.alias("copies")
    )


def _add_target_sizes(
    sources: DataFrame, size_factor: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    size_cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= size_cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, size_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (size_factor * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(size_cap, col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _reduce(docs: DataFrame, max_source_docs: int) -> DataFrame:
    """Run the tree reduction level by level. At most one document with words per source remains fractional."""
    is_fractional = expr("size > 0 AND held > 0 AND held < mass")
    resolved_dfs, level = [], 0
    while FAN_IN**level < max_source_docs:
        resolved_dfs.append(docs.where(~is_fractional))
        docs = store(_sample_tree_level(docs.where(is_fractional), level)).withColumn(
            "node", expr(f"node DIV {FAN_IN}")
        )
        level += 1
    return union_all([*resolved_dfs, docs])


def _sample_tree_level(docs: DataFrame, level: int) -> DataFrame:
    """Run pivotal sampling on one tree level. Each task streams its nodes, carrying a single residual document."""
    schema = docs.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def sample_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        sampled = (
            doc
            for _, node_rows in groupby(rows, itemgetter("origin", "node"))
            for doc in pivotal_sample(node_rows, level)
        )
        for chunk in batched(sampled, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    sorted_docs = docs.repartition("origin", "node").sortWithinPartitions(
        "origin", "node", "ticket", "key"
    )
    return map_batches(sorted_docs, sample_partition, schema)


def pivotal_sample(docs: Iterator[dict], level: int) -> Iterator[dict]:
    """Redistribute ``held`` pairwise so that it equals 0 or ``mass`` for every yielded document except the last."""
    residual = next(docs)
    rng = random.Random(f"{level}/{residual['ticket']}")
    for doc in docs:
        pair_total = residual["held"] + doc["held"]
        lower = max(0, pair_total - doc["mass"])
        upper = min(pair_total, residual["mass"])
        use_upper = rng.random() * (upper - lower) < residual["held"] - lower
        residual["held"] = upper if use_upper else lower
        doc["held"] = pair_total - residual["held"]
        if residual["held"] in (0, residual["mass"]):
            residual, doc = doc, residual
        yield doc
    yield residual
