"""Tests that each pipeline stage produces the expected output and handles edge-case input on its own."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from cardloom.operators.reshape import create_local_frame
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

LEAKED_TEXT = generate_text(500, 12)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a synthetic corpus of 40 clean documents plus one document per defect type."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, generate_text(doc_id, 3_000 if doc_id == 1 else 100), "ab"[doc_id % 2])
        for doc_id in range(40)
    ]
    bad_texts = [
        None,
        "spam " * 90,
        generate_text(0, 100),
        f"{generate_text(1, 3_000)} Ba.",
        f"{generate_text(600, 50)} {LEAKED_TEXT}",
    ]
    rows += [
        (doc_id, text, "a")
        for doc_id, text in enumerate(
            [*bad_texts, f"Home | Shop\n{generate_text(700, 100)}"], 40
        )
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    create_local_frame(
        spark, [(1, LEAKED_TEXT)], "item_id bigint, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_injected_defects_are_removed_at_expected_stage(spark, data_dir, tmp_path):
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    cleaned, deduplicated, decontaminated, mixed, _ = (
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    )
    for stage_df, remaining_ids in [
        (cleaned, [42, 43, 44, 45]),
        (deduplicated, [44, 45]),
        (decontaminated, [45]),
    ]:
        assert collect_row_counts(stage_df, "doc_id") == Counter(
            zip([*range(40), *remaining_ids])
        )
    assert decontaminated.filter("doc_id = 45").first() == (
        45,
        generate_text(700, 100),
        "a",
        len(generate_text(700, 100)),
    )
    assert collect_row_counts(mixed).keys() <= collect_row_counts(
        decontaminated
    ).keys() and set(collect_row_counts(mixed).values()) == {1, 2}
    assert collect_row_counts(result.drop("shard", "slot")) == collect_row_counts(mixed)
    assert (
        collect_row_counts(result, "shard").keys() == set(zip(range(24)))
        and max(collect_row_counts(result, "shard", "slot").values()) == 1
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, stage):
    docs = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    result = stage(spark, docs, data_dir)
    assert (
        collect_row_counts(result.drop("shard", "slot")).keys()
        <= collect_row_counts(docs.drop("shard")).keys()
        and not result.isEmpty()
    )
    assert stage(spark, docs.limit(0), data_dir).collect() == []
