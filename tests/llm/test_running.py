"""Tests for the CLI and for operator determinism when failed tasks are retried with a different row order."""

import pytest

from cardloom.llm.__main__ import main
from cardloom.llm.mixing import assign_cyclic_weights, mix_documents
from cardloom.llm.personal_data import replace_personal_data
from cardloom.llm.repeated_spans import remove_repeated_spans
from cardloom.llm.sharding import assign_shards
from cardloom.llm.simhash import near_duplicate_groups
from cardloom.operators.tasks import run_concurrently
from tests.llm.corpus import collect_row_counts, documents, generate_text
from tests.unreliable import inject_task_retries

OPERATIONS = {
    "mixing": lambda docs: mix_documents(docs, assign_cyclic_weights(docs, [1, 2])),
    "near duplicates": near_duplicate_groups,
    "repeated spans": lambda docs: remove_repeated_spans(docs).drop("spans"),
    "sharding": lambda docs: assign_shards(docs, 5),
    "surrogates": lambda docs: replace_personal_data(docs, "test key").drop("entities"),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_task_retries_do_not_change_results(spark, quiet, name):
    # The email addresses are synthetic test data.
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 40, 60)} u{doc_id % 7}@mail.test",
            "ab"[doc_id % 2],
        )
        for doc_id in range(90)
    ]
    docs = documents(spark, rows, 2)
    operation = OPERATIONS[name]
    retried, baseline = run_concurrently(
        spark,
        [
            lambda: collect_row_counts(operation(inject_task_retries(docs))),
            lambda: collect_row_counts(operation(docs)),
        ],
    )
    assert retried == baseline


def test_cli_runs_job(spark, scales, tmp_path):
    main(["line_quality_verdicts", str(scales / "sf0.001"), str(tmp_path / "verdicts")])
    input_df = spark.read.parquet(str(scales / "sf0.001/documents.parquet"))
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "verdicts")), "doc_id"
    ) == collect_row_counts(input_df, "doc_id")
