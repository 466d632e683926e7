"""Tests that contamination results match a brute-force search, with and without broadcasting the benchmark."""

import re
from collections import Counter

import pytest

from cardloom.llm import decontamination
from cardloom.llm.decontamination import (
    contamination_report,
    cut_contaminated_spans,
    drop_contaminated,
)
from cardloom.llm.jobs import benchmark_contamination
from cardloom.operators.reshape import create_local_frame
from tests.comparison import assert_same_rows, run_reference_query
from tests.llm.corpus import (
    ascii_lower,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (10, generate_text(6, 30_000)[90_000:90_300]),
    (9, generate_text(7, 14).upper()),
    (9, generate_text(7, 14).upper()),
    (100, generate_text(7, 30)),
    (2, generate_text(7, 4)),
    (3, "ONE!"),
    (4, "école"),
    (5, "😀😀, 漢字"),
    (None, generate_text(9, 10)),
    (6, None),
    (7, "?!"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return add_conflicting_columns(
        create_local_frame(spark, items, "item_id bigint, text string")
    )


def compute_expected_contamination(text):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if tokenize(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + ngram_size]) in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    report = contamination_report(docs, benchmark(spark)).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in report
    )
    assert actual == Counter(
        (doc_id, *compute_expected_contamination(text))
        for doc_id, text, _ in make_edge_case_documents()
    )

    decontaminated = drop_contaminated(docs, benchmark(spark))
    assert decontaminated.columns == docs.columns
    assert collect_row_counts(decontaminated, *docs.columns[:3]) == Counter(
        row
        for row in make_edge_case_documents()
        if not compute_expected_contamination(row[1])[1]
    )


def test_span_removal_preserves_surrounding_text(spark):
    docs = documents(
        spark,
        [
            (1, "- Keep A, b; C d. Keep\ttoo: x-Y", ""),
            (2, "a b keep", ""),
            (3, None, ""),
        ],
    )
    result = cut_contaminated_spans(
        docs, benchmark(spark, [(1, "a b c d"), (2, "x y")]), width=3
    )
    assert collect_row_counts(result, "text") == Counter(
        zip(["- Keep Keep\ttoo: ", "a b keep", None])
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, make_edge_case_documents())
    assert collect_row_counts(
        drop_contaminated(docs, benchmark(spark, []))
    ) == collect_row_counts(docs)
    assert contamination_report(documents(spark, []), benchmark(spark)).count() == 0


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_reference_query("benchmark_contamination", small_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, small_dir), expected)
