"""Tests that suffix arrays match a naive sort and removed spans match a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm import repeated_spans
from cardloom.llm.jobs import repeated_span_removal
from cardloom.llm.repeated_spans import remove_repeated_spans
from cardloom.llm.suffix_sort import TERMINATOR, sort_suffixes
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def compute_expected_spans(rows, min_length):
    ranked_docs = [
        (2**63 - 1 if row[0] is None else row[0], row[0], (row[1] or "").encode())
        for row in rows
    ]
    first_seen_rank = {}
    for rank, doc_id, data in sorted(ranked_docs, key=lambda doc: doc[0]):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_seen_rank.setdefault(data[start : start + min_length], rank)
                < rank
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_span_results(docs, min_length):
    rows = remove_repeated_spans(docs, min_length).collect()
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in rows
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    )
)
def test_sorts_suffixes_within_each_group(groups):
    symbols, group_sizes, expected = [], [], []
    for strings in groups:
        suffixes = []
        for string in strings:
            suffixes += [
                (string[start:], len(symbols) + start)
                for start in range(len(string) + 1)
            ]
            symbols += [*string, TERMINATOR]
        expected += [position for _, position in sorted(suffixes)]
        group_sizes.append(len(suffixes))
    assert (
        sort_suffixes(np.array(symbols, np.uint16), np.array(group_sizes)).tolist()
        == expected
    )


def test_removed_spans_match_hand_computed_values(spark):
    rows = [
        (1, "abcdefgh-ijklmnop", ""),
        (2, "xabcdefghijklmnopy abcdefg", ""),
        (3, "efghijkl efghijkl", ""),
    ]
    assert collect_span_results(documents(spark, rows), 8) == Counter(
        [
            (1, 17, (), b"abcdefgh-ijklmnop"),
            (2, 26, ((1, 17),), b"xy abcdefg"),
            (3, 17, ((0, 8), (9, 17)), b" "),
        ]
    )


@pytest.mark.parametrize(
    ("length", "max_variants"), [(50, 32), (50, 2), (13, 32), (130, 0)]
)
def test_handles_edge_cases_and_skewed_anchors(
    spark, monkeypatch, length, max_variants
):
    monkeypatch.setattr(repeated_spans, "MAX_VARIANTS", max_variants)
    monkeypatch.setattr(repeated_spans, "BLOCK_BYTES", 40_000)
    rng = random.Random(length)
    common_text = generate_text(99, 80)
    rows = [
        *make_edge_case_documents(),
        (30, generate_text(6, 30_000)[60_000:70_000], ""),
        (31, "a" * 70_000, ""),
        (32, "a" * 50, ""),
    ]
    for doc_id in range(100, 400):
        start = rng.randrange(200)
        shared_span = common_text[start : start + rng.randint(40, 200)]
        random_chars = rng.choices("ab\0", k=60)
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 5)
                + shared_span
                + "".join(random_chars)
                + "xy" * rng.randint(0, 40),
                "",
            )
        )
    assert collect_span_results(
        add_conflicting_columns(documents(spark, rows)), length
    ) == Counter(compute_expected_spans(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_span_results(documents(spark, rows), 50) == Counter(
        compute_expected_spans(rows, 50)
    )


def test_job_matches_brute_force_search(spark, small_dir):
    rows = zip(
        *pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert collect_row_counts(repeated_span_removal(spark, small_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in compute_expected_spans(rows, 50)
    )
