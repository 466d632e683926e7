"""Tests that SimHash fingerprints, near-duplicate pairs and groups match a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from cardloom.llm import gray_index, simhash
from cardloom.llm.components import find_connected_components
from cardloom.llm.gray_index import GrayIndex, gray_rank
from cardloom.llm.jobs import simhash_components
from cardloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint_roots,
    near_duplicate_groups,
)
from cardloom.operators.reshape import create_local_frame
from tests.llm.corpus import (
    ascii_lower,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def compute_expected_components(fingerprints, labels, max_distance=3):
    fingerprints = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.array(labels)
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def generate_fingerprint_chains(count):
    """Generate chains of fingerprints that differ by a few bits, so many are near-duplicates."""
    rng = random.Random(5)
    fingerprints = {0, 2**63, 2**64 - 1}
    while len(fingerprints) < count:
        value = (
            rng.choice(sorted(fingerprints))
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
        fingerprints.add(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(sorted(fingerprints), np.uint64)


def test_gray_rank_inverts_gray_code():
    numbers = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(numbers ^ numbers >> 1).tolist() == numbers.tolist()


@pytest.mark.parametrize("max_distance", [0, 3, 9])
def test_index_pairs_match_brute_force_within_each_cell(max_distance, monkeypatch):
    monkeypatch.setattr(gray_index, "_PATHS_AT_ONCE", 100)
    fingerprints = generate_fingerprint_chains(600)
    index = GrayIndex(fingerprints % 4, fingerprints)
    pair_batches = [
        index.leaves[np.column_stack(endpoints)].tolist()
        for endpoints in index.links(max_distance)
    ]
    values = fingerprints.tolist()
    expected = [
        [a, b]
        for a in values
        for b in values
        if a < b and a % 4 == b % 4 and (a ^ b).bit_count() <= max_distance
    ]
    assert sorted(sorted(pair) for batch in pair_batches for pair in batch) == expected


@pytest.mark.parametrize("cell_rows", [10_000, 60])
def test_splitting_oversized_cells_preserves_components(
    spark, monkeypatch, as_if_large, cell_rows
):
    monkeypatch.setattr(simhash, "MAX_CELL_ROWS", cell_rows)
    fingerprints = generate_fingerprint_chains(900).view(np.int64).tolist()
    roots_df = fingerprint_roots(
        create_local_frame(spark, zip(fingerprints), "fingerprint bigint"), 3
    )
    expected = {
        node: root
        for node, root in zip(
            fingerprints, compute_expected_components(fingerprints, fingerprints)
        )
        if node != root
    }
    assert dict(roots_df.collect()) == expected


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges_df = create_local_frame(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node int, parent int",
    )
    assert collect_row_counts(find_connected_components(edges_df)) == Counter(
        (node, 0) for node in range(1, 60)
    )


def test_groups_and_deduplicates_edge_case_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (20, generate_text(6, 30_000) + " more", "a"),
        (21, "two words", "a"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    null_sentinel = 2**63 - 1
    fingerprints = [fingerprint(text) for _, text, _ in rows]
    labels = compute_expected_components(
        fingerprints, [null_sentinel if row[0] is None else row[0] for row in rows]
    )
    labels = [None if label == null_sentinel else label for label in labels]
    actual = Counter(
        (doc_id, value % 2**64, label)
        for doc_id, value, label in near_duplicate_groups(docs).collect()
    )
    assert actual == Counter(zip([row[0] for row in rows], fingerprints, labels))

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        zip([1, 4, 5, 6, 7, 7, None, -(2**63), 2**63 - 2, 21])
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    doc_ids, texts = (
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    fingerprints = list(map(fingerprint, texts))
    expected = zip(
        doc_ids,
        [f"{value:016x}" for value in fingerprints],
        compute_expected_components(fingerprints, doc_ids),
    )
    assert collect_row_counts(simhash_components(spark, small_dir)) == Counter(expected)
