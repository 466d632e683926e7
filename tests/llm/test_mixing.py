"""Tests that mixing meets each source's target size and preserves each document's expected number of copies."""

from collections import Counter, defaultdict

import pytest

from cardloom.llm import mixing
from cardloom.llm.jobs import mix_sources
from cardloom.llm.mixing import (
    assign_cyclic_weights,
    mix_documents,
    pivotal_sample,
    plan_mix,
)
from cardloom.operators.reshape import create_local_frame
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
    split_words,
)


def group_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    allocations = [(100, 30), (7, 6), (1_000, 100), (50, 25), (300, 299)]
    sampled_totals = Counter()
    num_trials = 4_000
    for trial in range(num_trials):
        units = [
            {"ticket": trial, "mass": mass, "held": allocated}
            for mass, allocated in allocations
        ]
        sampled = list(pivotal_sample(iter(units), level=0))
        assert sum(unit["held"] for unit in sampled) == sum(
            allocated for _, allocated in allocations
        )
        assert all(unit["held"] in (0, unit["mass"]) for unit in sampled[:-1])
        sampled_totals.update({unit["mass"]: unit["held"] for unit in sampled})
    assert [
        sampled_totals[mass] / num_trials / mass for mass, _ in allocations
    ] == pytest.approx([a / m for m, a in allocations], abs=0.03)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    weights = assign_cyclic_weights(
        documents(spark, make_edge_case_documents()), (3, 1, 2)
    )
    assert dict(weights.collect()) == {"": 3, "B": 1, "a": 2, "b": 3, "é": 1, None: 2}


def test_multilevel_sampling_is_within_one_document_of_targets(
    spark, monkeypatch, no_coalescing
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    doc_counts = {"small": 10, "middle": 60, None: 330, "unweighted": 100}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * (5 + 10 * (doc_id % 2)), source)
        for doc_id, source in enumerate(sources)
    ]
    weights = create_local_frame(
        spark, [("small", 3), ("middle", 1), (None, 2)], "source string, weight int"
    )
    plan = plan_mix(documents(spark, rows), weights, size_factor=1.0)

    # With a 5,000-word budget, 'small' hits its cap, the excess caps 'middle', and the null source gets the rest.
    targets = {"small": 200, "middle": 1_200, None: 3_600, "unweighted": 0}
    for source, source_rows in group_by_source(plan).items():
        assert {(row.source_size, row.target) for row in source_rows} == {
            (10 * doc_counts[source], targets[source])
        }
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            < 15
        )
    assert collect_row_counts(plan) == collect_row_counts(
        plan_mix(documents(spark, reversed(rows), 7), weights, size_factor=1.0)
    )
    assert collect_row_counts(plan) != collect_row_counts(
        plan_mix(documents(spark, rows), weights, size_factor=1.0, seed=1)
    )


def test_edge_case_rows_are_replicated_according_to_plan(spark, as_if_large):
    rows = make_edge_case_documents() + [(9, "much repeated", "a")] * 30
    docs = add_conflicting_columns(documents(spark, rows))
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights, 1.5)
    mixed = mix_documents(docs, weights, 1.5)
    assert collect_row_counts(plan, "doc_id", "size") == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert mixed.columns == docs.columns
    assert collect_row_counts(mixed, "doc_id", "source") == Counter(
        row[:2] for row in plan.collect() for _ in range(row.copies)
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert mix_documents(docs, assign_cyclic_weights(docs, [1])).count() == 0


def test_job_allocates_one_and_a_half_times_corpus_size(spark, small_dir):
    source_groups = group_by_source(mix_sources(spark, small_dir)).values()
    assert sum(rows[0].target for rows in source_groups) == pytest.approx(
        1.5 * sum(rows[0].source_size for rows in source_groups)
    )
    for rows in source_groups:
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max(
            row.size for row in rows
        )
        assert all(row.taken <= 2 * row.size for row in rows)
