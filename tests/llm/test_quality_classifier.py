"""Tests that the solvers converge to their optima and the classifier generalises to unseen documents."""

import zlib

import numpy as np
import pytest

from cardloom.llm import quality_classifier
from cardloom.llm.jobs import quality_scores, read_corpus_table
from cardloom.llm.linear_svm import fit_hinge, fit_platt_scaling, sigmoid
from cardloom.llm.quality_classifier import (
    ClassifierSettings,
    fit_quality_model,
    log_count_ratios,
)
from cardloom.operators.reshape import create_local_frame
from tests.comparison import compute_roc_auc
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

SMALL_FIT_SETTINGS = ClassifierSettings(max_fit_rows=100)


def labels(spark, rows):
    return create_local_frame(spark, rows, "doc_id bigint, label int")


def make_sample_text(doc_id):
    """Generate synthetic text, corrupting every third document by repeating each word four times."""
    return (
        generate_text(doc_id, 60)
        if doc_id % 3
        else " ".join(
            word for word in generate_text(doc_id, 15).split() for _ in range(4)
        )
    )


def test_log_count_ratios_match_hand_computed_values():
    ratios = log_count_ratios(
        np.array([[3, 0, 1, 0], [0, 3, 1, 0]]), np.array([4, 4]), smoothing=1
    )
    assert ratios == pytest.approx(np.log([1 / 4, 4, 1, 1]))


def test_fit_hinge_finds_maximum_margin():
    rows = [(np.array([0]), np.array([value])) for value in (1.0, 0.0, 3.0, 5.0)]
    weights, bias = fit_hinge(rows, np.array([-1, -1, 1, 1]), width=2, cost=100, seed=0)
    assert [*weights, bias] == pytest.approx([1, 0, -2], abs=0.05)


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    assert fit_platt_scaling(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    ) == pytest.approx((2, -1), abs=0.1)


def test_scores_unseen_and_edge_case_documents(spark, monkeypatch):
    rows = make_edge_case_documents() + [
        (doc_id, make_sample_text(doc_id), None) for doc_id in range(100, 400)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100, 300)]
    label_rows += [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 7),
        (7, 1),
        (7, 1),
        (8, 0),
        (8, 1),
        (999, 0),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    scores = collect_row_counts(
        fit_quality_model(docs, labels(spark, label_rows), SMALL_FIT_SETTINGS).score(
            docs
        )
    )
    assert scores.total() == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.7) == (doc_id % 3 > 0)
        for doc_id, score in scores
        if doc_id in range(300, 400)
    )

    monkeypatch.setattr(quality_classifier, "MAX_BROADCAST_LABELS", 0)
    refitted_model = fit_quality_model(
        documents(spark, reversed(rows), 5),
        labels(spark, label_rows),
        SMALL_FIT_SETTINGS,
    )
    assert collect_row_counts(refitted_model.score(docs)) == scores


@pytest.mark.parametrize(("given", "share"), [([], 1 / 2), ([(4, 1), (5, 1)], 3 / 4)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, given, share
):
    docs = documents(spark, make_edge_case_documents())
    model = fit_quality_model(docs, labels(spark, given), SMALL_FIT_SETTINGS)
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [share] * len(make_edge_case_documents())
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        fit_quality_model(docs, labels(spark, [(1, 1)]), SMALL_FIT_SETTINGS)
        .score(docs)
        .count()
        == 0
    )


def test_job_is_accurate_on_held_out_documents(spark, small_dir):
    scores = (
        quality_scores(spark, small_dir)
        .join(read_corpus_table(spark, small_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out]
    assert compute_roc_auc(held_out.quality, held_out.score) > 0.98
    assert (held_out.predicted == held_out.quality).mean() > 0.95
