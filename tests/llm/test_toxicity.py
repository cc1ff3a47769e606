"""Tests for the toxicity severity model on held-out documents. All insults are synthetic."""

import random

import numpy as np
import pytest

from tallylake.llm import queries
from tallylake.llm.ordinal import SparseMatrix, fit_cumulative_link
from tallylake.llm.toxicity import fit_severity, score_severity

LABEL_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    present = rng.random((20_000, 3)) < 0.4
    grades = np.searchsorted(
        [1, 2.5, 3], present @ [3, 1, 0] + rng.logistic(size=len(present))
    )
    features = SparseMatrix(present.shape, *np.nonzero(present), np.ones(present.sum()))
    weights, thresholds = fit_cumulative_link(features, grades, penalty=0.5)
    assert [*weights, *thresholds] == pytest.approx([3, 1, 0, 1, 2.5, 3], abs=0.1)


def test_high_recall_and_specificity_on_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, large_dir, name)
        for name in ("documents", "labels")
    )
    model = fit_severity(
        docs_df, labels_df.where("doc_id % 3 > 0"), "toxic", top_grade_levels=2
    )
    scored_df = score_severity(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), model
    )
    counts = {
        row[:2]: row[2]
        for row in scored_df.groupBy("toxic", "is_toxic").count().collect()
    }
    assert model.grades == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    # Allow false negatives: some documents only use insults too rare in the training set to learn.
    assert counts[1, True] > 9 * counts.get((1, False), 0)
    assert counts[0, False] > 99 * counts.get((0, True), 0)


def test_scores_every_document_deterministically(spark, medium_dir):
    first, second = (
        sorted(queries.toxicity_severity(spark, medium_dir).collect()) for _ in range(2)
    )
    assert (
        first == second
        and len(first) == queries.read_corpus_table(spark, medium_dir).count()
    )
