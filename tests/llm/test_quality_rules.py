"""Tests for the quality filter cascade: metrics, rule ordering and short-circuiting."""

from pyspark.sql import functions as F

from tallylake.llm import queries
from tallylake.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    apply_cascade,
    order_by_rejections_per_cost,
)


def test_verdicts_match_labels_for_documents_meeting_min_length(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    verdicts_df = (
        queries.quality_verdicts(spark, medium_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert set(verdicts_df.select("quality", "kept").collect()) == {
        (0, False),
        (1, True),
    }


def test_cascade_short_circuits_on_first_rejection(documents):
    rules = [
        DEFAULT_RULES[0],
        Rule("fatal", lambda doc: F.raise_error(doc.text).cast("boolean")),
    ]
    assert (
        apply_cascade(documents((1, "short", "a")), rules).first().rejected_by
        == "too_short"
    )


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"costly": 9.0, "cheap": 1.0, "echo of cheap": 1.1, "idle": 0.5}
    outcomes = [(True, True, True, False)] * 2 + [
        (True, False, False, False),
        (False,) * 4,
    ]
    steps = order_by_rejections_per_cost(
        [Rule(name, bool) for name in costs], list(costs.values()), outcomes
    )
    assert [(step.rule.name, step.rejected_share) for step in steps] == [
        ("cheap", 0.5),
        ("costly", 0.5),
        ("idle", 0),
        ("echo of cheap", 0),
    ]
