"""Tests for curriculum mixing targets, and for positions against the schedule's integral."""

import math

import pytest

from tallylake.llm import queries
from tallylake.llm.mixing import mix_sources, build_ramp_schedule
from tests.samples import create_df


def make_schedule_df(spark, weights: dict):
    return create_df(spark, "source string, weights array<double>", weights.items())


def test_positions_follow_inverse_cdf_of_weights(spark, documents):
    weights = {"flat": [1], "rising": [0, 2], "late": [0, 0, 4], None: [2, None, 2]}
    inverse_cdfs = {
        "flat": lambda q: q,
        "rising": math.sqrt,
        "late": lambda q: (1 + math.sqrt(q)) / 2,
        None: lambda q: (1 + math.copysign(math.sqrt(abs(2 * q - 1)), q - 0.5)) / 2,
    }
    docs_df = documents(
        *((i, "two words", source) for source in weights for i in range(20))
    )
    rows = mix_sources(docs_df, make_schedule_df(spark, weights), budget=2).collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    for source, inverse_cdf in inverse_cdfs.items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.position for row in source_rows] == pytest.approx(
            [inverse_cdf((i + 0.5) / 40) for i in range(40)]
        )
        assert sorted(row.doc_id for row in source_rows[:20]) == list(range(20))


def test_mix_is_empty_when_corpus_has_no_words(documents):
    for docs_df in (documents(), documents((1, "", None))):
        assert mix_sources(docs_df, build_ramp_schedule(docs_df)).isEmpty()
