"""Tests for the generic operators against brute-force results on small datasets."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallylake.operators.components import connected_components
from tallylake.operators.intervals import (
    merge_intervals,
    with_overlapping_slices,
    preaggregate_intervals,
)
from tallylake.operators.joins import join_groups
from tallylake.operators.lookback import (
    PriorMax,
    IsNew,
    PriorSum,
    with_lookback_measures,
)
from tallylake.operators.ordering import number_rows, running_totals
from tallylake.operators.percentiles import exact_percentiles
from tests.comparison import assert_same_rows
from tests.samples import MICROSECOND, MINUTE, NOON, create_df

EVENT_SCHEMA = "id int, key string, at timestamp_ntz, value long, shop string"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(3)
    return [
        (
            event_id,
            rng.choice(["hot", "hot", "hot", "warm", "cold", None]),
            NOON + 5 * rng.randrange(40) * MINUTE + rng.choice([0, 0, 1]) * MICROSECOND,
            rng.choice([None, -3, 1, 5, 40]),
            rng.choice([None, "a", "b", f"shop {event_id % 30}"]),
        )
        for event_id in range(200)
    ]


def test_lookback_measures_match_brute_force(spark, events):
    value = F.col("value")
    measures = {
        "ever": PriorSum(value),
        "lately": PriorSum(value, within=30 * MINUTE),
        "lately_with_ties": PriorSum(value, within=5 * MINUTE, with_ties=True),
        "greatest": PriorMax(value),
        "new_shop": IsNew(F.col("shop")),
    }
    expected = []
    for row in events:
        _, key, event_time, _, shop = row
        ages = [
            (event_time - ts, v)
            for _, k, ts, v, _ in events
            if k == key and v is not None
        ]
        prior_shops = {s for _, k, ts, _, s in events if k == key and ts < event_time}
        expected_measures = (
            sum(v for age, v in ages if age > timedelta(0)),
            sum(v for age, v in ages if timedelta(0) < age <= 30 * MINUTE),
            sum(v for age, v in ages if timedelta(0) <= age <= 5 * MINUTE),
            max((v for age, v in ages if age > timedelta(0)), default=None),
            None if shop is None else shop not in prior_shops,
        )
        expected.append(row + expected_measures)
    result = with_lookback_measures(
        create_df(spark, EVENT_SCHEMA, events + events[:40]), "key", "at", measures
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_totals_carry_across_blocks(spark, inclusive):
    rng, keys = random.Random(5), ["a", None]
    rows = [
        (rng.choice(keys), rng.randint(-20, 20), rng.randint(-5, 9)) for _ in range(90)
    ]
    expected = []
    for key, position, value in rows:
        upper_bound = position if inclusive else position - 1
        window_values = [v for k, p, v in rows if k == key and p <= upper_bound]
        expected.append(
            (key, position, value, sum(window_values), max(window_values, default=None))
        )
    df = create_df(spark, "key string, position long, value long", rows)
    with_peak_df = df.withColumn("peak", F.col("value"))
    result = running_totals(
        with_peak_df, ["key"], "position", 4, ["value"], ["peak"], inclusive
    )
    actual_df = result.select(*df.columns, "running_value", "running_peak")
    assert_same_rows(actual_df.collect(), expected)


def test_number_rows_handles_leading_sort_key_spanning_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(int(i % 10 == 0), i * 7919 % 1000) for i in range(1000)]
    numbered_df, count = number_rows(
        create_df(spark, "a int, b int", rows), ["a", "b"], "number"
    )
    assert count == len(rows)
    assert_same_rows(
        numbered_df.collect(),
        [(*row, n) for n, row in enumerate(sorted(rows), start=1)],
    )


def test_percentiles_are_exact_for_ties_extremes_and_null_groups(spark):
    rng = random.Random(11)
    groups = {
        "spread": [rng.randint(-(10**6), 10**9) for _ in range(201)],
        "one band": [10**12 + rng.randrange(50) for _ in range(100)],
        "extremes": [-(2**63), 0, 0, 2**63 - 1],
        None: [7],
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    histogram = [
        (key, *entry) for key in groups for entry in Counter(groups[key]).items()
    ]
    result = exact_percentiles(
        create_df(spark, "key string, value long, count long", histogram),
        ["key"],
        "value",
        percentiles,
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result.collect(), expected)


def test_intervals_split_only_when_gap_exceeds_max_gap(spark, events):
    max_gap, expected = 10 * MINUTE, defaultdict(list)
    for _, key, event_time, _, _ in sorted(events, key=lambda row: row[2]):
        if not expected[key] or event_time - expected[key][-1][-1] > max_gap:
            expected[key].append([])
        expected[key][-1].append(event_time)
    df = create_df(spark, EVENT_SCHEMA, events).withColumn("rows", F.lit(1))
    preaggregated_df = preaggregate_intervals(df, ["key"], "at", max_gap, ["rows"])
    assert_same_rows(
        merge_intervals(preaggregated_df, ["key"], max_gap, ["rows"]).collect(),
        [
            (key, times[0], times[-1], len(times))
            for key in expected
            for times in expected[key]
        ],
    )


def test_overlapping_slices_reject_overlap_larger_than_width(spark):
    with pytest.raises(ValueError, match="reach"):
        with_overlapping_slices(
            create_df(spark, EVENT_SCHEMA, []), "at", width=MINUTE, reach=-2 * MINUTE
        )


def test_connected_components_handle_long_chains_stars_cycles_and_self_loops(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    components = [chain, list(range(200, 240)), [300, 301, 302]]
    edges = [
        *zip(chain, chain[1:]),
        *((239, leaf) for leaf in range(200, 239)),
        *[(300, 301), (301, 302), (302, 300), (301, 300)],
        (400, 400),
    ]
    result = connected_components(create_df(spark, "a int, b int", edges), "a", "b")
    expected = [(node, min(nodes)) for nodes in components for node in nodes]
    assert_same_rows(result.collect(), expected)


def test_join_groups_is_null_safe(spark):
    df = create_df(spark, "key string, id int", [("a", 1), (None, 2), ("", 3)])
    groups_df = create_df(spark, "key string, size int", [("a", 10), (None, 20)])
    joined_df = join_groups(df, groups_df, ["key"], "left")
    assert_same_rows(joined_df.collect(), [("a", 1, 10), (None, 2, 20), ("", 3, None)])
