"""Tests for sketches, sampling and fuzzy matching against exact results or ground truth."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallylake.fraud.audit import stratified_sample
from tallylake.reports import queries
from tallylake.reports.merchant_names import match_merchant_names
from tallylake.sources.extracts import read_transactions
from tallylake.sql_specs import sql_spec
from tests.comparison import assert_same_rows, run_sql
from tests.samples import payment, make_transactions_df


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def sorted_values(data_dir: str, keys: str, column: str) -> dict[tuple, list]:
    """Return the sorted non-null values of `column` in the clean payments, grouped by `keys`."""
    sql = f"SELECT {keys}, {column} FROM ({sql_spec('clean_payments')}) WHERE {column} IS NOT NULL"
    groups = defaultdict(list)
    for row in sorted(run_sql(sql, data_dir)[1], key=lambda row: row[-1]):
        groups[row[:-1]].append(row[-1])
    return groups


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = sorted_values(data_dir, "category, currency", "amount")
    rows = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = groups[row.category, row.currency]
        count = len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        assert (row.tx_count, row.min_amount, row.max_amount) == (
            count,
            amounts[0],
            amounts[-1],
        )
        for quantile, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_heavy_hitters_include_frequent_merchants_and_exclude_rare_ones(
    spark, data_dir
):
    by_month = sorted_values(
        data_dir, "date_trunc('month', created_at)::DATE", "merchant"
    )
    rows = queries.heavy_hitter_merchants(spark, data_dir).collect()
    for (month,), merchants in by_month.items():
        counts, total = Counter(merchants), len(merchants)
        reported = {row.merchant: row for row in rows if row.month == month}
        assert {name for name in counts if counts[name] >= 0.01 * total} <= set(
            reported
        )
        for name, row in reported.items():
            assert row.month_count == total
            assert counts[name] >= 0.008 * total
            assert abs(row.count_estimate - counts[name]) <= 0.001 * total


def test_sample_approximates_distribution_of_each_stratum(spark, data_dir):
    sample = stratified_sample(read_transactions(spark, data_dir)).collect()
    assert len({row.transaction_id for row in sample}) == len(sample)
    for column in ("amount", "created_at"):
        for stratum, values in sorted_values(
            data_dir, "category, is_fraud", column
        ).items():
            rows = [row for row in sample if (row.category, row.is_fraud) == stratum]
            assert len(rows) == min(100, len(values))
            assert sum(row.weight for row in rows) == pytest.approx(len(values))
            sampled = sorted(row[column] for row in rows)
            for value in values:
                population_cdf = bisect_right(values, value) / len(values)
                assert (
                    abs(bisect_right(sampled, value) / len(sampled) - population_cdf)
                    <= 0.3
                )


def test_sample_ignores_row_order_and_duplicates(spark, awkward_dir):
    df = read_transactions(spark, awkward_dir)
    shuffled_df = df.union(df.where("is_fraud")).repartition(5)
    assert_same_rows(
        stratified_sample(shuffled_df, 9).collect(), stratified_sample(df, 9).collect()
    )


def test_matches_name_variants_without_merging_distinct_merchants(spark):
    # The merchant names and misspellings are synthetic.
    expected = [
        ("Corner Shop", "Corner Shop", "canonical", 30),
        ("CORNER  SHOP ", "Corner Shop", "format", 20),
        ("POS*Corner Shop", "Corner Shop", "format", 1),
        ("Corner Shop / " + "order note " * 200, "Corner Shop", "remark", 1),
        ("Cornr Shop", "Corner Shop", "typo", 3),
        ("Cornr Shp", "Corner Shop", "typo", 1),
        ("Conrer Shop", "Corner Shop", "typo", 1),
        ("Corner Shopp", "Corner Shop", "typo", 1),
        ("Corner Ship", "Corner Ship", "canonical", 25),
        ("Kiosk 11", "Kiosk 11", "canonical", 9),
        ("Kiosk 12", "Kiosk 12", "canonical", 1),
        ("Лавка у моста", "Лавка у моста", "canonical", 4),
        ("лавка у мста", "Лавка у моста", "typo", 1),
        ("", "", "canonical", 1),
    ]
    names = [None, *(name for name, _, _, count in expected for _ in range(count))]
    df = make_transactions_df(
        spark, *(payment(f"t{i}", merchant=name) for i, name in enumerate(names))
    )
    assert_same_rows(match_merchant_names(df.union(df)).collect(), expected)


def test_names_resolve_transitively_to_most_frequent_neighbour(spark):
    def is_within_one_edit(left: str, right: str) -> bool:
        while left and right and left[0] == right[0]:
            left, right = left[1:], right[1:]
        transposed = left[1::-1] + left[2:]
        return (
            left[1:] in (right, right[1:]) or right[1:] == left or transposed == right
        )

    def resolve_canonical(name: str) -> str:
        frequent = [other for other in counts if counts[other] >= 3 * counts[name]]
        similar = [
            (counts[other], other)
            for other in frequent
            if is_within_one_edit(name, other)
        ]
        return resolve_canonical(max(similar)[1]) if similar else name

    rng = random.Random(4)
    words = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(70)}
    )
    counts = dict(zip(words, rng.sample(range(1, 200), len(words))))
    names = Counter(counts).elements()
    df = make_transactions_df(
        spark, *(payment(f"t{i}", merchant=name) for i, name in enumerate(names))
    )
    matches_df = match_merchant_names(df).select("merchant", "canonical_merchant")
    assert dict(matches_df.collect()) == {
        name: resolve_canonical(name) for name in counts
    }
