"""Daily payment volume forecasts by category.

The forecast is the overall trend, times a weekday seasonality factor, times the category's share of
that weekday. The trend and factors are fitted across all categories, since small ones are mostly
noise, and use medians to be robust to outages and bulk inserts. The full history is used, with
older days down-weighted in the trend and the shares.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of
from tallylake.operators.joins import join_groups, union_by_name
from tallylake.plans.payments import clean_payments
from tallylake.sources.workspace import checkpoint_summary

_HALF_LIFE_DAYS = 42

# Expected payments on a weekday at which category and overall seasonality get equal weight.
_SEASONALITY_PRIOR = 500


def forecast_volume(
    transactions: DataFrame, first_day: date, days: int = 14
) -> DataFrame:
    """Return forecast and actual counts per category and day, starting at `first_day`.

    The model is fitted on data before `first_day`.
    """
    daily_counts = checkpoint_summary(
        clean_payments(transactions, "category", "created_at")
        .groupBy("category", day_of("created_at").alias("day"))
        .count()
    )
    date_features = {
        "ahead": F.datediff("day", F.lit(first_day)),
        "weekday": F.weekday("day"),
    }
    history = daily_counts.where(F.col("day") < first_day).withColumns(date_features)

    horizon = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days - 1)))
    spine = history.select("category").distinct().withColumn("day", F.explode(horizon))
    actuals = join_groups(spine, daily_counts, ["category", "day"], "left").withColumns(
        date_features
    )
    components = join_groups(
        actuals, _estimate_category_shares(history), ["category", "weekday"], "left"
    ).join(_fit_overall_model(history), "weekday", "left")
    trend = F.col("intercept") + F.col("slope") * F.col("ahead")
    return components.select(
        "category",
        "day",
        F.zeroifnull("count").alias("actual_count"),
        F.round(
            F.greatest(trend * F.col("factor") * F.col("share"), F.lit(0.0)), 4
        ).alias("forecast_count"),
    )


def _decay_weight(days_ahead: str) -> Column:
    return F.pow(2, F.col(days_ahead) / _HALF_LIFE_DAYS)


def _fit_overall_model(history: DataFrame) -> DataFrame:
    """Return each weekday's seasonal `factor` with the overall trend's `intercept` and `slope`."""
    week = F.floor(F.col("ahead") / 7)
    daily_totals = history.groupBy("ahead", "weekday").agg(
        F.sum("count").alias("total")
    )
    with_factors = daily_totals.withColumn(
        "ratio", F.col("total") / F.avg("total").over(Window.partitionBy(week))
    ).withColumn("factor", F.median("ratio").over(Window.partitionBy("weekday")))
    weekly_levels = with_factors.groupBy(week).agg(
        F.avg("ahead").alias("middle"),
        F.median(F.col("total") / F.col("factor")).alias("level"),
    )
    x, y = F.col("middle"), F.col("level")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(_decay_weight("middle") * value), F.sum(_decay_weight("middle"))
        )

    # The slope is undefined for a single week, whose variance is 0 up to rounding error. With two
    # weeks the variance is well above the threshold.
    variance = weighted_mean(x * x) - weighted_mean(x) ** 2
    slope = F.when(
        variance > 0.01,
        (weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)) / variance,
    )
    slope = F.coalesce(slope, F.lit(0.0))
    trend = weekly_levels.agg(
        F.struct(
            (weighted_mean(y) - slope * weighted_mean(x)).alias("intercept"),
            slope.alias("slope"),
        )
    )
    factors = (
        with_factors.select("weekday", "factor")
        .distinct()
        .withColumn("trend", trend.scalar())
    )
    return factors.select("weekday", "factor", "trend.*")


def _estimate_category_shares(history: DataFrame) -> DataFrame:
    """Estimate each category's `share` per weekday, shrunk towards its overall share."""
    weekdays = F.explode(F.sequence(F.lit(0), F.lit(6)))
    weekday_spine = (
        history.select("category").distinct().withColumn("weekday", weekdays)
    )
    weighted_count = F.sum(_decay_weight("ahead") * F.col("count"))
    weekday_counts = (
        union_by_name([history, weekday_spine])
        .groupBy("category", "weekday")
        .agg(F.zeroifnull(weighted_count).alias("count"))
    )
    total_count = history.agg(weighted_count).scalar()
    overall_share = F.try_divide(
        F.sum("count").over(Window.partitionBy("category")), total_count
    )
    expected_count = F.col("usual") * F.sum("count").over(Window.partitionBy("weekday"))
    seasonality = (F.col("count") + _SEASONALITY_PRIOR) / (
        expected_count + _SEASONALITY_PRIOR
    )
    return weekday_counts.withColumn("usual", overall_share).select(
        "category", "weekday", (F.col("usual") * seasonality).alias("share")
    )
