"""Time series reports on cleaned payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of, month_of
from tallylake.functions.money import percentage, total, total_or_zero
from tallylake.operators.intervals import calendar_span
from tallylake.operators.joins import union_by_name
from tallylake.plans.payments import clean_payments
from tallylake.schemas import FX_RATES, MONEY_TOTAL
from tallylake.sources.workspace import checkpoint_summary

_ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def monthly_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up metrics by currency, month and category, with subtotals and exact user counts.

    Payments are pre-aggregated per user, so the three grouping sets expand only aggregated rows.
    """
    input_cols = (
        "user_id",
        "amount",
        "currency",
        "category",
        "status",
        "is_fraud",
        "created_at",
    )
    group_cols = ["currency", "month", "category"]
    user_totals = (
        clean_payments(transactions, *input_cols)
        .withColumn("month", month_of("created_at"))
        .groupBy(*group_cols, "user_id")
        .agg(
            F.count("*").alias("tx_count"),
            total().alias("total_amount"),
            F.count_if("is_fraud").alias("fraud_count"),
            F.count_if(F.col("status") == "failed").alias("failed_count"),
        )
    )
    grain = (
        F.when(F.grouping("category") == 0, "category")
        .when(F.grouping("month") == 0, "month")
        .otherwise("currency")
    )
    rollup = user_totals.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("tx_count").alias("tx_count"),
        total("total_amount").alias("total_amount"),
        F.sum("fraud_count").alias("fraud_count"),
        F.sum("failed_count").alias("failed_count"),
        F.count_distinct("user_id").alias("unique_users"),
        grain.alias("grain"),
    )
    return rollup.select("grain", *rollup.columns[:-1])


def daily_trend(transactions: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per category with 7-day metrics and week-over-week ratios."""
    daily_totals = checkpoint_summary(
        clean_payments(transactions, "amount", "category", "is_fraud", "created_at")
        .groupBy("category", day_of("created_at").alias("day"))
        .agg(
            F.count("*").alias("tx_count"),
            total().alias("total_amount"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
    )
    date_spine = (
        daily_totals.select("category")
        .distinct()
        .withColumn("days", calendar_span(daily_totals, "day").scalar())
        .select("category", F.explode("days").alias("day"))
    )
    series = (
        union_by_name([daily_totals, date_spine])
        .groupBy("category", "day")
        .agg(
            F.zeroifnull(F.sum("tx_count")).alias("tx_count"),
            total_or_zero("total_amount").alias("total_amount"),
            F.sum("fraud_count").alias("fraud_count"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("day")
    window_7d = category_window.rowsBetween(-6, 0)
    count_7d = F.sum("tx_count").over(window_7d)
    return series.withColumns(
        {
            "count_7d": count_7d,
            "amount_7d": F.sum("total_amount").over(window_7d).cast(MONEY_TOTAL),
            "fraud_rate_7d": F.try_divide(
                F.sum("fraud_count").over(window_7d), count_7d
            ),
            "week_ratio": F.try_divide(
                "tx_count", F.lag("tx_count", 7).over(category_window)
            ),
        }
    ).drop("fraud_count")


def rolling_active_users(transactions: DataFrame) -> DataFrame:
    """Compute exact daily counts of first-time payers and of 1-, 7- and 30-day active payers.

    Each day a user pays starts an active interval that ends when the window expires or they pay
    again. A user's intervals never overlap, so a running sum of starts and ends counts them once.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(user_window), "day")
    active_intervals = checkpoint_summary(
        transactions.where(F.col("amount") > 0)
        .select("user_id", day_of("created_at").alias("day"))
        .distinct()
        .select(
            "day",
            F.lag("day").over(user_window).isNull().alias("is_first"),
            F.least(days_to_next, F.lit(max(_ACTIVITY_WINDOW_DAYS))).alias("lasts"),
        )
        .groupBy("day", "lasts")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("new_users"))
    )
    window_sizes = {f"users_{days}d": days for days in _ACTIVITY_WINDOW_DAYS}
    starts = active_intervals.select(
        "day", "new_users", *(F.col("users").alias(name) for name in window_sizes)
    )
    ends = [
        active_intervals.select(
            F.date_add("day", F.least("lasts", F.lit(days))).alias("day"),
            (-F.col("users")).alias(name),
        )
        for name, days in window_sizes.items()
    ]
    date_spine = calendar_span(active_intervals, "day").select(
        F.posexplode("days").alias("day_no", "day")
    )
    # An unpartitioned window is safe here because there is only one row per date.
    cumulative_window = Window.orderBy("day")
    return (
        union_by_name([starts, *ends, date_spine])
        .groupBy("day")
        .agg(
            F.max("day_no").alias("day_no"),
            F.zeroifnull(F.sum("new_users")).alias("new_users"),
            *(
                F.sum(F.sum(name)).over(cumulative_window).alias(name)
                for name in window_sizes
            ),
        )
        .where(F.col("day_no").isNotNull())
        .drop("day_no")
    )


def weekday_hour_profile(transactions: DataFrame) -> DataFrame:
    """Compute volume, peak date and fraud rate for all 168 hours of the week; day 1 is Sunday."""
    hourly_totals = (
        clean_payments(transactions, "amount", "is_fraud", "created_at")
        .groupBy(
            day_of("created_at").alias("day"), F.hour("created_at").alias("hour_of_day")
        )
        .agg(
            F.count("*").alias("payments"),
            total().alias("amount"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
        .withColumn("day_of_week", F.dayofweek("day"))
    )
    weekday_hour_grid = transactions.sparkSession.range(
        0, 7 * 24, numPartitions=1
    ).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
    )
    peak_sort_key = F.when(
        F.col("day").isNotNull(), F.struct(-F.col("payments"), "day")
    )
    return (
        union_by_name([hourly_totals, weekday_hour_grid])
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            F.zeroifnull(F.sum("payments")).alias("tx_count"),
            total_or_zero().alias("total_amount"),
            F.zeroifnull(F.max("payments")).alias("peak_tx_count"),
            F.min_by("day", peak_sort_key).alias("peak_date"),
            percentage(F.sum("fraud_count"), F.sum("payments")).alias("fraud_rate_pct"),
        )
    )


def usd_daily_volume(transactions: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute volume per day and currency, with each payment converted to USD and rounded.

    Uses the latest exchange rate as of the payment date. USD columns are null if there is none.
    """
    quotes = fx_rates.where(
        F.col("usd_rate").isNotNull() & (F.col("currency") != "USD")
    )
    last_quote_day = quotes.agg(F.max("rate_date")).scalar()
    next_quote_day = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    # Forward-fill rates to one row per day to allow an equi-join instead of a range join.
    daily_rates = (
        quotes.withColumn(
            "until", F.coalesce(F.date_sub(next_quote_day, 1), last_quote_day)
        )
        .withColumn("rate_day", F.explode(F.sequence("rate_date", "until")))
        .drop("until")
    )
    rate = F.when(F.col("currency") == "USD", 1).otherwise(F.col("usd_rate"))
    return (
        clean_payments(transactions, "amount", "currency", "created_at")
        .withColumn("day", day_of("created_at"))
        .withColumn("rate_day", F.least("day", last_quote_day))
        .join(daily_rates, ["currency", "rate_day"], "left")
        .withColumn("rate", rate.cast(FX_RATES["usd_rate"].dataType))
        .groupBy("day", "currency")
        .agg(
            F.count("*").alias("tx_count"),
            total().alias("total_amount"),
            F.max("rate_date").alias("rate_date"),
            F.max("rate").alias("usd_rate"),
            total(F.round(F.col("amount") * F.col("rate"), 2)).alias("usd_amount"),
        )
    )
