"""Change detection, SCD Type 2 history and point-in-time joins over full user snapshots.

A user has at most one distinct row per snapshot, so the size of every window partition is bounded
by the number of snapshot dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of
from tallylake.operators.joins import join_groups, union_by_name
from tallylake.sources.tables import Table

_VERSIONED_COLUMNS = ("username", "email", "country", "age")
_COMPARED_COLUMNS = ("age", "country", "created_at", "email", "username")


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the users that were added, removed or changed between consecutive snapshots."""
    user_window = Window.partitionBy("user_id").orderBy("run_date")
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(user_window)), name)
        for name in _COMPARED_COLUMNS
    ]
    diffs = _with_adjacent_snapshot_dates(snapshots, _COMPARED_COLUMNS).withColumns(
        {
            "appears": ~F.lag("run_date")
            .over(user_window)
            .eqNullSafe(F.col("previous_date")),
            "vanishes": ~F.lead("run_date")
            .over(user_window)
            .eqNullSafe(F.col("next_date")),
            "differences": F.concat_ws(",", *changed_columns),
        }
    )
    has_changed = F.col("previous_date").isNotNull() & (F.col("differences") != "")
    change_types = F.array(
        F.when(F.col("appears"), "added").when(has_changed, "changed"),
        F.when(F.col("vanishes"), "removed"),
    )
    change_type = F.col("change_type")
    return diffs.withColumn(
        "change_type", F.explode(F.array_compact(change_types))
    ).select(
        F.when(change_type == "removed", F.col("next_date"))
        .otherwise(F.col("run_date"))
        .alias("run_date"),
        "user_id",
        "change_type",
        F.when(change_type == "changed", F.col("differences")).alias("changed_columns"),
    )


def build_user_versions(snapshots: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per user and run of consecutive snapshots with equal attributes."""
    user_window = Window.partitionBy("user_id").orderBy("run_date")
    attributes = F.struct(*_VERSIONED_COLUMNS)
    is_same_version = F.lag("run_date").over(user_window).eqNullSafe(
        F.col("previous_date")
    ) & (F.lag(attributes).over(user_window).eqNullSafe(attributes))
    return (
        _with_adjacent_snapshot_dates(snapshots, _VERSIONED_COLUMNS)
        .withColumn("opens", ~is_same_version)
        .withColumn("version_no", F.count_if("opens").over(user_window).cast("int"))
        .groupBy("user_id", "version_no", *_VERSIONED_COLUMNS)
        .agg(
            F.min("run_date").alias("valid_from"),
            F.max_by("next_date", "run_date").alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


class UserHistory:
    """SCD Type 2 table that stores the output of `build_user_versions`.

    Closed versions are written once; a merge rewrites only the open ones.
    """

    def __init__(self, spark: SparkSession, location: str):
        state = F.when(F.col("is_current"), "open").otherwise("closed")
        self.table = Table(spark, location, {"state": state})

    def start(self, snapshots: DataFrame) -> None:
        """Initialize the history from the given snapshots, unless the table already exists."""
        if not self.table.exists:
            latest_date = last_run_date(snapshots)
            self.table.replace(
                build_user_versions(snapshots),
                latest_date.isoformat() if latest_date else None,
            )

    def merge(self, snapshot: DataFrame, run_date: date) -> None:
        """Merge the next snapshot, ignoring it if it is not newer than the stored history."""
        join_keys = ["user_id", *_VERSIONED_COLUMNS]
        incoming = snapshot.select(*join_keys).distinct()
        open_versions = self.table.read_partitions({("open",)})

        flagged_incoming = incoming.withColumn("confirmed", F.lit(True))
        updated_versions = join_groups(
            open_versions, flagged_incoming, join_keys, "left"
        ).withColumns(
            {
                "valid_to": F.when(F.col("confirmed").isNull(), F.lit(run_date)),
                "is_current": F.col("confirmed").isNotNull(),
            }
        )
        max_versions = (
            self.table.read()
            .groupBy("user_id")
            .agg(F.max("version_no").alias("version_no"))
        )
        new_versions = (
            join_groups(incoming, open_versions, join_keys, "left_anti")
            .join(max_versions, "user_id", "left")
            .withColumns(
                {
                    "version_no": F.zeroifnull("version_no") + 1,
                    "valid_from": F.lit(run_date),
                    "is_current": F.lit(True),
                }
            )
        )
        merged = union_by_name([updated_versions.drop("confirmed"), new_versions])
        self.table.replace_partitions(merged, {("open",)}, run_date.isoformat())


def last_run_date(snapshots: DataFrame) -> date | None:
    """Return the date of the latest snapshot, or None if there are no snapshots."""
    return snapshots.agg(F.max("run_date")).first()[0]


def with_point_in_time_user_details(
    payments: DataFrame, snapshots: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the user's point-in-time country and age, and their current country.

    Point-in-time values come from the user's last snapshot before the payment date. Each user's
    timeline is split into validity periods, the first of which precedes all snapshots. A payment
    matches at most one period, so the payments are joined only once.
    """
    historical_users = snapshots.select(
        "user_id",
        F.col("run_date").alias("snapshot_date"),
        F.col("country").alias("country_then"),
        F.col("age").alias("age_then"),
    ).distinct()
    current_users = users.select("user_id", F.col("country").alias("country_now"))
    user_window = Window.partitionBy("user_id").orderBy(
        F.asc_nulls_first("snapshot_date")
    )
    periods = union_by_name([historical_users, current_users]).withColumns(
        {
            "country_now": F.first("country_now").over(user_window),
            "next_snapshot": F.lead("snapshot_date").over(user_window),
        }
    )
    payment_date = day_of("created_at")
    in_period = (
        F.col("snapshot_date").isNull() | (F.col("snapshot_date") < payment_date)
    ) & (F.col("next_snapshot").isNull() | (payment_date <= F.col("next_snapshot")))
    return join_groups(payments, periods, ["user_id"], "left", in_period).drop(
        "next_snapshot"
    )


def _with_adjacent_snapshot_dates(
    snapshots: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Deduplicate snapshot rows and add the previous and next snapshot dates."""
    # One row per date, so both the unpartitioned window and the broadcast stay small.
    date_window = Window.orderBy("run_date")
    dates = (
        snapshots.select("run_date")
        .distinct()
        .withColumns(
            {
                "previous_date": F.lag("run_date").over(date_window),
                "next_date": F.lead("run_date").over(date_window),
            }
        )
    )
    deduplicated = snapshots.select("user_id", "run_date", *columns).distinct()
    return deduplicated.join(F.broadcast(dates), "run_date")
