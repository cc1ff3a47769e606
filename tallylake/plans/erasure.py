"""Erase PII for closed accounts while preserving all rows and metrics."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of
from tallylake.functions.money import total
from tallylake.operators.joins import join_groups, union_by_name
from tallylake.sources.open_tables import OpenTable
from tallylake.sources.tables import WriteDistribution
from tallylake.sources.workspace import materialize

PII_COLUMNS = {
    "users": ("username", "email", "country", "age"),
    "messages": ("username", "country"),
}


class ErasureIncomplete(RuntimeError):
    """PII was erased from the current data, but `folders` from earlier runs still hold old rows."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "\n".join(["remove these folders to complete the erasure:", *folders])
        )
        self.folders = folders


class PersonalStores:
    """The two tables containing PII (user snapshots and decoded messages), partitioned by day."""

    def __init__(self, spark: SparkSession, location: str):
        self.tables = {
            name: OpenTable(
                spark,
                f"{location}/{name}",
                {"day": F.col("day")},
                WriteDistribution.BALANCED,
            )
            for name in PII_COLUMNS
        }

    def fill(self, snapshots: DataFrame, events: DataFrame) -> None:
        """Write user snapshots and accepted messages, overwriting the matching day partitions."""
        self.tables["users"].replace_partitions(
            snapshots.withColumnRenamed("run_date", "day")
        )
        self.tables["messages"].replace_partitions(
            events.withColumn("day", day_of("published_at"))
        )

    def erase_closed_accounts(self, users: DataFrame) -> int:
        """Null out the PII columns of accounts that appear in a snapshot but not in `users`.

        Only day partitions that still contain such PII are rewritten, so an interrupted erasure can
        be resumed and a rerun writes nothing. Returns the number of rows written.

        Replaced files are deleted only if this run wrote them. The library must not delete files
        from earlier runs, so every call raises `ErasureIncomplete` listing them until they
        are removed.
        """
        for table in self.tables.values():
            table.recover()
        closed_accounts = self._closed_accounts(users)
        rows_written = 0
        stale_folders = []
        for name, table in self.tables.items():
            pending_erasure_df = _with_closed_flag(table.read(), closed_accounts).where(
                F.col("is_closed") & (_count_pii_values(name) > 0)
            )
            if affected_days := [
                row.day for row in pending_erasure_df.select("day").distinct().collect()
            ]:
                flagged_df = _with_closed_flag(
                    table.read(F.col("day").isin(affected_days)), closed_accounts
                )
                redacted_cols = {
                    column: F.when(~F.col("is_closed"), F.col(column))
                    for column in PII_COLUMNS[name]
                }
                rows_written += table.replace_partitions(
                    flagged_df.withColumns(redacted_cols).drop("is_closed")
                )
            stale_folders += table.drop_replaced()
        if stale_folders:
            raise ErasureIncomplete(stale_folders)
        return rows_written

    def report(self, users: DataFrame) -> DataFrame:
        """Count rows, closed-account rows and PII values, and sum amounts, per store and day."""
        closed_accounts = self._closed_accounts(users)
        flagged_df = union_by_name(
            _with_closed_flag(table.read(), closed_accounts).withColumns(
                {"store": F.lit(name), "values": _count_pii_values(name)}
            )
            for name, table in self.tables.items()
        )
        return flagged_df.groupBy("store", "day").agg(
            F.count("*").alias("row_count"),
            F.count_if("is_closed").alias("erased_rows"),
            F.sum("values").alias("personal_values"),
            total().alias("total_amount"),
        )

    def _closed_accounts(self, users: DataFrame) -> DataFrame:
        snapshot_user_ids = (
            self.tables["users"].read().select("user_id").dropna().distinct()
        )
        return materialize(snapshot_user_ids.join(users, "user_id", "left_anti"))


def _with_closed_flag(df: DataFrame, closed_accounts: DataFrame) -> DataFrame:
    flagged_df = join_groups(
        df, closed_accounts.withColumn("is_closed", F.lit(True)), ["user_id"], "left"
    )
    return flagged_df.fillna({"is_closed": False})


def _count_pii_values(table_name: str) -> Column:
    """Count the non-null PII values in each row of the given table."""
    non_null_flags = (
        F.col(column).isNotNull().cast("int") for column in PII_COLUMNS[table_name]
    )
    return reduce(operator.add, non_null_flags)
