"""A merge-on-read table that appends changes, so that an update writes only the affected rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.joins import join_groups, union_by_name
from tallylake.sources.tables import WriteDistribution, Partition, Position, Table


class MergeOnReadTable:
    """A table where each revision appends new rows and a retraction (tombstone) per outdated row.

    `read` excludes rows whose `key` was retracted by a later revision. `compact` rewrites the table
    without those rows and their retractions; how often to run it depends on read frequency.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        partition_by: Mapping[str, Column] | None = None,
    ):
        self._key = list(key)
        layout = (
            WriteDistribution.BALANCED
            if partition_by
            else WriteDistribution.AS_COMPUTED
        )
        self.table = Table(spark, location, partition_by, layout)

    def revise(
        self,
        df: DataFrame,
        outdated_df: DataFrame | None = None,
        position: Position | None = None,
    ) -> int:
        """Atomically retract `outdated_df` and append `df`. Returns the number of rows written.

        `outdated_df` must include the key and the columns that determine each row's partition.
        """
        change_dfs = [df.withColumn("is_retraction", F.lit(False))]
        if outdated_df is not None:
            change_dfs.append(outdated_df.withColumn("is_retraction", F.lit(True)))
        revision = F.lit(self.table.version + 1).cast("long")
        return self.table.append(
            union_by_name(change_dfs).withColumn("revision", revision), position
        )

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows. If `where` matches a row, it must also match its retraction."""
        snapshot = self.table.contents()
        changelog_df = (
            snapshot if partitions is None else snapshot.only(partitions)
        ).read(where)
        retractions_df = (
            changelog_df.where("is_retraction")
            .groupBy(*self._key)
            .agg(F.max("revision").alias("retracted_by"))
        )
        is_outdated = F.col("revision") < F.col("retracted_by")
        inserts_df = changelog_df.where(~F.col("is_retraction"))
        current_df = join_groups(
            inserts_df, retractions_df, self._key, "left_anti", is_outdated
        )
        return current_df.drop("is_retraction", "revision")

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> int:
        """Rewrite the table with its current rows, merged by `merge_fn`. Returns the row count."""
        revision = F.lit(self.table.version + 1).cast("long")
        compacted_df = merge_fn(self.read())
        return self.table.replace(
            compacted_df.withColumns(
                {"is_retraction": F.lit(False), "revision": revision}
            )
        )
