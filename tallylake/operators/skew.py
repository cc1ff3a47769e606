"""Detect skewed keys and salt them to spread their rows across tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.values import collection_literal

SALT_COLUMN = "_share"
ROWS_PER_SHARE = 20_000
ROWS_PER_TASK = 150_000

# Counting keys by hash bucket bounds the data shuffled and collected to detect hot keys.
_NUM_HASH_BUCKETS = 1 << 16


@dataclass(frozen=True)
class KeyDistribution:
    """A DataFrame's row count and the number of salt values for each hot key.

    These statistics only affect partitioning, so stale values never change results.
    A key that shares a hash bucket with a hot key is also treated as hot.
    """

    key: str
    row_count: int
    shares_by_slot: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyDistribution:
        """Compute the distribution in a single pass over the key column."""
        is_large = F.col("count") > ROWS_PER_SHARE
        row_count, large_buckets = (
            rows.groupBy(_hash_bucket(key).alias("slot"))
            .count()
            .agg(
                F.zeroifnull(F.sum("count")),
                F.collect_list(F.when(is_large, F.struct("*"))),
            )
            .first()
        )
        rows_per_salt = max(ROWS_PER_SHARE, 4 * row_count // _NUM_HASH_BUCKETS)
        return cls(
            key,
            row_count,
            {
                bucket: math.ceil(n / rows_per_salt)
                for bucket, n in large_buckets
                if n > rows_per_salt
            },
        )

    @property
    def is_busy(self) -> Column:
        """Whether a row's key is hot, i.e. has more than one salt value."""
        return _hash_bucket(self.key).isin(list(self.shares_by_slot))

    def deal(self, rows: DataFrame, by: str) -> DataFrame:
        """Add `SALT_COLUMN`. Rows with the same key and `by` value get the same salt."""
        return rows.withColumn(
            SALT_COLUMN, F.pmod(F.xxhash64(by), self._shares()).cast("int")
        )

    def partition(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Repartition by the key and `columns`, scaling the partition count with the row count."""
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        # Small DataFrames still use every core, provided each gets a tenth of `ROWS_PER_TASK`.
        min_partitions = self.row_count / ROWS_PER_TASK
        num_partitions = math.ceil(
            max(1, min_partitions, min(num_cores, 10 * min_partitions))
        )
        return rows.repartition(num_partitions, self.key, *columns)

    def join(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner or left join, replicating `lookup_df` rows once per salt value.

        Null keys never match. Rows already partitioned by key and `SALT_COLUMN` are not reshuffled.
        """
        replicated_df = lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._shares() - 1))
        )
        return salted_df.join(replicated_df, [self.key, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )

    def _shares(self) -> Column:
        buckets = list(self.shares_by_slot)
        salt_counts = list(self.shares_by_slot.values())
        salt_count_map = F.map_from_arrays(
            collection_literal(buckets, "array<int>"),
            collection_literal(salt_counts, "array<int>"),
        )
        return F.coalesce(
            F.try_element_at(salt_count_map, _hash_bucket(self.key)), F.lit(1)
        )


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_NUM_HASH_BUCKETS)).cast("int")
