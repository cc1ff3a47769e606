"""Join and union helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of the `join_sparse` Bloom filter in 64-bit words, regardless of key count.
FILTER_WORDS = 1 << 20


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Join rows to group-level data on null-safe keys, so nulls match as they do in `groupBy`.

    Use this when the join keys may be skewed. Spark broadcasts `groups` if it is small enough, and
    otherwise splits skewed partitions at runtime. That optimisation only applies if the join shares
    no shuffle with an upstream or downstream aggregation, which the null-safe keys guarantee.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = rows.join(
        groups.withColumnsRenamed(key_aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*key_aliases.values())


def join_sparse(
    rows: DataFrame, groups: DataFrame, key: str, how: str, *conditions: Column
) -> DataFrame:
    """Join like `join_groups`, optimised for inputs where most rows have no match.

    A broadcast Bloom filter of the group keys identifies definite non-matches, which skip the
    shuffle. The remaining rows go through the exact join. Both DataFrames are read twice. `how` must
    be `inner`, `left`, `left_semi` or `left_anti`.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    bloom_filter = groups.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(key_mask) == key_mask
    candidates, unmatched = (
        probed.where(p).drop(*bloom_filter.columns) for p in (may_match, ~may_match)
    )
    joined = join_groups(candidates, groups, [key], how, *conditions)
    keep_unmatched = {
        "inner": False,
        "left_semi": False,
        "left": True,
        "left_anti": True,
    }[how]
    return union_by_name([joined, unmatched]) if keep_unmatched else joined


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
