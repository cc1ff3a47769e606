"""Fuzzy matching of merchant name variants (typos, prefixes, casing) to a canonical name.

To avoid pairwise comparison, each name generates index keys and lookup keys, chosen so that a
lookup finds exactly the names within one edit (insertion, deletion, substitution or adjacent
transposition). Only the most frequent name for a key can be the best match, so the index keeps one
name per key regardless of how many share it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import join_groups
from tallylake.plans.payments import clean_payments
from tallylake.sources.workspace import materialize

# Prefix that card terminals add to a merchant name, e.g. "POS*" or "SQ *".
_TERMINAL_PREFIX = r"^\s*[a-z]{2,8} ?\*"

# Separator between a merchant name and a trailing free-text remark.
_REMARK_SEPARATOR = " / "


def match_merchant_names(
    transactions: DataFrame, min_frequency_ratio: float = 3.0
) -> DataFrame:
    """Map each merchant spelling to its `canonical_merchant` and report the match type.

    Spellings that differ only in case, whitespace or terminal prefix normalize to the same name.
    A name is also treated as a variant of one that is at least `min_frequency_ratio` times as
    frequent if it appends a remark to it, or is one edit away and has the same digits. This keeps
    merchants with similar volume, and branches with different numbers, separate.
    """
    if min_frequency_ratio <= 1:
        raise ValueError("an original must be more common than its damaged forms")
    spellings = materialize(
        clean_payments(transactions, "merchant")
        .where(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.count("*").alias("tx_count"))
        .withColumn("name", _normalize_name(F.col("merchant")))
    )
    names = spellings.groupBy("name").agg(
        F.sum("tx_count").alias("weight"),
        F.min_by("merchant", F.struct(-F.col("tx_count"), "merchant")).alias(
            "usual_spelling"
        ),
    )
    canonical_names = names.select(
        _name_hash().alias("original_id"),
        F.col("name").alias("original"),
        F.col("usual_spelling").alias("canonical_merchant"),
    )
    links = _resolve_canonical_roots(
        _find_canonical_candidates(names, min_frequency_ratio)
    )
    linked = join_groups(
        spellings.withColumn("id", _name_hash()), links, ["id"], "left"
    )
    resolved = linked.withColumn("original_id", F.coalesce("original_id", "id"))
    match_type = (
        F.when(F.col("merchant") == F.col("canonical_merchant"), "canonical")
        .when(F.col("name") == F.col("original"), "format")
        .when(
            F.col("name").startswith(F.concat("original", F.lit(_REMARK_SEPARATOR))),
            "remark",
        )
        .otherwise("typo")
    )
    return join_groups(resolved, canonical_names, ["original_id"]).select(
        "merchant", "canonical_merchant", match_type.alias("match"), "tx_count"
    )


def _normalize_name(merchant: Column) -> Column:
    unprefixed = F.regexp_replace(F.lower(merchant), _TERMINAL_PREFIX, "")
    return F.trim(F.regexp_replace(unprefixed, r"\s+", " "))


def _name_hash() -> Column:
    """Return the MD5 digest of `name`, which is shuffled with each key instead of the full text."""
    return F.unhex(F.md5("name"))


def _find_canonical_candidates(
    names: DataFrame, min_frequency_ratio: float
) -> DataFrame:
    """Map the `id` of each likely variant to its most frequent canonical candidate."""
    name = F.col("name")
    base_name = F.substring_index(name, _REMARK_SEPARATOR, 1)

    def hash_key(kind: str, text: Column, *extra_cols: Column) -> Column:
        return F.xxhash64(F.lit(kind), text, "digits", *extra_cols)

    def delete_char(pos: Column) -> Column:
        return F.overlay(name, F.lit(""), pos, 1)

    def transpose_chars(pos: Column) -> Column:
        return F.overlay(name, F.reverse(F.substring(name, pos, F.lit(2))), pos)

    def map_positions(make_key: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), make_key
        )

    substitution_keys = map_positions(
        lambda pos: hash_key("any letter at", delete_char(pos), pos)
    )
    index_keys = F.concat(
        F.array(hash_key("whole", name)),
        map_positions(lambda pos: hash_key("one letter more", delete_char(pos))),
        substitution_keys,
    )
    lookup_keys = F.concat(
        F.array(
            F.xxhash64(F.lit("whole"), base_name, _extract_digits(base_name)),
            hash_key("one letter more", name),
        ),
        map_positions(lambda pos: hash_key("whole", delete_char(pos))),
        map_positions(lambda pos: hash_key("whole", transpose_chars(pos))),
        substitution_keys,
    )

    # Spark would otherwise size partitions by the names, which are far smaller than exploded keys.
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = names.repartition(num_partitions, _name_hash())
    hashed_names = repartitioned.withColumns(
        {"id": _name_hash(), "digits": _extract_digits(name)}
    )
    best_per_key = (
        hashed_names.where(F.col("weight") >= min_frequency_ratio)
        .select("id", "weight", F.explode(index_keys).alias("key"))
        .groupBy("key")
        .agg(F.max(F.struct("weight", "id")).alias("best"))
    )
    lookups = hashed_names.select("id", "weight", F.explode(lookup_keys).alias("key"))
    return (
        join_groups(lookups, best_per_key, ["key"])
        .where(F.col("best.weight") >= F.col("weight") * min_frequency_ratio)
        .groupBy("id")
        .agg(F.max("best")["id"].alias("original_id"))
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _resolve_canonical_roots(links: DataFrame) -> DataFrame:
    """Resolve each name to its root by pointer jumping; each iteration halves the longest chain."""
    while True:
        links = materialize(links)
        parent_links = links.toDF("original_id", "beyond")
        joined = join_groups(links, parent_links, ["original_id"], "left")
        if joined.where(F.col("beyond").isNotNull()).isEmpty():
            return links
        links = joined.select(
            "id", F.coalesce("beyond", "original_id").alias("original_id")
        )
