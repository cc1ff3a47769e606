"""Declarative column checks that are evaluated together.

Each relation is scanned once, regardless of the number of checks. Row-level violations are
combined into one value per row and counted before the shuffle. Only key and value checks group the
rows by column value.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.values import collection_literal
from tallylake.operators.joins import union_by_name

# Placeholder `check_no` shared by all row checks of a relation; value checks use their own index.
_ROW_CHECK_SENTINEL = -1


@dataclass(frozen=True)
class Check(ABC):
    """A rule for one column of a named relation. Nulls violate only `NotNull`."""

    relation: str
    column: str
    name: ClassVar[str]


@dataclass(frozen=True)
class RowCheck(Check):
    """A rule evaluated on each row independently. Counts the rows that violate it."""

    @abstractmethod
    def is_broken(self, value: Column) -> Column:
        """Return whether a row with this value violates the rule."""


@dataclass(frozen=True)
class ValueCheck(Check):
    """A rule evaluated on each group of rows with the same value."""

    def suspect(self, value: Column) -> Column:
        """Return the value as a candidate violation, or null if it cannot violate the rule."""
        return value

    def failures(self, row_count: Column) -> Column:
        """Return the failure count for a candidate value that occurs in `row_count` rows."""
        return row_count


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Counts rows with a null value."""

    name = "not_null"

    def is_broken(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class MaxLength(RowCheck):
    """Counts rows whose text has more than `limit` code points."""

    limit: int
    name = "max_length"

    def is_broken(self, value: Column) -> Column:
        return F.length(value) > self.limit


@dataclass(frozen=True)
class InRange(RowCheck):
    """Counts rows with a value below `low` or above `high`."""

    low: int
    high: int
    name = "range"

    def is_broken(self, value: Column) -> Column:
        return ~value.between(self.low, self.high)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Counts the distinct values that are not in `accepted`."""

    accepted: tuple[str, ...]
    name = "accepted_values"

    def suspect(self, value: Column) -> Column:
        return F.when(~value.isin(*self.accepted), value)

    def failures(self, row_count: Column) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Counts the values that occur more than once."""

    name = "unique"

    def failures(self, row_count: Column) -> Column:
        return (row_count > 1).cast("int")


@dataclass(frozen=True)
class UniqueKey(Unique):
    """Counts the rows that a unique index would reject: all but the first for each value."""

    def failures(self, row_count: Column) -> Column:
        return row_count - 1


@dataclass(frozen=True)
class ForeignKey(ValueCheck):
    """Counts the rows whose value is missing from the same column of the `parent` relation."""

    parent: str
    name = "foreign_key"


def run_checks(
    checks: Sequence[Check], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check, pass or fail: `relation`, `column_name`, `test` and `failures`."""
    failure_counts = [
        F.when(F.col("check_no") == check_no, check.failures(F.col("rows")))
        for check_no, check in enumerate(checks)
        if isinstance(check, ValueCheck)
    ]
    failed_row_checks = F.when(
        F.col("check_no") == _ROW_CHECK_SENTINEL,
        F.split("suspect", ",").cast("array<int>"),
    )
    violations = (
        union_by_name(
            [
                *_candidate_violations(checks, relations),
                *_parent_keys(checks, relations),
            ]
        )
        .where(F.col("suspect").isNotNull())
        .groupBy("check_no", "suspect")
        .agg(F.count("*").alias("rows"), F.max("has_parent").alias("has_parent"))
        .where(~F.col("has_parent"))
        .select(
            F.explode(failed_row_checks.otherwise(F.array("check_no"))).alias(
                "check_no"
            ),
            F.coalesce(*failure_counts, "rows").alias("failures"),
        )
    )
    all_checks = violations.sparkSession.range(len(checks), numPartitions=1).toDF(
        "check_no"
    )
    labels = [[check.relation, check.column, check.name] for check in checks]
    label = collection_literal(labels, "array<array<string>>")[F.col("check_no")]
    return (
        union_by_name([violations, all_checks])
        .groupBy("check_no")
        .agg(F.zeroifnull(F.sum("failures")).alias("failures"))
        .select(label[0], label[1], label[2], "failures")
        .toDF("relation", "column_name", "test", "failures")
    )


def _candidate_violations(
    checks: Sequence[Check], relations: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Explode each row into one row per value check, plus one with its failed row check indexes."""
    for name in dict.fromkeys(check.relation for check in checks):
        candidates, failed_row_checks = {}, []
        for check_no, check in enumerate(checks):
            if check.relation == name and isinstance(check, ValueCheck):
                candidates[check_no] = check.suspect(F.col(check.column)).cast("string")
            elif check.relation == name:
                failed_row_checks.append(
                    F.when(check.is_broken(F.col(check.column)), str(check_no))
                )
        if failed_row_checks:
            candidates[_ROW_CHECK_SENTINEL] = F.when(
                F.coalesce(*failed_row_checks).isNotNull(),
                F.concat_ws(",", *failed_row_checks),
            )
        exploded = relations[name].select(F.posexplode(F.array(*candidates.values())))
        yield exploded.select(
            collection_literal(list(candidates), "array<int>")[F.col("pos")].alias(
                "check_no"
            ),
            F.col("col").alias("suspect"),
            F.lit(False).alias("has_parent"),
        )


def _parent_keys(
    checks: Sequence[Check], relations: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    for check_no, check in enumerate(checks):
        if isinstance(check, ForeignKey):
            yield relations[check.parent].select(
                F.lit(check_no).alias("check_no"),
                F.col(check.column).cast("string").alias("suspect"),
                F.lit(True).alias("has_parent"),
            )
