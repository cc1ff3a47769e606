"""Compute lookback measures for each row over earlier rows with the same key.

Most keys have few rows, so their entire history is shuffled once and processed as a single window
partition. Hot keys, such as a shared guest account, are too large to window row by row. Their rows
are pre-aggregated per timestamp, accumulated in short time blocks, and joined back. Both paths run
in time linear in the row count, whereas a sliding window frame would be re-aggregated for each row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import MICROSECOND, epoch_micros
from tallylake.operators.joins import join_groups
from tallylake.operators.ordering import running_totals
from tallylake.operators.skew import KeyDistribution

_MICROS_COLUMN = "_micros"
_BLOCK_DURATION = timedelta(minutes=10)


@dataclass(frozen=True)
class PriorSum:
    """The sum of `value` over strictly earlier rows; 0 if there are none.

    `within` limits the lookback period. `with_ties` also includes rows with the same timestamp,
    including the current row.
    """

    value: Column
    within: timedelta | None = None
    with_ties: bool = False


@dataclass(frozen=True)
class PriorMax:
    """The maximum of `value` over strictly earlier rows; null if there is none."""

    value: Column


@dataclass(frozen=True)
class IsNew:
    """Whether no strictly earlier row has the same `value`; null if the value is null."""

    value: Column


Measure = PriorSum | PriorMax | IsNew


def with_lookback_measures(
    df: DataFrame,
    key: str,
    time_column: str,
    measures: Mapping[str, Measure],
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate the rows and add one column per lookback measure.

    `lookup_df` is left-joined while the rows are already partitioned by `key`, to avoid a shuffle.
    """
    distribution = KeyDistribution.of(df, key)
    inputs = {_MICROS_COLUMN: epoch_micros(time_column)} | {
        name: measure.value for name, measure in measures.items()
    }
    regular_df = (
        distribution.partition(df.where(~distribution.is_busy))
        .distinct()
        .withColumns(inputs)
    )
    hot_df = df.where(distribution.is_busy).distinct().withColumns(inputs)
    regular_df = _compute_regular_key_measures(regular_df, key, measures)
    hot_df = _compute_hot_key_measures(hot_df, key, measures)
    columns = [*df.columns, *measures]
    if lookup_df is not None:
        regular_df = regular_df.join(lookup_df, key, "left")
        hot_df = distribution.join(
            distribution.deal(hot_df, time_column),
            lookup_df.where(distribution.is_busy),
            "left",
        )
        columns += lookup_df.drop(key).columns
    return hot_df.select(*columns).union(regular_df.select(*columns))


def _compute_regular_key_measures(
    df: DataFrame, key: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute measures for regular keys. A bounded sum is the difference of two running totals."""
    window = Window.partitionBy("block").orderBy(_MICROS_COLUMN)

    def aggregate_older_than(age: timedelta, aggregate: Column) -> Column:
        frame_end = -(age // MICROSECOND) - 1
        return aggregate.over(window.rangeBetween(Window.unboundedPreceding, frame_end))

    def build_measure_expr(name: str, measure: Measure) -> Column:
        if isinstance(measure, IsNew):
            first_seen = F.min(_MICROS_COLUMN).over(Window.partitionBy("block", name))
            return F.when(F.col(name).isNotNull(), F.col(_MICROS_COLUMN) == first_seen)
        if isinstance(measure, PriorMax):
            return aggregate_older_than(timedelta(0), F.max(name))
        total = F.zeroifnull(aggregate_older_than(timedelta(0), F.sum(name)))
        if measure.within:
            total -= F.zeroifnull(aggregate_older_than(measure.within, F.sum(name)))
        if measure.with_ties:
            total += F.zeroifnull(F.sum(name).over(window.rangeBetween(0, 0)))
        return total

    measure_exprs = {
        name: build_measure_expr(name, measure) for name, measure in measures.items()
    }
    return df.withColumn("block", F.col(key)).withColumns(measure_exprs)


def _compute_hot_key_measures(
    df: DataFrame, key: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute measures for hot keys by pre-aggregating and joining the results back."""
    result = df
    sums = _filter_by_type(measures, PriorSum)
    maxima = list(_filter_by_type(measures, PriorMax))
    if sums or maxima:
        history = _compute_history_per_timestamp(df, key, sums, maxima)
        result = join_groups(df.drop(*sums, *maxima), history, [key, _MICROS_COLUMN])
    for name in _filter_by_type(measures, IsNew):
        first_seen = df.groupBy(key, name).agg(F.min(_MICROS_COLUMN).alias("_first"))
        is_new = F.when(
            F.col(name).isNotNull(), F.col(_MICROS_COLUMN) == F.col("_first")
        )
        result = (
            join_groups(result, first_seen, [key, name])
            .withColumn(name, is_new)
            .drop("_first")
        )
    return result


def _filter_by_type(measures: Mapping[str, Measure], measure_type: type) -> dict:
    return {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, measure_type)
    }


def _compute_history_per_timestamp(
    df: DataFrame, key: str, sums: Mapping[str, PriorSum], maxima: Sequence[str]
) -> DataFrame:
    """Compute measures per key and timestamp, retracting expired values with negated deltas."""
    per_timestamp = df.groupBy(key, _MICROS_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    lookback_micros = {
        name: measure.within // MICROSECOND
        for name, measure in sums.items()
        if measure.within
    }
    delays = F.array(
        *(F.lit(delay).cast("long") for delay in {0, *lookback_micros.values()})
    )
    is_original = F.col("_delay") == 0

    def build_delta(name: str) -> Column:
        value = F.when(is_original, F.col(name))
        if name in lookback_micros:
            return value.when(F.col("_delay") == lookback_micros[name], -F.col(name))
        return value

    deltas = per_timestamp.withColumn("_delay", F.explode(delays)).withColumns(
        {
            _MICROS_COLUMN: F.col(_MICROS_COLUMN) + F.col("_delay"),
            **{name: build_delta(name) for name in [*sums, *maxima]},
        }
    )
    cumulative = running_totals(
        deltas,
        [key],
        _MICROS_COLUMN,
        _BLOCK_DURATION // MICROSECOND,
        list(sums),
        maxima,
        inclusive=False,
    )
    measure_exprs = {name: F.col(f"running_{name}") for name in [*sums, *maxima]}
    for name, measure in sums.items():
        if measure.with_ties:
            measure_exprs[name] += F.zeroifnull(name)
    return (
        cumulative.where(is_original)
        .withColumns(measure_exprs)
        .select(key, _MICROS_COLUMN, *measure_exprs)
    )
