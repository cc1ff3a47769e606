"""Curriculum-based source mixing, with weights that change over the course of training.

A schedule has one row per `source`, with its `weights` at evenly spaced positions from the start of
training (0) to the end (1), linearly interpolated in between. The integral of the weight is the
source's cumulative demand for words. Each source's documents are put in a seeded random order that
repeats every epoch, and each is scheduled where the cumulative demand reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.columns import (
    bind_once,
    prefix_sums,
    unique_column_name,
    split_words,
)
from tallylake.operators.joins import join_groups
from tallylake.operators.ordering import number_rows
from tallylake.sources.workspace import materialize


def build_ramp_schedule(
    docs: DataFrame,
    mean_weights: Sequence[float] = (1, 2, 3),
    source_column: str = "source",
) -> DataFrame:
    """Build a schedule that starts uniform and ramps linearly toward higher-weighted sources.

    `mean_weights` are assigned round-robin to the sources, sorted by code point with null last.
    """
    source = F.col(source_column)
    sources = docs.select(
        source.isNull().alias("unnamed"), source.alias("source")
    ).distinct()
    numbered, _ = number_rows(sources, ["unnamed", "source"], "number")
    index = ((F.col("number") - 1) % len(mean_weights)).cast("int")
    mean = F.lit([float(weight) for weight in mean_weights])[index]
    initial = float(min(mean_weights))
    return numbered.select(
        "source", F.array(F.lit(initial), 2 * mean - initial).alias("weights")
    )


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's `size`, its `source_size` and `target`, and its training `positions`.

    Sizes are word counts. A total of `budget` times the corpus size is allocated to the sources in
    proportion to their integrated weights. Each source is capped at `max_epochs` times its own
    size, and the excess is redistributed to the others. Each source ends within half a document of
    its target, and its documents' position counts differ by at most one. The result is independent
    of the input partitioning.

    A document with null or empty text has size 0 and no positions. Null is treated as a regular
    source. Sources missing from the schedule get zero weight, and null or negative weights count
    as zero. Every row is a document, even if its id is null or duplicated. Other columns pass
    through unless an output column replaces them. Empty input produces empty output.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    size_col, order_col, block_col, plan_col, offset_col = (
        unique_column_name(docs, name)
        for name in ("words", "order", "block", "supply", "offset")
    )
    # Split each source into blocks by ranges of its random order, so no task holds a whole source.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_id = F.shiftright(order_col, 62 - num_partitions.bit_length())
    keyed_docs = docs.withColumns(
        {
            size_col: F.size(split_words(text_column)).cast("long"),
            order_col: F.xxhash64(F.lit(seed), id_column, text_column),
        }
    ).withColumn(
        block_col, F.struct(F.col(source_column).alias("source"), block_id.alias("no"))
    )

    blocks = materialize(
        keyed_docs.groupBy(F.col(block_col).alias("block")).agg(
            F.sum(size_col).alias("size")
        )
    )
    sources = _with_targets(blocks, schedule, budget, max_epochs)
    source_window = Window.partitionBy("block.source").orderBy("block.no")
    block_offset = F.sum("size").over(source_window) - F.col("size")
    block_offsets = blocks.select("block", "block.source", block_offset.alias("start"))
    block_plans = join_groups(block_offsets, sources, ["source"]).select(
        F.col("block").alias(block_col),
        F.struct("start", "source_size", "target", "weights", "demand").alias(plan_col),
    )

    block_window = (
        Window.partitionBy(block_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    plan = F.col(plan_col)
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * plan["source_size"] + F.col(offset_col),
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (F.col(size_col) > 0) & (midpoint < plan["target"])
    )
    return (
        keyed_docs.join(block_plans, block_col)
        .withColumn(
            offset_col,
            plan["start"] + F.sum(size_col).over(block_window) - F.col(size_col) / 2,
        )
        .select(docs["*"], size_col, plan_col, offset_col)
        .withColumns(
            {
                "size": F.col(size_col),
                "source_size": plan["source_size"],
                "target": plan["target"],
                "positions": F.transform(
                    sampled, lambda midpoint: _invert_cumulative_demand(midpoint, plan)
                ),
            }
        )
        .drop(size_col, plan_col, offset_col)
    )


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's `weights` (at least two) and cumulative `demand` at each segment end."""
    clamped = F.transform(
        F.max("weights"), lambda w: F.greatest(w.cast("double"), F.lit(0.0))
    )
    weights = F.col("weights")
    num_segments = F.size("weights") - 1
    areas = F.transform(
        F.slice(weights, 1, num_segments),
        lambda left, i: (left + weights[i + 1]) / (2 * num_segments),
    )
    return (
        schedule.where(F.size("weights") > 0)
        .groupBy("source")
        .agg(clamped.alias("weights"))
        .withColumn(
            "weights",
            F.when(num_segments > 0, weights).otherwise(F.concat(weights, weights)),
        )
        .withColumn("demand", prefix_sums(areas))
    )


def _with_targets(
    blocks: DataFrame, schedule: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source with its size, integrated schedule and `target` word count.

    Uses water-filling: raise the words per unit of weight until no further source hits its cap.
    """
    sizes = blocks.groupBy("block.source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        join_groups(sizes, _integrate_schedule(schedule), ["source"], "left")
    )
    weight = F.coalesce(F.element_at("demand", -1), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= level * weight
        stats = sources.agg(
            F.count_if(is_capped).alias("full"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("settled"),
            F.sum(F.when(~is_capped, weight).cast("decimal(38,18)")).alias(
                "open_weight"
            ),
        ).first()
        if stats.full == prev_capped_count or not stats.open_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), level * weight)
            )
        level = max(
            level, (budget * stats.words - stats.settled) / float(stats.open_weight)
        )
        prev_capped_count = stats.full


def _invert_cumulative_demand(word_offset: Column, plan: Column) -> Column:
    """Return the training position at which a source's cumulative demand reaches `word_offset`."""
    weights, demand = plan["weights"], plan["demand"]
    num_segments = F.size(demand)
    target_demand = word_offset / plan["target"] * F.element_at(demand, -1)

    def solve_in_segment(segment: Column) -> Column:
        left = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        area = (
            target_demand - F.coalesce(F.get(demand, segment - 1), F.lit(0.0))
        ) * num_segments
        # Solve left * x + slope * x^2 / 2 = area, in a form that is also valid for zero slope.
        sqrt_discriminant = F.sqrt(
            F.greatest(left * left + 2 * slope * area, F.lit(0.0))
        )
        fraction = F.coalesce(
            F.try_divide(2 * area, left + sqrt_discriminant), F.lit(0.0)
        )
        return (segment + fraction) / num_segments

    completed_segments = F.size(F.filter(demand, lambda total: total <= target_demand))
    return bind_once(F.least(completed_segments, num_segments - 1), solve_in_segment)


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    position_column: str = "position",
) -> DataFrame:
    """Build the globally sorted training stream, with one row per position from `plan_mix`.

    All columns pass through regardless of name; only `position_column` is added or replaced.
    Ties in position are broken by id.
    """
    nested_columns = (f"row.{name}" for name in (id_column, text_column, source_column))
    wrapped = docs.select(F.struct("*").alias("row"))
    planned = plan_mix(wrapped, schedule, budget, max_epochs, seed, *nested_columns)
    return (
        planned.select("row", F.explode("positions").alias("position"))
        .orderBy("position", f"row.{id_column}")
        .select(F.col("row").withField(position_column, F.col("position")).alias("row"))
        .select("row.*")
    )


def with_stored_order(
    stream: DataFrame, output_column: str = "sequence_no"
) -> DataFrame:
    """Add a zero-based sequence number to a training stream read back from Parquet.

    Spark reads files in arbitrary order, and the next shuffle also loses the order within them.
    Rows are numbered by file path, then row index. The number is null if the input is not
    file-based.
    """
    try:
        metadata = stream.metadataColumn("_metadata")
    except AnalysisException:
        return stream.withColumn(output_column, F.lit(None).cast("long"))
    path_col = unique_column_name(stream, "path")
    offset_col = unique_column_name(stream, "start")
    file_offset = F.sum("count").over(Window.orderBy(path_col)) - F.col("count")
    row_counts = stream.groupBy(metadata["file_path"].alias(path_col)).count()
    # Safe to broadcast: one row per file is smaller than Spark's own file listing.
    file_offsets = F.broadcast(
        materialize(row_counts.select(path_col, file_offset.alias(offset_col)))
    )
    return (
        stream.withColumns(
            {path_col: metadata["file_path"], output_column: metadata["row_index"]}
        )
        .join(file_offsets, path_col)
        .withColumn(output_column, F.col(offset_col) + F.col(output_column))
        .drop(path_col, offset_col)
    )
