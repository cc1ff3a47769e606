"""Row numbering and running totals for ordered datasets too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.values import collection_literal
from tallylake.sources.workspace import materialize

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number and return the DataFrame with its row count.

    `order_by` must uniquely identify each row. The sort range-partitions the data, splitting even
    rows that tie on the leading columns, and each partition is numbered independently. Only the
    partition sizes are collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    offset = collection_literal(offsets, "array<bigint>")[partition_id]
    index = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(output_col, offset + index + 1), offsets[-1]


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    block_size: int,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add `running_<column>` for each column in `sums` and `maxima`, per key.

    Rows are ordered by the integer `position_col`. Rows at the current position are included only
    if `inclusive` is true. A sum over an empty frame is 0.

    Positions are bucketed into blocks of `block_size`. Each block is aggregated in its own window
    partition and combined with the totals of the preceding blocks, so no task has to process an
    entire key. The added `block` column identifies the key and block; later windows partitioned by
    it need no shuffle.
    """
    block_no = F.call_function("div", F.col(position_col), F.lit(block_size))
    bucketed_df = df.withColumn("block", F.struct(*keys, block_no.alias("block_no")))
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    preceding_blocks_window = (
        Window.partitionBy(*(f"block.{key}" for key in keys))
        .orderBy("block.block_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals_df = (
        bucketed_df.groupBy("block")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .select(
            "block",
            *(
                agg_func(name).over(preceding_blocks_window).alias(f"running_{name}")
                for name, agg_func in agg_funcs.items()
            ),
        )
    )

    block_window = (
        Window.partitionBy("block")
        .orderBy(position_col)
        .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    running_sums = {
        f"running_{name}": F.zeroifnull(f"running_{name}")
        + F.zeroifnull(F.sum(name).over(block_window))
        for name in sums
    }
    running_maxima = {
        f"running_{name}": F.greatest(f"running_{name}", F.max(name).over(block_window))
        for name in maxima
    }
    return bucketed_df.join(preceding_totals_df, "block").withColumns(
        running_sums | running_maxima
    )
