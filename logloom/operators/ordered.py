"""Skew-resistant running sums and maxima over groups of any size.

A window sends a whole group to one task, and one source, client or route may account for a third of
all rows. Rows are therefore range-partitioned into blocks: a window over per-block aggregates gives
each block its starting value, and a second window runs within each block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from logloom.storage import materialize

# The block ID column. It must be non-decreasing with respect to the ordering column.
BLOCK = "block"

_BLOCKS_PER_PARTITION = 4
_BLOCKS_PER_DOUBLING = 32


def with_quantile_blocks(
    df: DataFrame, order_col: str, num_blocks: int | None = None
) -> DataFrame:
    """Assign rows to roughly equal-sized blocks by a numeric column of unknown distribution.

    Block boundaries are estimated in one scan of that column. They only affect load balancing, never
    the result.
    """
    if num_blocks is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_blocks = _BLOCKS_PER_PARTITION * num_partitions
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    quantiles = (
        df.approxQuantile(order_col, probabilities, 0.25 / num_blocks)
        if probabilities
        else []
    )
    boundaries = sorted(set(quantiles)) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order_col, outputCol=BLOCK
    )
    return bucketizer.transform(df).withColumn(BLOCK, F.col(BLOCK).cast("int"))


def magnitude_block(value_col: str) -> Column:
    """Return a log-scale block ID for durations and other sizes. Each block spans about 2% of its values."""
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BLOCKS_PER_DOUBLING)


def with_running_sums(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<value_col>_running``, the inclusive running sum, and ``<value_col>_total`` per group.

    ``df`` must have a :data:`BLOCK` column, and ``order_col`` must be unique within each group.
    """
    df = materialize(df)
    block_sums_df = df.groupBy(*group_cols, BLOCK).agg(
        *(F.sum(value_col).alias(value_col) for value_col in value_cols)
    )
    group_window = Window.partitionBy(*group_cols)
    offsets_df = block_sums_df.select(
        *group_cols,
        BLOCK,
        *(
            F.sum(value_col)
            .over(_preceding_rows_window(group_cols, BLOCK))
            .alias(f"{value_col}_running")
            for value_col in value_cols
        ),
        *(
            F.sum(value_col).over(group_window).alias(f"{value_col}_total")
            for value_col in value_cols
        ),
    )
    block_window = _preceding_rows_window([*group_cols, BLOCK], order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.join(offsets_df, [*group_cols, BLOCK]).withColumns(
        {
            f"{value_col}_running": F.zeroifnull(f"{value_col}_running")
            + F.sum(value_col).over(block_window)
            for value_col in value_cols
        }
    )


def with_preceding_max(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add ``<value_col>_before``, the maximum over the group's preceding rows, or null if there are none.

    ``df`` must have a :data:`BLOCK` column, and ``order_col`` must be unique within each group.
    """
    output_col = f"{value_col}_before"
    block_max_df = df.groupBy(*group_cols, BLOCK).agg(F.max(value_col).alias(value_col))
    preceding_max_df = block_max_df.select(
        *group_cols,
        BLOCK,
        F.max(value_col)
        .over(_preceding_rows_window(group_cols, BLOCK))
        .alias(output_col),
    )
    max_within_block = F.max(value_col).over(
        _preceding_rows_window([*group_cols, BLOCK], order_col)
    )
    return df.join(preceding_max_df, [*group_cols, BLOCK]).withColumn(
        output_col, F.greatest(output_col, max_within_block)
    )


def _preceding_rows_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
