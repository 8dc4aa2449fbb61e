"""Partition ordered rows into contiguous shards, minimising the size of the largest shard.

Groups are never split, so a shard can only end on a group boundary. Spark computes the boundaries as
prefix sums of the group sizes. A binary search then finds the smallest capacity at which greedy filling
covers all rows. It needs only the boundaries near its split points, and fetches them one page at a time.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.ordered import BLOCK, with_running_sums
from logloom.operators.rows import quoted_columns
from logloom.storage import materialize_with_metrics


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: str,
    size_column: str = "size",
    id_column: str = "doc_id",
    page_size: int = 1024,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within that shard.

    Shards are contiguous ranges ordered by ``group`` and then ``id_column``. They never split a group and
    minimise the maximum sum of ``size_column`` per shard. Within that maximum, sizes are kept balanced.
    Null group keys form one group that sorts first, a null size counts as 0, and a negative size raises
    ``ValueError``. Duplicate rows each get their own slot. A very large group determines the maximum, some
    shards stay empty if there are too few groups, and empty input gives empty output.

    Existing ``shard`` and ``slot`` columns are replaced. All other columns are preserved and carried
    through the sort, so drop large ones first and join them back afterwards.

    :param page_size: number of boundaries per fetch around a split point; does not affect the maximum
    """
    if num_shards < 1 or page_size < 2:
        raise ValueError("there must be at least one shard, and two borders to a page")
    items = df.select(
        F.struct(F.col(group).alias("group"), F.col(id_column).alias("id")).alias(
            "order"
        ),
        F.zeroifnull(size_column).cast("long").alias("bytes"),
        F.struct(*quoted_columns(df.drop("shard", "slot"))).alias("row"),
    )
    items, metrics = materialize_with_metrics(
        items, "items", negative=F.count_if(F.col("bytes") < 0)
    )
    if metrics["negative"]:
        raise ValueError(f"{metrics['negative']} rows have a negative size")

    start_rows = _shard_start_rows(_BoundaryIndex(items, page_size), num_shards)
    numbered = _running_sums(items.withColumn("rows", F.lit(1)), ["rows"])
    row_index = F.col("rows_running") - 1
    starts = F.lit(start_rows).cast("array<long>")
    sharded = numbered.withColumn(
        "shard", _bisect_starts(row_index, starts, num_shards)
    )
    return sharded.select(
        "row.*", "shard", (row_index - F.get(starts, "shard")).alias("slot")
    )


def write_shards(
    df: DataFrame, assignments: DataFrame, path: str, id_column: str = "doc_id"
) -> None:
    """Write rows to a new directory as Parquet, partitioned by ``shard``. Row ids must be unique.

    ``assignments`` is the output of :func:`assign_shards`. A large shard is written by multiple tasks;
    reading its files in name order returns the rows in ``slot`` order.
    """
    sharded = df.drop("shard", "slot").join(
        assignments.select(id_column, "shard", "slot"), id_column, "left"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


class _Boundary(NamedTuple):
    """Cumulative byte, group and row counts at a group boundary."""

    bytes: int
    groups: int
    rows: int


_START_BOUNDARY = _Boundary(0, 0, 0)


class _BoundaryIndex:
    """An index of group boundaries, loaded lazily onto the driver in pages.

    An offset between two loaded but non-adjacent boundaries is assumed to be a boundary, and the gap is
    recorded in ``guessed``. This assumption can only overestimate feasibility, so a plan that is optimal
    under it and uses no assumed boundaries is also the true optimum.
    """

    def __init__(self, items: DataFrame, page_size: int) -> None:
        group_sizes = items.groupBy(F.col("order.group").alias("order")).agg(
            F.sum("bytes").alias("bytes"),
            F.lit(1).alias("groups"),
            F.count("*").alias("rows"),
        )
        running_totals = _running_sums(group_sizes, _Boundary._fields)
        self._table, metrics = materialize_with_metrics(
            running_totals.select(
                *(F.col(f"{name}_running").alias(name) for name in _Boundary._fields)
            ),
            "borders",
            last=F.max(F.array(*_Boundary._fields)),
        )
        self._page_size = page_size
        self._known = [
            _START_BOUNDARY,
            _Boundary(*(metrics["last"] or _START_BOUNDARY)),
        ]
        self.total = self._known[-1].bytes
        self.guessed: set[tuple[int, int]] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or before, and at or after, a byte offset."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._known, offset, key=lambda boundary: boundary.bytes)
        before = self._known[index - 1]
        if before.bytes < offset:
            after = self._known[index]
            if after.groups - before.groups == 1:
                return before.bytes, after.bytes
            self.guessed.add((before.groups, after.groups))
        return offset, offset

    def rows_before(self, offset: int) -> int:
        """Return the number of rows before the loaded boundary at a byte offset."""
        return self._known[bisect_left(self._known, (offset,))].rows

    def fetch_guessed(self) -> None:
        """Load a page of evenly spaced boundaries in each recorded gap, like descending one B-tree level."""
        pages_by_stride = defaultdict(list)
        for gap_start, gap_end in self.guessed:
            stride = 1
            while stride * self._page_size < gap_end - gap_start:
                stride *= self._page_size
            pages_by_stride[stride].append(gap_start // (stride * self._page_size))
        predicates = (
            (F.col("groups") % stride == 0)
            & F.expr(f"groups div {stride * self._page_size}").isin(page_ids)
            for stride, page_ids in pages_by_stride.items()
        )
        fetched = self._table.filter(reduce(or_, predicates)).collect()
        self._known = sorted({*self._known, *(_Boundary(*row) for row in fetched)})


def _shard_start_rows(boundaries: _BoundaryIndex, num_shards: int) -> list[int]:
    """Return the starting row index of each shard."""
    while True:
        capacity = _min_feasible_capacity(boundaries, num_shards)
        boundaries.guessed.clear()
        start_offsets = _shard_start_offsets(boundaries, num_shards, capacity)
        if not boundaries.guessed:
            return [boundaries.rows_before(offset) for offset in start_offsets]
        boundaries.fetch_guessed()


def _min_feasible_capacity(boundaries: _BoundaryIndex, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset, _ = boundaries.around(offset + capacity)
        return offset == boundaries.total

    return bisect_left(range(boundaries.total + 1), True, key=is_feasible)


def _shard_start_offsets(
    boundaries: _BoundaryIndex, num_shards: int, capacity: int
) -> list[int]:
    """Return the starting byte offset of each shard, given a feasible capacity.

    Greedy filling would leave the last shards underfilled. Instead, each shard ends on the boundary nearest
    to an equal share of the remaining bytes, provided that it and all later shards stay within capacity.
    """
    min_starts = [boundaries.total]
    for _ in range(num_shards - 1):
        min_starts.append(boundaries.around(min_starts[-1] - capacity)[1])

    start_offsets = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = start_offsets[-1]
        target_end = start + (boundaries.total - start + remaining_shards) // (
            remaining_shards + 1
        )
        before, after = boundaries.around(max(target_end, min_starts[remaining_shards]))
        prefers_before = before > start and target_end - before <= after - target_end
        start_offsets.append(
            before if prefers_before or after - start > capacity else after
        )
    return start_offsets


def _running_sums(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Add running sums by ``order``. Blocks are range partitions, so a large group can span several tasks."""
    partitioned = df.repartitionByRange("order").withColumn(
        BLOCK, F.spark_partition_id()
    )
    return with_running_sums(partitioned, [], "order", value_columns)


def _bisect_starts(row_index: Column, starts: Column, count: int) -> Column:
    """Binary-search ``count`` sorted starts for the index of the last one that is at most ``row_index``."""
    steps = [1 << power for power in reversed(range(count.bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda index, step: F.when(
            F.get(starts, index + step) <= row_index, index + step
        ).otherwise(index),
    )
