"""A keyed table for long-running streaming upserts, whose cost doesn't grow with the table's history."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import DAY, slot_number
from logloom.sinks.tables import SNAPSHOT_SUFFIX, KeyedTable
from logloom.storage import Folder

_INDEX_FILE = "_parts.json"


class TimelineTable(KeyedTable):
    """A :class:`KeyedTable` partitioned by a hash bucket of the first key column and a period of ``time_col``.

    Each load stores an index that maps every partition to its loads. An update therefore needs no directory
    listing and reads only the partitions it can affect. Frequently updated partitions are compacted on append.

    :param time_col: a timestamp column that is immutable for a given key
    :param buckets: number of hash buckets; like ``period_seconds``, fixed by the table's first load
    :param loads_per_part: a partition with more loads than this is compacted
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time_col: str,
        *,
        buckets: int = 8,
        period_seconds: int = DAY,
        loads_per_part: int = 8,
    ) -> None:
        super().__init__(spark, path, f"{schema}, part string", key)
        self._time = time_col
        self._loads_per_part = loads_per_part
        self._index = {
            "buckets": buckets,
            "period_seconds": period_seconds,
            "parts": {},
        }
        self.refresh()

    def refresh(self) -> list[str]:
        """Reload the latest index and return all partition names. A writer must call this on startup."""
        if load_ids := self.loads():
            self._index = json.loads(
                self._load_folder(load_ids[-1]).read_text(_INDEX_FILE)
            )
        return list(self._index["parts"])

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self._read_parts(self.refresh())

    def read_load(self, *load_ids: str) -> DataFrame:
        return super().read_load(*load_ids).drop("part")

    def read_since(self, lower_bounds: DataFrame) -> DataFrame:
        """Read the rows at or after ``reach`` for each value of the first key column. For the table's writer."""
        bucket_col = self.key[0]
        min_periods = dict(
            lower_bounds.groupBy(self._bucket())
            .agg(F.min(self._period("reach")))
            .collect()
        )

        def is_in_range(part: str) -> bool:
            bucket, period = map(int, part.split("_"))
            return bucket in min_periods and period >= min_periods[bucket]

        df = self._read_parts(filter(is_in_range, self._index["parts"]))
        return (
            df.join(lower_bounds.select(bucket_col, "reach"), bucket_col)
            .filter(f"{self._time} >= reach")
            .drop("reach")
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> str:
        load_id = super().append(df, load_id)
        self._merge(self._loads_per_part, load_id)
        return load_id

    def compact(self) -> None:
        """Compact every partition. The stream that writes to the table must not be running."""
        self.refresh()
        self._merge(1, max(self.loads(), default=""))

    def superseded(self) -> list[str]:
        """Return the partition paths replaced by compaction, which new readers don't need."""
        active_paths = {folder.path for folder in self._folders(self.refresh())}
        load_dirs = map(self._load_folder, self.loads())
        return sorted(
            {
                f"{load.path}/{name}"
                for load in load_dirs
                for name in load.names("part=")
            }
            - active_paths
        )

    def _merge(self, max_loads: int, last_load_id: str) -> None:
        if to_compact := [
            part
            for part, load_ids in self._index["parts"].items()
            if len(load_ids) > max_loads
        ]:
            self._write_load(
                self._read_parts(to_compact), last_load_id + SNAPSHOT_SUFFIX, to_compact
            )

    def _write_load(
        self, df: DataFrame, load_id: str, partitions: Iterable[str] = ()
    ) -> None:
        """Append the rows to their partitions, replacing the contents of those listed in ``partitions``."""
        loads_by_part = {
            part: ids
            for part, ids in self._index["parts"].items()
            if part not in partitions
        }
        with_partition = df.withColumn(
            "part", F.concat_ws("_", self._bucket(), self._period(self._time))
        )
        with self.folder.draft() as staging_dir:
            with_partition.hint("rebalance", "part").write.parquet(
                staging_dir.path, partitionBy="part"
            )
            for part in (
                name.removeprefix("part=") for name in staging_dir.names("part=")
            ):
                loads_by_part[part] = [*loads_by_part.get(part, []), load_id]
            index = {**self._index, "parts": loads_by_part}
            staging_dir.write_text(_INDEX_FILE, json.dumps(index))
            staging_dir.move_to(self._load_folder(load_id))
        self._index = index

    def _read_parts(self, partitions: Iterable[str]) -> DataFrame:
        return self._current(self._folders(partitions)).drop("part")

    def _folders(self, partitions: Iterable[str]) -> list[Folder]:
        partition_loads = (
            (part, load_id)
            for part in partitions
            for load_id in self._index["parts"][part]
        )
        return [
            self.folder / f"load={load_id}/part={part}"
            for part, load_id in partition_loads
        ]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(self._index["buckets"]))

    def _period(self, time_col: str) -> Column:
        return slot_number(time_col, self._index["period_seconds"])
