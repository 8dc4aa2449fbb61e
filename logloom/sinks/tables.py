"""Append-only Parquet tables with atomic, idempotent loads.

A load is written to a hidden staging directory and committed by renaming it to ``load=<id>``. Readers never
see a partial load, rewriting the same ID is a no-op, and loads are never overwritten or deleted. Like
streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.rows import latest_versions, create_empty_df
from logloom.storage import Folder

# ID suffix of a snapshot load, which compacts earlier loads.
SNAPSHOT_SUFFIX = "-snapshot"


def new_load_id() -> str:
    """Generate a unique load ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Table:
    """An append-only table of loads, also readable with ``spark.read.parquet(path)``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)

    def loads(self) -> list[str]:
        """Return the IDs of the committed loads, in order."""
        return [name.removeprefix("load=") for name in self.folder.names("load=")]

    def has_load(self, load_id: str) -> bool:
        return self._load_folder(load_id).exists()

    def append(self, df: DataFrame, load_id: str | None = None) -> str:
        """Append the rows as one load, unless that load already exists, and return its ID."""
        load_id = load_id or new_load_id()
        if not self.has_load(load_id):
            # An earlier attempt at the same load may still be running and commit first.
            with suppress(FileExistsError):
                self._write_load(df, load_id)
        return load_id

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self._scan(self.folder).drop("load")

    def read_load(self, *load_ids: str) -> DataFrame:
        """Read the rows of the given loads."""
        return self.read_by_load(*load_ids).drop("load")

    def read_by_load(self, *load_ids: str) -> DataFrame:
        """Read the rows of the given loads, including the ``load`` column."""
        return self._scan(*map(self._load_folder, load_ids))

    def _scan(self, *folders: Folder) -> DataFrame:
        schema = f"{self.schema}, load string"
        if not folders or not self.folder.exists():
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(folder.path for folder in folders))

    def _load_folder(self, load_id: str) -> Folder:
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(
                f"a load id may hold only letters, digits, '_', '.' and '-': {load_id!r}"
            )
        return self.folder / f"load={load_id}"

    def _write_load(
        self, df: DataFrame, load_id: str, partitions: Iterable[str] = ()
    ) -> None:
        with self.folder.draft() as staging_dir:
            df.write.parquet(staging_dir.path, partitionBy=self.partition_by)
            for name in partitions:
                (staging_dir / name).create()
            staging_dir.move_to(self._load_folder(load_id))


def append_to_tables(df: DataFrame, tables: Mapping[str, Table], load_id: str) -> None:
    """Append each row to the table named in its ``table`` column, evaluating ``df`` only once.

    The tables must share a file system and have the same partition columns. If a run fails between
    commits, rerunning it with the same load ID writes the remaining tables.
    """
    pending_tables = {
        name: table for name, table in tables.items() if not table.has_load(load_id)
    }
    if not pending_tables:
        return
    first_table = next(iter(pending_tables.values()))
    with first_table.folder.draft() as staging_dir:
        df.write.parquet(
            staging_dir.path, partitionBy=["table", *first_table.partition_by]
        )
        for name, table in pending_tables.items():
            partition_dir = staging_dir / f"table={name}"
            partition_dir.create()
            table.folder.create()
            with suppress(FileExistsError):
                partition_dir.move_to(table._load_folder(load_id))


class DailyTable(Table):
    """A table partitioned by the string column ``day``, where each load replaces the partitions it contains."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, f"{schema}, day string", ["day"])

    def replace_days(self, df: DataFrame, days: Iterable[str] = ()) -> None:
        """Atomically replace the day partitions in ``df`` and empty any of ``days`` that have no rows in it."""
        next_version = max(map(int, self.loads()), default=0) + 1
        self._write_load(df, f"{next_version:012d}", [f"day={day}" for day in days])

    def read(self) -> DataFrame:
        """Read the latest version of each day partition. Later loads don't affect the returned DataFrame."""
        return self._scan(*(folders[-1] for folders in self._history().values())).drop(
            "load"
        )

    def days(self) -> list[str]:
        """Return the days written by any load."""
        return sorted(self._history())

    def superseded(self) -> list[str]:
        """Return the paths of replaced day partitions, which can be deleted once no reader uses them."""
        return [
            folder.path
            for folders in self._history().values()
            for folder in folders[:-1]
        ]

    def _history(self) -> dict[str, list[Folder]]:
        versions_by_day: dict[str, list[Folder]] = {}
        for load_dir in map(self._load_folder, self.loads()):
            for name in load_dir.names("day="):
                versions_by_day.setdefault(name.removeprefix("day="), []).append(
                    load_dir / name
                )
        return versions_by_day


class KeyedTable(Table):
    """A table with one row per key, where each append is an upsert.

    A load holds only changed rows, one per key. A row with ``withdrawn`` true is a tombstone that deletes its key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, f"{schema}, withdrawn boolean")
        self.key = list(key)

    def revise(
        self, existing_df: DataFrame, updated_df: DataFrame, load_id: str | None = None
    ) -> None:
        """Replace the table rows in ``existing_df`` with ``updated_df``, writing only the changes."""
        value_struct = F.struct(
            *(name for name in existing_df.columns if name not in self.key)
        )
        old_df = existing_df.select(*self.key, value_struct.alias("old"))
        new_df = updated_df.select(*self.key, value_struct.alias("new"))
        changed_df = new_df.join(old_df, self.key, "full").filter("NOT new <=> old")
        delta_df = changed_df.selectExpr(
            *self.key, "coalesce(new, old) AS row", "new IS NULL AS withdrawn"
        )
        self.append(delta_df.select(*self.key, "row.*", "withdrawn"), load_id)

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self._current(list(map(self._load_folder, self._live_loads())))

    def compact(self) -> None:
        """Write the current rows as a snapshot that later reads start from. Safe while a stream is running."""
        load_ids = self._live_loads()
        if len(load_ids) > 1:
            self.append(
                self._current(list(map(self._load_folder, load_ids))),
                load_ids[-1] + SNAPSHOT_SUFFIX,
            )

    def superseded(self) -> list[str]:
        """Return the paths of loads that predate the last :meth:`compact`, which new readers don't need."""
        superseded_ids = sorted(set(self.loads()) - set(self._live_loads()))
        return [self._load_folder(load_id).path for load_id in superseded_ids]

    def _live_loads(self) -> list[str]:
        load_ids = self.loads()
        latest_snapshot = max(
            (load_id for load_id in load_ids if load_id.endswith(SNAPSHOT_SUFFIX)),
            default="",
        )
        return [load_id for load_id in load_ids if load_id >= latest_snapshot]

    def _current(self, folders: list[Folder]) -> DataFrame:
        versions = self._scan(*folders)
        if len(folders) > 1:
            versions = latest_versions(versions, self.key, "load")
        return versions.filter("withdrawn IS NOT TRUE").drop("load", "withdrawn")
