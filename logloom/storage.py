"""Shared file system utilities and scratch storage for intermediate results."""

from __future__ import annotations

import re
import string
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_TEMP_SCRATCH_ROOT: ContextVar[Callable[[], str] | None] = ContextVar(
    "passing_root", default=None
)


class Folder:
    """A thin wrapper around a path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def create(self) -> None:
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def set_modified(self, epoch_ms: int) -> None:
        self._file_system.setTimes(self._path, epoch_ms, -1)

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        with closing(self._file_system.open((self / name)._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        with self.draft() as staging:
            with closing(self._file_system.create(staging._path, False)) as stream:
                stream.write(text.encode())
            staging.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a new hidden staging path in this directory, and delete anything left there on exit."""
        staging = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            staging._remove()

    def _remove(self) -> None:
        self._file_system.delete(self._path, True)

    def _remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def resolve_worker_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Spark URI to a PyArrow file system and path, as Python workers lack Hadoop."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path below the shared folder that ``spark.checkpoint.dir`` names.

    It lasts as long as the application does, or the :func:`passing_scratch` around it, so DataFrames may
    go on reading from it.
    """
    get_temp_root = _TEMP_SCRATCH_ROOT.get()
    return f"{get_temp_root() if get_temp_root else _scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running jobs don't leak storage."""
    with ExitStack() as cleanup:

        @cache
        def get_temp_root() -> str:
            return cleanup.enter_context(
                Folder(spark, _scratch_root(spark)).draft()
            ).path

        cleanup.callback(
            _TEMP_SCRATCH_ROOT.reset, _TEMP_SCRATCH_ROOT.set(get_temp_root)
        )
        yield


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, lets multiple consumers reuse one
    computation, and gives Spark accurate size statistics for choosing broadcast joins.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str = "rows", **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return _write_and_reload_with_metrics(
        rows, scratch_path(rows.sparkSession, label), metrics
    )


class LoopScratch:
    """Scratch storage for iterative jobs that retains only the latest iteration's result."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest: Folder | None = None

    def replace(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`materialize_with_metrics`, but delete the previous call's data after the write."""
        folder = Folder(rows.sparkSession, scratch_path(rows.sparkSession, self._label))
        result = _write_and_reload_with_metrics(rows, folder.path, metrics)
        if self._latest:
            self._latest._remove()
        self._latest = folder
        return result


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_and_reload_with_metrics(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return _write_and_reload(observed, path), observation.get


def _scratch_root(spark: SparkSession) -> str:
    base_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    root = Folder(spark, base_dir) / _new_run_name()
    if not root.exists():
        root.create()
        root._remove_at_exit()
    return root.path


@cache
def _new_run_name() -> str:
    return f"logloom-{uuid.uuid4().hex}"
