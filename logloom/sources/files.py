"""Read directories of log files as numbered lines.

Lines are split on LF only; blank lines and an unterminated last line are included. Invalid UTF-8 is replaced
with U+FFFD. A byte-order mark (BOM) is preserved in the first line, but a BOM-only file has no lines.
Compressed files are decompressed, and uncompressed files of any size are read in parallel splits. As with
all Spark readers, names that start with ``_`` or ``.`` are skipped.

Files must be fully written: a modified file is treated as a new file. Streams process each name only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from logloom.functions.text import decode_utf8
from logloom.session import clone_session
from logloom.storage import materialize, resolve_worker_filesystem

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CODECS = {
    ".bz2": "bz2",
    ".deflate": "gzip",
    ".gz": "gzip",
    ".gzip": "gzip",
    ".zst": "zstd",
    ".zstd": "zstd",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# By default, a file stream ignores files more than a week older than its newest file.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LineTime:
    """Parses the timestamp in a log line. Lines without one are forward-filled from the previous line.

    :param pattern: a regular expression whose first group captures the timestamp
    :param format: a Spark datetime pattern
    :param zone: the time zone of the timestamps, or None if the format includes an offset
    """

    pattern: str
    format: str
    zone: str | None = "UTC"

    def of(self, line: Column) -> Column:
        ts_text = F.regexp_extract(line, self.pattern, 1)
        if self.zone is None:
            return F.try_to_timestamp(ts_text, F.lit(self.format))
        return F.try_to_timestamp(
            F.concat(ts_text, F.lit(f" {self.zone}")), F.lit(f"{self.format} VV")
        )


# The timestamp at the start of each line of a web server's error log.
ERROR_LOG_TIME = LineTime(r"\A(\d{4}/\d\d/\d\d \d\d:\d\d:\d\d)", "yyyy/MM/dd HH:mm:ss")


@dataclass(frozen=True)
class LogFolder:
    """Recursively reads the files under ``path``, which may be a glob, whose names match the glob ``pattern``.

    :param since: skip files last modified before this time
    :param files_per_trigger: maximum number of files per streaming micro-batch
    :param line_time: parse ``ts`` from the lines. If unset, and for lines before a file's first timestamp,
        ``ts`` is the file's modification time.
    """

    path: str
    pattern: str = "*.log"
    since: datetime | None = None
    files_per_trigger: int | None = None
    line_time: LineTime | None = None

    def __post_init__(self) -> None:
        if not self.path:
            raise ValueError("an input folder is required")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the lines of all files, as described in :meth:`lines_of`."""
        return self.lines_of(self.splits(spark))

    def lines_of(self, splits: DataFrame) -> DataFrame:
        """Convert splits to the standard line schema, with one source per file and ``seq`` starting at 1.

        ``source`` is ``<path>#<file_id>``, so rereading a file produces the same keys, while a
        different file with the same name produces different ones.
        """
        lines = FileScan(splits, self.line_time).lines()
        return lines.selectExpr(
            "concat(path, '#', file_id) AS source", "line_no AS seq", "ts", "line"
        )

    def splits(self, spark: SparkSession) -> DataFrame:
        """Read the files as unnumbered lines, for use by a :class:`FileScan`."""
        # Pin the minimum partition count so splits stay the same across passes, even if the executor count changes.
        min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
            spark.sparkContext.defaultParallelism
        )
        return self._texts(
            clone_session(spark, {_MIN_PARTITIONS_KEY: min_partitions}).read
        )

    def stream_splits(self, spark: SparkSession) -> DataFrame:
        """Stream the :meth:`splits` of newly arriving files. A file never spans micro-batches."""
        # Cap the listing parallelism; otherwise Spark launches one listing task per file in a micro-batch.
        session = clone_session(
            spark,
            {_LISTING_PARALLELISM_KEY: str(2 * spark.sparkContext.defaultParallelism)},
        )
        reader = session.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        return self._texts(reader)

    def contents(self, spark: SparkSession) -> DataFrame:
        """Return each file's ``path`` and its raw bytes as ``content``. Each file must fit in task memory."""
        files = spark.read.load(str(self.path), "binaryFile", **self._listing())
        return self._located(files, "content").select("path", "content")

    def _texts(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return self._located(
            reader.text(str(self.path), lineSep="\n", **self._listing()), "value"
        )

    def _listing(self) -> dict:
        return {"pathGlobFilter": self.pattern, "recursiveFileLookup": True}

    def _located(self, df: DataFrame, column: str) -> DataFrame:
        with_metadata = df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split",
            "_metadata.file_modification_time AS modified_at",
            column,
        )
        return (
            with_metadata
            if self.since is None
            else with_metadata.filter(F.col("modified_at") >= self.since)
        )


class FileScan:
    """A two-pass scan of file splits. The first pass computes per-split statistics; the second numbers lines.

    ``file_id`` is a hash of a file's lines and its modification time in seconds. It is unaffected by
    renaming or compressing the file.
    """

    def __init__(self, splits: DataFrame, line_time: LineTime | None = None) -> None:
        self._line_time = line_time
        parsed_ts = (
            line_time.of(decode_utf8("value"))
            if line_time
            else F.lit(None).cast("timestamp")
        )
        # Row IDs are consecutive within a split, and both passes partition the same file listing identically.
        self._rows = splits.withColumns(
            {"row_id": F.monotonically_increasing_id(), "stated": parsed_ts}
        )
        self._splits = materialize(_summarize_splits(self._rows), "splits")

    def files(self) -> DataFrame:
        """Return the ``path``, ``file_id``, ``modified_at`` and ``line_count`` of each file that has lines."""
        return self._splits.filter("split = 0").select(
            "path", "file_id", "modified_at", "line_count"
        )

    def lines(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Return the lines as ``path``, ``file_id``, ``line_no``, ``ts`` and ``line`` columns.

        :param selected_files: the ``path`` of each file to read, plus any extra columns to add to its lines
        """
        splits = self._splits.drop("modified_at")
        extra_cols = []
        if selected_files is not None:
            splits = materialize(splits.join(selected_files, "path"), "splits")
            extra_cols = selected_files.drop("path").columns
        df = self._rows.join(splits, ["path", "split"])

        line_no = F.col("row_id") + F.col("shift")
        ts = F.col("modified_at")
        if self._line_time:
            split_window = Window.partitionBy("path", "split").orderBy("row_id")
            ts = F.coalesce(
                F.last("stated", ignorenulls=True).over(split_window),
                "stated_before",
                ts,
            )
        bom = F.when(F.col("is_marked") & (line_no == 1), _BYTE_ORDER_MARK)
        line = F.concat_ws("", bom, decode_utf8("value"))
        return df.withColumns({"line_no": line_no, "ts": ts, "line": line}).select(
            "path", "file_id", "line_no", "ts", "line", *extra_cols
        )


def _summarize_splits(df: DataFrame) -> DataFrame:
    split_stats = df.groupBy("path", "modified_at", "split").agg(
        F.count("*").alias("lines"),
        F.max("row_id").alias("last_id"),
        F.sum(F.hash("value").cast("long")).alias("hashes"),
        F.sum(F.crc32(F.col("value").cast("binary"))).alias("checksums"),
        F.max_by("stated", F.when(F.isnotnull("stated"), F.col("row_id"))).alias(
            "last_stated"
        ),
    )
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_totals = [
        F.sum(name).over(file_window) for name in ("lines", "hashes", "checksums")
    ]
    return split_stats.select(
        "path",
        "modified_at",
        "split",
        file_totals[0].alias("line_count"),
        F.hex(F.xxhash64(F.unix_seconds("modified_at"), *file_totals)).alias("file_id"),
        (F.sum("lines").over(file_window.orderBy("split")) - F.col("last_id")).alias(
            "shift"
        ),
        F.last("last_stated", ignorenulls=True)
        .over(preceding_window)
        .alias("stated_before"),
    ).transform(_with_bom_flag)


def _with_bom_flag(splits: DataFrame) -> DataFrame:
    """Add ``is_marked`` by checking each file's first bytes for a BOM, which Spark's line reader strips."""

    def has_bom(uri: str | None) -> bool:
        if uri is None:
            return False
        file_system, path = resolve_worker_filesystem(uri)
        with file_system.open_input_stream(
            path, _CODECS.get(PurePosixPath(path).suffix)
        ) as stream:
            return stream.read(3) == _BYTE_ORDER_MARK.encode()

    def has_bom_batch(uris: pa.Array) -> pa.Array:
        return pa.array(map(has_bom, uris.to_pylist()), pa.bool_())

    first_split_path = F.when(F.col("split") == 0, F.col("path"))
    # Repartition across all cores: there are few rows, but opening each file is slow.
    repartitioned = splits.repartition(
        splits.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned.withColumn(
        "is_marked", F.arrow_udf(has_bom_batch, "boolean")(first_split_path)
    )
