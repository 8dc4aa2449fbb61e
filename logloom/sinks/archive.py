"""A plain-text archive of raw lines, for tools that read logs in their original format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import day_label
from logloom.operators.rows import create_empty_df
from logloom.sources.files import FileScan, LogFolder
from logloom.storage import Folder


def archive_as_text(lines: DataFrame, path: str) -> None:
    """Append LF-terminated lines to text files partitioned by log and day. Requires a ``log`` column.

    This does not shuffle. Within a file, each source's lines are sorted by ``seq``.
    """
    with_day = lines.withColumn("day", day_label("ts"))
    sorted_lines = with_day.sortWithinPartitions("log", "day", "source", "seq").select(
        "log", "day", "line"
    )
    sorted_lines.write.mode("append").partitionBy("log", "day").text(path, lineSep="\n")


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive as ``line``, ``log`` and ``day`` columns, splitting lines on LF only."""
    schema = "line string, log string, day string"
    if not Folder(spark, path).names("log="):
        return create_empty_df(spark, schema)

    def extract_partition_value(name: str) -> Column:
        # Decode twice: Spark escapes the value in the directory name, then URL-encodes the path.
        escaped = F.regexp_extract("path", f".*/{name}=([^/]*)/", 1)
        return F.url_decode(
            F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%252B")))
        ).alias(name)

    scan = FileScan(LogFolder(path, "*.txt").splits(spark))
    files = scan.files().select(
        "path", extract_partition_value("log"), extract_partition_value("day")
    )
    return scan.lines(files).select("line", "log", "day")


def summarize_archive(archived_lines: DataFrame) -> DataFrame:
    """Compute line and byte counts and an order-independent checksum per log and day, for reconciliation."""
    line_bytes = F.col("line").cast("binary")
    return archived_lines.groupBy("log", "day").agg(
        F.count("*").alias("line_count"),
        F.sum(F.length(line_bytes) + 1).alias("byte_count"),
        F.sum(F.crc32(line_bytes)).alias("checksum"),
    )
