"""The standard Parquet tables of a log warehouse, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.storage import Folder

# `source` identifies one log on one host, `seq` is the line's sequence number, and `ts` is when it was read.
# Delivery is at least once: rows with the same source and seq are duplicates.
LINE_SCHEMA = "source string, seq bigint, ts timestamp, line string"

LINE_TABLES = (
    "access_lines",
    "proxy_lines",
    "fleet_lines",
    "trace_lines",
    "audit_lines",
)

SCHEMAS = {
    **dict.fromkeys(LINE_TABLES, LINE_SCHEMA),
    "log_segments": """
        segment_id bigint, source string, file_name string, modified_at timestamp, content binary
    """,
    "log_sources": """
        source string, kind string, hostname string, destination_key string, role_name string,
        role_instance string, custom_properties array<string>, log_format string,
        no_reject boolean, no_query boolean, include_patterns array<string>,
        exclude_patterns array<string>, batch_seconds int, severity string
    """,
    "stored_requests": """
        source string, seq bigint, stored_at timestamp, start_time timestamp, method string,
        url string, operation_name string, duration_us bigint, response_code string,
        auth_user string, client_ip string, body_bytes_sent double, http_referer string,
        http_user_agent string
    """,
    "client_labels": "client_ip string, is_bot boolean",
}

_MIN_BYTES_PER_TASK = 256 << 10
_ROWS_PER_RUN = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a line table for parsing.

    Parsing costs far more per byte than Spark assumes when it sizes scan tasks, so a table too small
    to use every core is repartitioned in chunks of consecutive rows. Larger tables are not shuffled.
    """
    lines = read_table(spark, data_dir, name)
    scan_partitions = lines.rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * scan_partitions > num_cores:
        return lines
    target_partitions = min(
        Folder(spark, f"{data_dir}/{name}.parquet").size() // _MIN_BYTES_PER_TASK,
        num_cores,
    )
    if target_partitions <= scan_partitions:
        return lines
    chunk_id = (F.col("_metadata.row_index") / _ROWS_PER_RUN).cast("int")
    return (
        lines.withColumn("run", chunk_id)
        .repartitionById(target_partitions, "run")
        .drop("run")
    )


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table that conforms to :data:`LINE_SCHEMA`."""
    return (
        spark.read.schema(LINE_SCHEMA)
        .parquet(path)
        .select("source", "seq", "ts", "line")
    )


def stream_line_table(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files that conform to :data:`LINE_SCHEMA` from a collector's landing directory."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path, recursiveFileLookup=True)
