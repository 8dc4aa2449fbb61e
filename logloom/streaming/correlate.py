"""Stream-stream join that correlates failed requests with other logs from the same host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.status import is_failure
from logloom.functions.text import trim_eol
from logloom.functions.times import micros_between, seconds_before, slot_number
from logloom.operators.rows import LINE_KEY
from logloom.operators.settings import with_hostname
from logloom.sinks.tables import Table
from logloom.streaming.runner import start_table_stream


def failure_pairs_table(spark: SparkSession, path: str) -> Table:
    schema = """
        source string, seq bigint, trace_source string, trace_seq bigint, operation_name string,
        message string, offset_us bigint
    """
    return Table(spark, path, schema)


def start_failure_pairs(
    requests: DataFrame,
    trace_lines: DataFrame,
    sources: DataFrame,
    table: Table,
    *,
    seconds: int = 5,
    until_drained: bool = False,
) -> StreamingQuery:
    """Join each failed request to its host's log lines read within ``seconds`` of it, and write the pairs.

    The join key is the hostname and time bucket, which spreads a skewed host across all tasks and limits
    each request's candidate lines to two buckets. Late rows are never dropped.
    """

    def enrich_and_deduplicate(df: DataFrame) -> DataFrame:
        enriched = with_hostname(df.filter("ts IS NOT NULL"), sources, "inner")
        return enriched.dropDuplicates([*LINE_KEY, "ts"])

    bucket_seconds = 2 * max(seconds, 1)
    first_bucket = slot_number(seconds_before("ts", seconds), bucket_seconds)
    failed_requests = enrich_and_deduplicate(
        requests.filter(is_failure("response_code"))
    ).withColumn("slot", F.explode(F.array(first_bucket, first_bucket + 1)))
    lines = enrich_and_deduplicate(trace_lines).select(
        F.col("hostname").alias("trace_hostname"),
        slot_number("ts", bucket_seconds).alias("trace_slot"),
        F.col("source").alias("trace_source"),
        F.col("seq").alias("trace_seq"),
        F.col("ts").alias("trace_ts"),
        trim_eol("line").alias("message"),
    )
    tolerance = f"INTERVAL {seconds:d} SECONDS"
    in_range = f"trace_ts >= ts - {tolerance} AND trace_ts <= ts + {tolerance}"
    pairs = failed_requests.join(
        lines, F.expr(f"hostname = trace_hostname AND slot = trace_slot AND {in_range}")
    )
    pairs = pairs.select(
        *LINE_KEY,
        "trace_source",
        "trace_seq",
        "operation_name",
        "message",
        micros_between("ts", "trace_ts").alias("offset_us"),
    )
    return start_table_stream(pairs, table, until_drained=until_drained)
