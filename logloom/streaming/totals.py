"""Running aggregates over streaming logs, stored in keyed tables.

There is no event-time watermark, so late lines are never dropped. Each micro-batch writes
only the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.analytics.failures import MIN_OUTAGE_FAILURES, is_outage
from logloom.analytics.ingest_health import dropped_per_minute
from logloom.functions.status import request_counts
from logloom.operators.rows import LINE_KEY
from logloom.sinks.tables import KeyedTable
from logloom.streaming.runner import start_table_stream


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate lines by ``LINE_KEY``, regardless of how far apart the duplicates arrive."""
    return stream.dropDuplicates(list(LINE_KEY))


def dropped_minutes_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "minute_start timestamp, reason string, line_count bigint, byte_count bigint"
    )
    return KeyedTable(spark, path, schema, ["minute_start", "reason"])


def start_dropped_minutes(
    rejects: DataFrame, table: KeyedTable, *, until_drained: bool = False
) -> StreamingQuery:
    """Count a stream of rejected lines by ingestion minute and ``reason``."""
    counts = dropped_per_minute(rejects, "reason")
    return start_table_stream(
        counts, table, until_drained=until_drained, output_mode="update"
    )


def operation_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = """
        operation_name string, requests bigint, failures bigint, total_duration_us bigint,
        first_seen timestamp, last_seen timestamp, last_response_code string
    """
    return KeyedTable(spark, path, schema, ["operation_name"])


def start_operation_totals(
    requests: DataFrame, table: KeyedTable, *, until_drained: bool = False
) -> StreamingQuery:
    """Maintain running totals and the latest response code for each operation."""
    latest = F.max(F.struct("start_time", *LINE_KEY, "response_code"))
    totals = (
        deduplicate_stream(requests)
        .groupBy("operation_name")
        .agg(
            *request_counts(),
            F.sum("duration_us").alias("total_duration_us"),
            F.min("start_time").alias("first_seen"),
            latest["start_time"].alias("last_seen"),
            latest["response_code"].alias("last_response_code"),
        )
    )
    return start_table_stream(
        totals, table, until_drained=until_drained, output_mode="update"
    )


def failure_alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "host string, window_start timestamp, requests bigint, failures bigint, failure_rate double"
    return KeyedTable(spark, path, schema, ["host", "window_start"])


def start_failure_alerts(
    requests: DataFrame,
    table: KeyedTable,
    *,
    window: str = "15 minutes",
    slide: str = "5 minutes",
    until_drained: bool = False,
) -> StreamingQuery:
    """Emit an alert as soon as a host's sliding window meets the outage thresholds.

    The alert is retracted if later requests bring the window's failure rate below the threshold.
    """
    window_counts = (
        deduplicate_stream(requests)
        .groupBy(
            "host", F.window("start_time", window, slide)["start"].alias("window_start")
        )
        .agg(*request_counts())
    )
    # Failure counts never decrease, so a window below the minimum has no earlier alert to retract.
    alerts = window_counts.filter(F.col("failures") >= MIN_OUTAGE_FAILURES).withColumns(
        {
            "failure_rate": F.col("failures") / F.col("requests"),
            "withdrawn": ~is_outage(),
        }
    )
    return start_table_stream(
        alerts, table, until_drained=until_drained, output_mode="update"
    )
