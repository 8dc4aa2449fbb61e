"""Inputs and settings shared by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.jobs.store import get_latest_versions
from logloom.operators.context import CONTEXT_COLUMNS, Context
from logloom.operators.requests import to_requests
from logloom.operators.rows import deduplicate_lines
from logloom.operators.templates import EXAMPLE
from logloom.sinks.output import Output
from logloom.sources.tables import read_lines, read_table
from logloom.storage import scratch_path

# Telemetry context for the standard deployment.
SITE_CONTEXT = Context(destination_key="site-key", role_name="nginx")


def read_web_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of accepted web server requests, including duplicates."""
    return to_requests(
        read_lines(spark, data_dir, "access_lines"), EXAMPLE, columns=columns
    )


def read_distinct_web_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the result of :func:`read_web_requests`, deduplicated by line key."""
    return deduplicate_lines(read_web_requests(spark, data_dir, *columns), *columns)


def read_latest_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each record in the request store."""
    return get_latest_versions(read_table(spark, data_dir, "stored_requests"))


def filter_error_logs(trace_lines: DataFrame) -> DataFrame:
    """Keep only the free-text lines from web server error logs."""
    return trace_lines.filter("endswith(source, '/error')")


def telemetry_overview(output: Output) -> DataFrame:
    """Select the main columns from an output's combined requests and traces."""
    return output.all_records().selectExpr(
        "kind",
        "to_date(day) AS event_date",
        "event_time",
        "source",
        "operation_name",
        "response_code",
        "duration_us",
        "message",
        "severity",
        *CONTEXT_COLUMNS,
    )


def create_scratch_output(spark: SparkSession) -> Output:
    return Output(spark, scratch_path(spark, "output"))
