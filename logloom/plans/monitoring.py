"""Queries that monitor ingestion and the telemetry it produces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.analytics import ingest_health, segments, telemetry
from logloom.operators import fleet
from logloom.operators.requests import accepted, parse_requests, rejected
from logloom.operators.templates import COMBINED, EXAMPLE, RECOMMENDED
from logloom.operators.traces import LineFilter
from logloom.plans.inputs import read_web_requests
from logloom.plans.tracing import NOISE_PATTERNS
from logloom.sources.tables import LINE_TABLES, read_lines, read_table


def dropped_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected access lines and filtered-out free-text lines per source and minute."""
    parsed = parse_requests(
        read_lines(spark, data_dir, "access_lines"), EXAMPLE, columns=()
    )
    excluded = read_table(spark, data_dir, "trace_lines").filter(
        ~LineFilter(exclude=NOISE_PATTERNS).keeps()
    )
    dropped = (
        rejected(parsed)
        .drop("reason")
        .withColumn("cause", F.lit("rejected"))
        .unionByName(excluded.withColumn("cause", F.lit("filtered")))
    )
    return ingest_health.dropped_per_minute(dropped, "cause", "source")


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile access line counts for each source."""
    return ingest_health.reconcile_line_counts(
        read_lines(spark, data_dir, "access_lines"), EXAMPLE
    )


def format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift from the configured log format, by server and day."""
    templates = {"EXAMPLE": EXAMPLE, "RECOMMENDED": RECOMMENDED, "COMBINED": COMBINED}
    return ingest_health.format_drift(
        read_lines(spark, data_dir, "access_lines"), templates
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag per server to reveal stalls and clock skew."""
    return ingest_health.ingest_lag(
        read_lines(spark, data_dir, "access_lines"), EXAMPLE
    )


def silent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than an hour in which a configured source sent no lines or files."""
    activity_dfs = [
        read_table(spark, data_dir, name).select("source", "ts") for name in LINE_TABLES
    ]
    activity_dfs.append(
        read_table(spark, data_dir, "log_segments").select("source", "modified_at")
    )
    sources = read_table(spark, data_dir, "log_sources")
    return ingest_health.detect_inactive_periods(
        reduce(DataFrame.union, activity_dfs), sources
    )


def duplicate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded log files that can be skipped because another file already contains their content."""
    return segments.duplicate_segments(read_table(spark, data_dir, "log_segments"))


def filter_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches for each configured pattern to identify unused or overly broad rules."""
    lines = read_table(spark, data_dir, "trace_lines")
    sources = read_table(spark, data_dir, "log_sources")
    return ingest_health.filter_rule_hits(lines, sources)


def destination_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute telemetry volume per role and destination under the current settings."""
    lines = read_table(spark, data_dir, "trace_lines")
    sources = read_table(spark, data_dir, "log_sources")
    requests = _read_fleet_requests(spark, data_dir, "url")
    return telemetry.destination_volume(
        requests, accepted(fleet.fleet_traces(lines, sources))
    )


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile value counts and lengths for each property name and destination."""
    requests = fleet.with_custom_properties(
        _read_fleet_requests(spark, data_dir, "properties")
    )
    return telemetry.property_profile(requests)


def measurement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measurements available in each template into hourly metrics per role."""
    return telemetry.measurement_summary(
        _read_fleet_requests(spark, data_dir, "start_time", "measurements")
    )


def query_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report query parameters that leak into telemetry through URLs and referers."""
    return telemetry.query_parameters(
        read_web_requests(spark, data_dir, "url", "http_referer")
    )


def _read_fleet_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    lines = read_lines(spark, data_dir, "fleet_lines")
    sources = read_table(spark, data_dir, "log_sources")
    return accepted(fleet.parse_fleet_requests(lines, sources, columns))
