"""Queries that expose each request parsing step, for testing a format or rule against real logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.escapes import C_ESCAPES, count_escapes, unescape
from logloom.functions.text import trim_eol
from logloom.operators import fields, fleet
from logloom.operators.requests import FLAT_COLUMNS, accepted, to_requests
from logloom.operators.rows import LINE_KEY, deduplicate_lines, explode_map
from logloom.operators.templates import (
    AUDIT_FORMAT,
    EXAMPLE,
    POSITIONAL_DIALECT,
    PROXY_FORMAT,
    Template,
)
from logloom.operators.upstreams import UPSTREAM_FIELDS, extract_dependency_calls
from logloom.sources.tables import read_lines, read_table


def trimmed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip trailing CRs and LFs from free-text lines."""
    lines = read_table(spark, data_dir, "trace_lines")
    return lines.select(*LINE_KEY, trim_eol("line").alias("trimmed"))


def decoded_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode web server escape sequences in access lines to make them searchable."""
    lines = read_table(spark, data_dir, "access_lines")
    return lines.select(
        *LINE_KEY,
        unescape("line").alias("decoded"),
        count_escapes("line").alias("escapes"),
    )


def decoded_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode C-style escape sequences in audit lines."""
    return read_table(spark, data_dir, "audit_lines").select(
        *LINE_KEY,
        unescape("line", C_ESCAPES).alias("decoded"),
        count_escapes("line", C_ESCAPES).alias("escapes"),
    )


def matching_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access lines that match the web server template."""
    return fields.matching_lines(read_lines(spark, data_dir, "access_lines"), EXAMPLE)


def access_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse web server lines into one string column per template variable."""
    lines = read_lines(spark, data_dir, "access_lines")
    return fields.extract_fields(lines, EXAMPLE).drop("ts", "line")


def proxy_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse proxy lines into one string column per template variable."""
    return fields.extract_fields(
        read_lines(spark, data_dir, "proxy_lines"), PROXY_FORMAT
    ).drop("ts", "line")


def audit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse audit lines using a dialect with positional variables and C-style escape sequences."""
    lines = read_lines(spark, data_dir, "audit_lines")
    template = Template(AUDIT_FORMAT, POSITIONAL_DIALECT)
    return fields.extract_fields(lines, template, prefix="f", keep_unmatched=True).drop(
        "ts", "line"
    )


def fleet_field_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fleet lines into name-value pairs using each source's template."""
    lines = read_lines(spark, data_dir, "fleet_lines")
    sources = read_table(spark, data_dir, "log_sources")
    return explode_map(
        fleet.extract_fleet_field_maps(lines, sources).drop("ts", "line"), "fields"
    )


def proxy_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proxy request's start time, duration and the variable that supplied its timestamp."""
    return _matching_proxy_lines(
        spark, data_dir, "time_variable", "start_time", "duration_us"
    )


def proxy_request_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variables of each proxy line that are not mapped to a column or measurement."""
    return explode_map(
        _matching_proxy_lines(spark, data_dir, "properties"), "properties"
    )


def proxy_dependency_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dependency call per upstream attempt in the proxy logs."""
    return extract_dependency_calls(
        deduplicate_lines(proxy_fields(spark, data_dir), *UPSTREAM_FIELDS)
    )


def fleet_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's duration: 0 if its template has no duration field, null if non-numeric."""
    return _matching_fleet_lines(spark, data_dir, "duration_us")


def fleet_response_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status as logged, including non-numeric values."""
    return _matching_fleet_lines(spark, data_dir, "response_code")


def fleet_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's HTTP method from the method variable, falling back to the request line."""
    return _matching_fleet_lines(spark, data_dir, "method")


def fleet_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each request's URL from the variables available in its template."""
    return _matching_fleet_lines(spark, data_dir, "url")


def fleet_operation_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's method, URL without the query string, and operation name used for grouping."""
    return _matching_fleet_lines(
        spark, data_dir, "method", "url_no_query", "operation_name"
    )


def fleet_clients_and_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's client IP address and authenticated user."""
    return _matching_fleet_lines(spark, data_dir, "client_ip", "auth_user")


def fleet_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's byte counts, connection counts and upstream timings as numeric values."""
    return explode_map(
        _matching_fleet_lines(spark, data_dir, "measurements"), "measurements"
    )


def lenient_fleet_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a request for every fleet line that matches its template, with invalid fields set to null."""
    return _matching_fleet_lines(spark, data_dir, *FLAT_COLUMNS)


def _matching_proxy_lines(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    lines = read_lines(spark, data_dir, "proxy_lines")
    return to_requests(lines, PROXY_FORMAT, lenient=True, columns=columns).drop("ts")


def _matching_fleet_lines(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    lines = read_lines(spark, data_dir, "fleet_lines")
    sources = read_table(spark, data_dir, "log_sources")
    parsed = fleet.parse_by_source_template(
        lines, sources, lenient=True, columns=columns
    )
    return accepted(parsed).drop("ts")
