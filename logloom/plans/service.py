"""Queries on site and service health: traffic, latency, failures and service calls."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.analytics import calls, failures, latency, traffic
from logloom.functions.status import is_failure
from logloom.functions.text import NO_VALUE
from logloom.models.forecast import forecast_traffic
from logloom.operators.rows import LINE_KEY, deduplicate_lines
from logloom.operators.settings import with_hostname
from logloom.plans.inputs import (
    read_distinct_web_requests,
    read_latest_stored_records,
    read_web_requests,
)
from logloom.plans.parsing import proxy_fields, proxy_request_times
from logloom.sources.tables import read_table

HISTORY_START = datetime(2024, 2, 12, tzinfo=UTC)
HISTORY_END = datetime(2024, 2, 26, tzinfo=UTC)


def route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, errors and latency per route and hour."""
    columns = (
        "operation_name",
        "start_time",
        "response_code",
        "duration_us",
        "client_ip",
    )
    return traffic.route_health(read_distinct_web_requests(spark, data_dir, *columns))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, bytes and clients by day, site and response code, with subtotals."""
    columns = ("start_time", "host", "response_code", "body_bytes_sent", "client_ip")
    return traffic.traffic_rollup(read_distinct_web_requests(spark, data_dir, *columns))


def heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full URLs that account for at least 0.2% of all requests, with estimated counts."""
    return traffic.heavy_hitter_urls(read_distinct_web_requests(spark, data_dir, "url"))


def sampled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample containing every failure and all requests from about 10% of clients."""
    columns = ("client_ip", "operation_name", "response_code")
    sample = traffic.sample_by_client(read_web_requests(spark, data_dir, *columns))
    return deduplicate_lines(sample, *columns, "weight")


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each server's request volume for the last 48 hours of the store from the prior 12 days."""
    return forecast_traffic(
        read_latest_stored_records(spark, data_dir), HISTORY_START, train_days=12
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent requests and busy time for each proxy."""
    request_times = proxy_request_times(spark, data_dir)
    return traffic.peak_concurrency(
        deduplicate_lines(request_times, "start_time", "duration_us")
    )


def operation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles for each operation."""
    requests = read_distinct_web_requests(
        spark, data_dir, "operation_name", "duration_us"
    )
    return latency.operation_percentiles(requests)


def daily_latency_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency quantiles per site and day."""
    requests = read_distinct_web_requests(
        spark, data_dir, "host", "start_time", "duration_us"
    )
    return latency.daily_quantile_estimates(requests)


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest requests per site and day, with the keys of their raw lines."""
    columns = ("start_time", "url", "duration_us", "response_code")
    slowest = latency.slowest_requests(
        read_web_requests(spark, data_dir, "host", *columns)
    )
    return slowest.select("host", "day", "place", *LINE_KEY, *columns)


def latency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's latency in the new logs with its stored history."""
    new_requests = read_distinct_web_requests(
        spark, data_dir, "operation_name", "duration_us"
    )
    return latency.latency_shift(_history(spark, data_dir), new_requests)


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new requests that are much slower than their route's historical baseline."""
    baselines = latency.route_baselines(_history(spark, data_dir))
    requests = read_web_requests(spark, data_dir, "operation_name", "duration_us")
    anomalies = latency.latency_anomalies(requests, baselines)
    return deduplicate_lines(
        anomalies, "route", "duration_us", "usual_us", "spread_us", "score"
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's outages, with their duration and affected clients."""
    columns = ("host", "start_time", "response_code", "client_ip")
    return failures.failure_episodes(
        read_distinct_web_requests(spark, data_dir, *columns)
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's error budget burn rate against a 99% availability SLO."""
    requests = read_distinct_web_requests(
        spark, data_dir, "host", "start_time", "response_code"
    )
    return failures.error_budget_burn(requests)


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of server, site, method, client and user agent common to failed requests."""
    columns = ("host", "method", "client_ip", "http_user_agent", "response_code")
    requests = read_distinct_web_requests(spark, data_dir, *columns)
    requests = requests.withColumn(
        "agent", F.coalesce("http_user_agent", F.lit(NO_VALUE))
    )
    return failures.failure_signatures(
        requests, ("source", "host", "method", "client_ip", "agent")
    )


def failed_request_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each failed request with the trace line nearest in time on the same machine."""
    sources = read_table(spark, data_dir, "log_sources")
    requests = read_web_requests(
        spark, data_dir, "logged_time", "operation_name", "response_code"
    )
    failed = deduplicate_lines(
        requests.filter(is_failure("response_code")), "logged_time", "operation_name"
    )
    traces = with_hostname(read_table(spark, data_dir, "trace_lines"), sources, "inner")
    return failures.with_nearest_trace(with_hostname(failed, sources), traces).drop(
        "hostname"
    )


def service_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site and service dependency map, with call counts, failures and latency."""
    return calls.service_map(proxy_fields(spark, data_dir))


def call_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every proxied call to its root request."""
    return calls.call_chains(proxy_fields(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_latest_stored_records(spark, data_dir).filter(
        F.col("start_time") < HISTORY_END
    )
    return records.dropna(subset=["operation_name", "duration_us"])
