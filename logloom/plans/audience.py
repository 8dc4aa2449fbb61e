"""Queries on site visitors and their usage patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import traffic, visitors
from logloom.functions.urls import strip_query_and_fragment
from logloom.models import bots
from logloom.plans.inputs import (
    read_distinct_web_requests,
    read_latest_stored_records,
    read_web_requests,
)
from logloom.sinks.tables import Table
from logloom.sources.tables import read_table
from logloom.storage import scratch_path


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests across all servers."""
    columns = ("client_ip", "start_time", "operation_name", "response_code")
    return visitors.client_sessions(
        read_distinct_web_requests(spark, data_dir, *columns)
    )


def client_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clients would exceed a rate limit of 10 requests per minute, and by how much."""
    return visitors.client_bursts(
        read_distinct_web_requests(spark, data_dir, "client_ip", "start_time")
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily sessions reaching each funnel step: item page, cart and checkout."""
    path = strip_query_and_fragment("target")
    steps = {
        "reached_item": path.startswith("/item/"),
        "reached_cart": path == "/cart",
        "reached_checkout": path == "/checkout",
    }
    requests = read_web_requests(spark, data_dir, "client_ip", "start_time", "target")
    return visitors.session_funnel(requests, steps)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention of authenticated users across stored and new requests."""
    columns = ("auth_user", "start_time")
    new_requests = read_web_requests(spark, data_dir, *columns).select(*columns)
    return visitors.user_retention(
        new_requests.union(read_latest_stored_records(spark, data_dir).select(*columns))
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of user accounts connected by shared client IP addresses."""
    return visitors.linked_accounts(
        read_web_requests(spark, data_dir, "auth_user", "client_ip")
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by their importance in the visitor navigation graph."""
    return visitors.page_importance(
        read_distinct_web_requests(spark, data_dir, "http_referer", "url")
    )


def distinct_client_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per site and day, then estimate daily and weekly distinct clients from the sketches."""
    requests = read_distinct_web_requests(
        spark, data_dir, "host", "start_time", "client_ip"
    )
    sketches = Table(spark, scratch_path(spark, "sketches"), traffic.SKETCH_SCHEMA)
    sketches.append(traffic.daily_client_sketches(requests))
    return traffic.trailing_clients(sketches.read())


def bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the bot model on manually labelled IP addresses, save it, and score every client."""
    requests = read_distinct_web_requests(spark, data_dir, *bots.REQUEST_INPUTS)
    labels = read_table(spark, data_dir, "client_labels")
    return bots.train_bot_model(requests, labels, scratch_path(spark, "bot-model"))
