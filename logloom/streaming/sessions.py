"""Sessionization of streaming access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.status import request_counts
from logloom.functions.times import seconds_before
from logloom.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from logloom.sinks.timeline import TimelineTable
from logloom.storage import materialize
from logloom.streaming.runner import start_table_stream
from logloom.streaming.totals import deduplicate_stream


def sessions_table(spark: SparkSession, path: str, **layout: int) -> TimelineTable:
    """Return the sessions table, partitioned by end time to find the sessions a new request can affect."""
    schema = """
        client_ip string, session_start timestamp, session_end timestamp, requests bigint,
        failures bigint
    """
    return TimelineTable(
        spark, path, schema, ["client_ip", "session_end"], "session_end", **layout
    )


def start_sessions(
    requests: DataFrame,
    table: TimelineTable,
    *,
    gap_seconds: int = SESSION_GAP,
    until_drained: bool = False,
) -> StreamingQuery:
    """Incrementally maintain a table of sessions, including open ones.

    The table acts as the state store: each micro-batch merges its requests with the stored sessions they
    can affect and writes the changes. Arbitrarily late requests can therefore extend or merge sessions,
    and high-volume clients are pre-aggregated before the shuffle.
    """

    def upsert_sessions(new_requests: DataFrame, load_id: str) -> None:
        spans = materialize(
            build_activity_spans(new_requests, gap_seconds, *request_counts()).drop(
                "slot"
            ),
            "spans",
        )
        cutoff = seconds_before(F.min("span_start"), gap_seconds).alias("reach")
        existing = table.read_since(spans.groupBy("client_ip").agg(cutoff))
        table.revise(existing, merge_spans(spans.union(existing), gap_seconds), load_id)

    table.refresh()
    return start_table_stream(
        deduplicate_stream(requests),
        table,
        upsert_sessions,
        until_drained=until_drained,
    )
