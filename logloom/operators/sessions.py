"""Sessionize each client's requests using an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    slot_number,
)

SESSION_GAP = 30 * MINUTE


def build_activity_spans(
    requests_df: DataFrame, gap_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Pre-aggregate each client's requests by ``slot``, a time bucket of ``gap_seconds``.

    No gap within a slot is long enough to end a session, so its requests can be collapsed into one
    span. Downstream windows then see one row per slot, regardless of the client's request volume.
    """
    slot = slot_number("start_time", gap_seconds).alias("slot")
    return requests_df.groupBy("client_ip", slot).agg(
        F.min("start_time").alias("span_start"),
        F.max("start_time").alias("span_end"),
        *agg_exprs,
    )


def with_session_start(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Add the start time of the session that each span belongs to. Spans may overlap."""
    client_window = Window.partitionBy("client_ip").orderBy("span_start", "span_end")
    max_preceding_end = F.max("span_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        micros_between(max_preceding_end, "span_start")
        <= gap_seconds * MICROS_PER_SECOND
    )
    flagged_df = spans_df.withColumn(
        "session_start", F.when(is_same_session, None).otherwise(F.col("span_start"))
    )
    return flagged_df.withColumn(
        "session_start", F.max("session_start").over(client_window)
    )


def merge_spans(spans_df: DataFrame, gap_seconds: int, *agg_exprs: Column) -> DataFrame:
    """Merge spans into one row per session. Spans must have ``requests`` and ``failures`` columns."""
    return (
        with_session_start(spans_df, gap_seconds)
        .groupBy("client_ip", "session_start")
        .agg(
            F.max("span_end").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failures"),
            *agg_exprs,
        )
    )
