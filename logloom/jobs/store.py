"""Maintenance jobs for request tables: upserts, backfills and compaction.

Each job ends with a single atomic overwrite of daily partitions, so an interrupted job leaves the
table unchanged and is safe to rerun.
"""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import day_label
from logloom.jobs.handlers import AccessHandler
from logloom.operators.requests import FLAT_COLUMNS, accepted
from logloom.operators.rows import LINE_KEY, deduplicate_lines, latest_versions
from logloom.sinks.output import REQUEST_SCHEMA
from logloom.sinks.tables import DailyTable

# Schema of the table written by :func:`load_requests`.
LOADED_SCHEMA = f"""
    source string, seq bigint, start_time timestamp, {REQUEST_SCHEMA}, properties map<string, string>
"""

_KEY = list(LINE_KEY)
_ROWS_PER_MERGE_TASK = 150_000


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return one row per record key, keeping the one with the latest ``stored_at``."""
    return latest_versions(df, _KEY, "stored_at")


def compact(
    existing: DataFrame, store: DailyTable, keep_from: date | None = None
) -> None:
    """Overwrite ``store`` with the latest version of each record, dropping days before ``keep_from``.

    ``existing`` may be read from ``store`` itself; it remains readable during compaction.
    """
    latest = _with_day(get_latest_versions(existing))
    if keep_from is not None:
        latest = latest.filter(F.to_date("day") >= keep_from)
    store.replace_days(latest.hint("rebalance", "day"), store.days())


def compaction_report(original: DataFrame, store: DailyTable) -> DataFrame:
    """Return daily row and record counts before and after :func:`compact`."""
    grouped = _with_day(original).groupBy(*_KEY)
    before = (
        grouped.agg(
            F.max_by(F.to_date("day"), "stored_at").alias("day"),
            F.count("*").alias("rows"),
        )
        .groupBy("day")
        .agg(F.sum("rows").alias("rows_before"), F.count("*").alias("records"))
    )
    after = (
        store.read()
        .groupBy(F.to_date("day").alias("day"))
        .agg(F.count("*").alias("kept"), F.count("auth_user").alias("with_user"))
    )
    return before.join(after, "day", "left").fillna(0)


def merge_requests(
    store: DailyTable, requests: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert requests into ``store`` by line key.

    Only the affected daily partitions are rewritten. ``requests`` is scanned several times, so it should
    be a materialized table. Returns the ``action`` for each line: ``inserted`` or ``updated``.

    The partition count scales with the row count to keep task size bounded. By default, Spark sizes tasks
    and chooses broadcast joins by compressed size, which greatly underestimates the memory needed for
    requests and especially for their keys.
    """
    incoming = _with_day(requests.withColumn("stored_at", F.lit(load_time)))
    existing = store.read()
    num_partitions = _num_merge_partitions(existing, incoming)
    # The sort-merge join co-partitions the other side of each join with these keys.
    keys = (
        incoming.select(*_KEY)
        .repartition(num_partitions, *_KEY)
        .distinct()
        .hint("merge")
    )

    affected_days = incoming.select("day").union(
        existing.join(keys, _KEY, "semi").select("day")
    )
    days = [row.day for row in affected_days.distinct().collect()]
    unchanged = existing.filter(F.col("day").isin(days)).join(keys, _KEY, "anti")
    upserts = deduplicate_lines(
        incoming.repartition(num_partitions, *_KEY), "stored_at", *FLAT_COLUMNS, "day"
    )
    store.replace_days(unchanged.unionByName(upserts).hint("rebalance", "day"), days)

    existing_keys = existing.select(*_KEY, F.lit("updated").alias("action"))
    return keys.join(existing_keys, _KEY, "left").fillna({"action": "inserted"})


def load_requests(lines: DataFrame, table: DailyTable, handler: AccessHandler) -> None:
    """Write parsed requests by ingestion date, overwriting only the partitions that receive rows."""
    table.replace_days(_requests_by_read_day(lines, handler))


def backfill(
    lines: DataFrame,
    table: DailyTable,
    handler: AccessHandler,
    first_day: date,
    last_day: date,
) -> None:
    """Rebuild the partitions from ``first_day`` through ``last_day``, leaving the others untouched."""
    if first_day > last_day:
        raise ValueError("the first day must not be after the last")
    day_count = (last_day - first_day).days + 1
    start = datetime.combine(first_day, time(), UTC)
    lines_in_range = lines.filter(
        (F.col("ts") >= start) & (F.col("ts") < start + timedelta(day_count))
    )
    days = [(first_day + timedelta(offset)).isoformat() for offset in range(day_count)]
    table.replace_days(_requests_by_read_day(lines_in_range, handler), days)


def _num_merge_partitions(existing: DataFrame, incoming: DataFrame) -> int:
    min_partitions = math.ceil(
        (existing.count() + incoming.count()) / _ROWS_PER_MERGE_TASK
    )
    return max(min_partitions, existing.sparkSession.sparkContext.defaultParallelism)


def _with_day(records: DataFrame) -> DataFrame:
    return records.withColumn("day", day_label(F.coalesce("start_time", "stored_at")))


def _requests_by_read_day(lines: DataFrame, handler: AccessHandler) -> DataFrame:
    requests = accepted(handler.handle(lines)).withColumnRenamed(
        "event_time", "start_time"
    )
    return requests.withColumn("day", day_label("ts")).drop("ts")
