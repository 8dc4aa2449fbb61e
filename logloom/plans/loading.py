"""Queries that load access logs into tables and destinations, and run table maintenance."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import day_label
from logloom.jobs import store
from logloom.jobs.erasure import erase_clients
from logloom.jobs.handlers import AccessHandler, TraceHandler
from logloom.jobs.ingest import (
    as_records,
    ingest,
    ingest_fleet_requests,
    ingest_web_servers,
    to_telemetry,
)
from logloom.jobs.replay import replay_rejects
from logloom.operators import fleet
from logloom.operators.context import CONTEXT_COLUMNS
from logloom.operators.requests import (
    CORE_COLUMNS,
    FLAT_COLUMNS,
    REQUEST_COLUMNS,
    accepted,
    flatten_requests,
    parse_requests,
    rejected,
)
from logloom.operators.rows import LINE_KEY, explode_map
from logloom.operators.settings import validate_sources
from logloom.operators.templates import COMBINED, EXAMPLE, RECOMMENDED
from logloom.plans.inputs import (
    SITE_CONTEXT,
    filter_error_logs,
    create_scratch_output,
    telemetry_overview,
    read_web_requests,
)
from logloom.sinks.archive import archive_as_text, summarize_archive, read_text_archive
from logloom.sinks.forward import FolderSender, Forwarder, read_delivered
from logloom.sinks.output import REQUEST, Output
from logloom.sinks.tables import DailyTable
from logloom.sources.tables import SCHEMAS, read_lines, read_table
from logloom.storage import scratch_path

MERGE_TIME = datetime(2024, 3, 4, tzinfo=UTC)
BACKFILL_DAYS = date(2024, 2, 28), date(2024, 2, 29)
RETENTION_START = date(2024, 2, 15)


def checked_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's validation error, if any, and its settings with defaults applied."""
    validated = validate_sources(read_table(spark, data_dir, "log_sources"))
    return validated.select(
        "source", "problem", "role_name", "role_instance", "severity"
    )


def access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web server logs as typed requests, quarantining lines that fail to parse."""
    return _read_flat_requests(
        _load_access_lines(spark, data_dir, AccessHandler(EXAMPLE))
    )


def lenient_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web server logs, keeping lines with invalid fields and stripping query strings from URLs."""
    handler = AccessHandler(EXAMPLE, lenient=True, drop_query=True)
    return _read_flat_requests(_load_access_lines(spark, data_dir, handler))


def rejected_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table for web server logs, with each line's rejection reason."""
    return _quarantine_access_lines(spark, data_dir).quarantine().drop("kind", "day")


def rejected_fleet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table for fleet logs parsed in strict mode, regardless of source options."""
    lines = read_lines(spark, data_dir, "fleet_lines")
    sources = read_table(spark, data_dir, "log_sources")
    output = create_scratch_output(spark)
    output.reject(
        rejected(fleet.parse_by_source_template(lines, sources, columns=())), REQUEST
    )
    return output.quarantine().drop("kind", "day")


def replayed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined access lines with the other known templates, falling back to lenient parsing."""
    fallback_handlers = {
        "recommended": AccessHandler(RECOMMENDED),
        "combined": AccessHandler(COMBINED),
        "lenient": AccessHandler(EXAMPLE, lenient=True),
    }
    outcomes = replay_rejects(
        _quarantine_access_lines(spark, data_dir), fallback_handlers, SITE_CONTEXT
    )
    return outcomes.selectExpr(
        *LINE_KEY,
        "first_reason",
        "outcome",
        "event_time AS start_time",
        "operation_name",
        "response_code",
    )


def fleet_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fleet access logs using each source's template, options and context."""
    lines = read_lines(spark, data_dir, "fleet_lines")
    sources = read_table(spark, data_dir, "log_sources")
    output = create_scratch_output(spark)
    ingest_fleet_requests(lines, sources, output, keep_raw=False)
    return output.requests().select(*LINE_KEY, *CORE_COLUMNS, *CONTEXT_COLUMNS)


def fleet_request_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet request's properties with their origin: the log line or the source settings."""
    lines = read_lines(spark, data_dir, "fleet_lines")
    sources = read_table(spark, data_dir, "log_sources")
    requests = accepted(fleet.parse_fleet_requests(lines, sources, ("properties",)))
    merged = fleet.with_custom_properties(
        requests.withColumn("own", F.map_keys("properties"))
    )
    return explode_map(merged, "properties").selectExpr(
        *LINE_KEY,
        "name",
        "value",
        "if(array_contains(own, name), 'line', 'custom') AS origin",
    )


def web_server_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard deployment: requests and batched error logs share one table and destination key."""
    access_lines = read_lines(spark, data_dir, "access_lines")
    sources = read_table(spark, data_dir, "log_sources")
    output = create_scratch_output(spark)
    ingest_web_servers(
        access_lines, _read_error_lines(spark, data_dir), sources, SITE_CONTEXT, output
    )
    return telemetry_overview(output)


def web_server_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union web server requests with unbatched error log lines, without writing any output."""
    sources = read_table(spark, data_dir, "log_sources")
    access_lines = read_lines(spark, data_dir, "access_lines")
    requests = accepted(
        to_telemetry(access_lines, AccessHandler(EXAMPLE), SITE_CONTEXT, sources)
    )
    traces = to_telemetry(
        _read_error_lines(spark, data_dir), TraceHandler(), SITE_CONTEXT, sources
    )
    return requests.unionByName(traces, allowMissingColumns=True).select(
        "kind",
        *LINE_KEY,
        "event_time",
        "operation_name",
        "response_code",
        "message",
        *CONTEXT_COLUMNS,
    )


def text_archive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the access and free-text logs as plain text, then summarize the archive contents."""
    access_lines, trace_lines = (
        read_table(spark, data_dir, f"{log_type}_lines").withColumn(
            "log", F.lit(log_type)
        )
        for log_type in ("access", "trace")
    )
    path = scratch_path(spark, "archive")
    archive_as_text(access_lines.union(trace_lines), path)
    return summarize_archive(read_text_archive(spark, path))


def forwarded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward web server requests to a directory in batches, then read them back and deduplicate."""
    sender = FolderSender(spark, scratch_path(spark, "delivered"))
    Forwarder(sender).forward(
        as_records(
            read_web_requests(spark, data_dir, *REQUEST_COLUMNS), REQUEST, SITE_CONTEXT
        )
    )
    schema = """
        record_id string, destination_key string, start_time timestamp, url string,
        duration_us bigint, response_code string, properties struct<http_user_agent: string>
    """
    records = (
        read_delivered(spark, sender.folder, schema)
        .select("*", "properties.*")
        .drop("properties")
    )
    group_columns = [name for name in records.columns if name != "batch_records"]
    return records.groupBy(*group_columns).agg(
        F.max("batch_records").alias("batch_records")
    )


def merged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new requests into a copy of the request store and report each record's merge action."""
    target = _create_scratch_store(spark)
    store.compact(read_table(spark, data_dir, "stored_requests"), target)
    actions = store.merge_requests(target, access_requests(spark, data_dir), MERGE_TIME)
    merged = (
        target.read()
        .join(actions.hint("merge"), list(LINE_KEY), "left")
        .fillna({"action": "kept"})
    )
    return merged.select(*LINE_KEY, "action", "stored_at", *FLAT_COLUMNS)


def backfilled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days in strict mode, then backfill two days in lenient mode with query strings stripped."""
    lines = read_lines(spark, data_dir, "access_lines")
    table = DailyTable(spark, scratch_path(spark, "requests"), store.LOADED_SCHEMA)
    store.load_requests(lines, table, AccessHandler(EXAMPLE))
    store.backfill(
        lines,
        table,
        AccessHandler(EXAMPLE, lenient=True, drop_query=True),
        *BACKFILL_DAYS,
    )
    return table.read().selectExpr(
        "day AS load_day",
        *LINE_KEY,
        "start_time",
        "url",
        "duration_us",
        "response_code",
    )


def compacted_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the request store, dropping duplicates, old versions and expired days, and report by day."""
    stored = read_table(spark, data_dir, "stored_requests")
    target = _create_scratch_store(spark)
    store.compact(stored, target, RETENTION_START)
    return store.compaction_report(stored, target)


def rows_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase clients with a null ``is_bot`` from copies of the store and raw lines; return remaining rows."""

    def copy_to_daily_table(table_name: str, timestamp_column: str) -> DailyTable:
        table = DailyTable(spark, scratch_path(spark, table_name), SCHEMAS[table_name])
        table.replace_days(
            read_table(spark, data_dir, table_name).withColumn(
                "day", day_label(timestamp_column)
            )
        )
        return table

    requests = copy_to_daily_table("stored_requests", "stored_at")
    raw = copy_to_daily_table("access_lines", "ts")
    erase_clients(
        requests,
        raw,
        read_table(spark, data_dir, "client_labels").filter("is_bot IS NULL"),
    )
    remaining = requests.read().selectExpr(
        "'requests' AS store", "day", *LINE_KEY, "url AS text"
    )
    return remaining.union(raw.read().selectExpr("'raw'", "day", *LINE_KEY, "line"))


def _load_access_lines(
    spark: SparkSession, data_dir: str, handler: AccessHandler
) -> Output:
    output = create_scratch_output(spark)
    ingest(
        read_lines(spark, data_dir, "access_lines"),
        handler,
        SITE_CONTEXT,
        output,
        keep_raw=False,
    )
    return output


def _quarantine_access_lines(spark: SparkSession, data_dir: str) -> Output:
    output = create_scratch_output(spark)
    parsed = parse_requests(
        read_lines(spark, data_dir, "access_lines"), EXAMPLE, columns=()
    )
    output.reject(rejected(parsed), REQUEST)
    return output


def _read_flat_requests(output: Output) -> DataFrame:
    return flatten_requests(output.requests()).select(*LINE_KEY, *FLAT_COLUMNS)


def _read_error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_error_logs(read_table(spark, data_dir, "trace_lines"))


def _create_scratch_store(spark: SparkSession) -> DailyTable:
    return DailyTable(spark, scratch_path(spark, "store"), SCHEMAS["stored_requests"])
