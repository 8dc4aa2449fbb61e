"""Ingestion jobs that read log lines and write a raw copy, telemetry and quarantined lines.

Each job writes one load. Pass a stable ``load_id``, such as a scheduler run id, to make reruns
idempotent: they write only the missing output and create no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.jobs.handlers import AccessHandler, LineHandler, TraceHandler
from logloom.operators import fleet, settings
from logloom.operators.context import Context, with_context
from logloom.operators.templates import EXAMPLE
from logloom.sinks.output import REQUEST, TRACE, Output
from logloom.sinks.tables import new_load_id
from logloom.sources.files import LogFolder


def to_telemetry(
    lines: DataFrame,
    handler: LineHandler,
    context: Context,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Run the handler and enrich its records and errors with :func:`as_records`."""
    return as_records(handler.handle(lines), handler.kind, context, sources)


def as_records(
    df: DataFrame, kind: str, context: Context, sources: DataFrame | None = None
) -> DataFrame:
    """Add the ``kind`` and context columns.

    :param sources: lookup table of ``source`` and ``hostname``, for roles that default to the hostname
    """
    if sources is not None:
        df = settings.with_hostname(df, sources)
    return with_context(df, context).withColumn("kind", F.lit(kind))


def write_load(
    lines: DataFrame,
    handler: LineHandler,
    context: Context,
    output: Output,
    load_id: str,
    *,
    keep_raw: bool = True,
) -> None:
    """Process and write one load or micro-batch. The handler must already be set up."""
    if keep_raw:
        lines = output.copy_raw(lines, handler.kind, load_id)
    output.write(to_telemetry(lines, handler, context), load_id)


def ingest(
    lines: DataFrame,
    handler: LineHandler,
    context: Context,
    output: Output,
    *,
    load_id: str | None = None,
    keep_raw: bool = True,
) -> None:
    """Save a raw copy of the lines, run the handler, and write its records and rejected lines.

    :param keep_raw: copy every line before parsing or filtering; the job aborts if the copy fails
    """
    handler.setup(output.spark)
    write_load(
        lines,
        handler,
        context,
        output,
        _scoped_load_id(handler.kind, load_id),
        keep_raw=keep_raw,
    )


def ingest_folder(
    folder: LogFolder,
    handler: LineHandler,
    context: Context,
    output: Output,
    *,
    load_id: str | None = None,
) -> None:
    """Ingest a folder of text files like :func:`ingest`. Files are listed only if handler setup succeeds."""
    if handler.joins_lines and folder.line_time is None:
        raise ValueError("batching files needs the place and form of a line's time")
    handler.setup(output.spark)
    write_load(
        folder.read(output.spark),
        handler,
        context,
        output,
        _scoped_load_id(handler.kind, load_id),
    )


def ingest_web_servers(
    access_lines: DataFrame,
    error_lines: DataFrame,
    sources: DataFrame,
    context: Context,
    output: Output,
    *,
    template: str = EXAMPLE,
    batch_seconds: int = 10,
    load_id: str | None = None,
) -> None:
    """Write requests and batched error logs to one table under the same key (the standard deployment)."""
    load_id = _scoped_load_id("web", load_id)
    logs = [
        (access_lines, AccessHandler(template)),
        (error_lines, TraceHandler(batch_seconds=batch_seconds)),
    ]
    requests, traces = (
        to_telemetry(
            output.copy_raw(lines, handler.kind, load_id), handler, context, sources
        )
        for lines, handler in logs
    )
    output.write(requests.unionByName(traces, allowMissingColumns=True), load_id)


def fleet_request_records(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Parse access logs into records and rejected lines using the per-source settings in ``sources``."""
    parsed = fleet.with_custom_properties(fleet.parse_fleet_requests(lines, sources))
    return parsed.withColumnRenamed("start_time", "event_time").withColumn(
        "kind", F.lit(REQUEST)
    )


def ingest_fleet_requests(
    lines: DataFrame,
    sources: DataFrame,
    output: Output,
    *,
    load_id: str | None = None,
    keep_raw: bool = True,
) -> None:
    """Ingest access logs using their settings in ``sources``. An invalid source doesn't block others."""
    load_id = _scoped_load_id(REQUEST, load_id)
    if keep_raw:
        lines = output.copy_raw(lines, REQUEST, load_id)
    output.write(fleet_request_records(lines, sources), load_id)


def ingest_fleet_traces(
    lines: DataFrame,
    sources: DataFrame,
    output: Output,
    *,
    load_id: str | None = None,
    keep_raw: bool = True,
) -> None:
    """Ingest free-text logs using their settings in ``sources``. An invalid source doesn't block others."""
    load_id = _scoped_load_id(TRACE, load_id)
    if keep_raw:
        lines = output.copy_raw(lines, TRACE, load_id)
    output.write(
        fleet.fleet_traces(lines, sources).withColumn("kind", F.lit(TRACE)), load_id
    )


def _scoped_load_id(kind: str, load_id: str | None) -> str:
    """Suffix the load id with ``kind`` so that different kinds sharing an output and id don't collide."""
    return f"{load_id or new_load_id()}-{kind}"
