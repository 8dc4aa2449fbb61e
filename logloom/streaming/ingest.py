"""Streaming ingestion: watch directories of rotated log files and apply handlers to streams of lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.jobs.handlers import LineHandler
from logloom.jobs.ingest import fleet_request_records, write_load
from logloom.operators.context import Context
from logloom.sinks.output import REQUEST, Output
from logloom.sinks.tables import Table
from logloom.sources.files import LogFolder
from logloom.storage import Folder
from logloom.streaming.runner import (
    table_checkpoint,
    get_or_store_initial_value,
    start_load_stream,
    start_table_stream,
)


def start_ingest(
    stream: DataFrame,
    handler: LineHandler,
    context: Context,
    output: Output,
    *,
    to_lines: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    until_drained: bool = False,
) -> StreamingQuery:
    """Write the raw copy, telemetry and rejects in a single pass over a stream of lines.

    Each line is written exactly once, even across restarts. The raw copy is written first, and the
    stream fails if that write fails.

    :param to_lines: converts a micro-batch to log lines, if the stream isn't already in that format
    """
    if handler.joins_lines:
        raise ValueError(
            "lines can't be joined one micro-batch at a time; see streaming.batches"
        )
    handler.setup(output.spark)
    return start_load_stream(
        stream,
        lambda batch_df, load_id: write_load(
            to_lines(batch_df), handler, context, output, load_id
        ),
        ingest_checkpoint(output, handler.kind),
        until_drained=until_drained,
    )


def start_fleet_ingest(
    lines: DataFrame,
    read_sources: Callable[[], DataFrame],
    output: Output,
    *,
    until_drained: bool = False,
) -> StreamingQuery:
    """Like :func:`start_ingest`, but parse a fleet's access logs using per-source settings.

    :param read_sources: returns the source settings table. It is called for every micro-batch, so a new
        source or a corrected template takes effect without a restart.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        raw_lines = output.copy_raw(batch_df, REQUEST, load_id)
        output.write(fleet_request_records(raw_lines, read_sources()), load_id)

    return start_load_stream(
        lines,
        write_batch,
        ingest_checkpoint(output, REQUEST),
        until_drained=until_drained,
    )


def follow_folder(
    folder: LogFolder, table: Table, *, until_drained: bool = False
) -> StreamingQuery:
    """Append the lines of each file that appears in the folder to ``table``, exactly once."""
    return start_table_stream(
        with_initial_since(folder, table_checkpoint(table)).stream_splits(table.spark),
        table,
        lambda splits, load_id: table.append(folder.lines_of(splits), load_id),
        until_drained=until_drained,
    )


def ingest_checkpoint(output: Output, kind: str) -> Folder:
    """Return the checkpoint directory of the stream that writes ``kind`` records to ``output``."""
    return Folder(output.spark, output.path) / f"_checkpoints/{kind}"


def with_initial_since(folder: LogFolder, checkpoint: Folder) -> LogFolder:
    """Return ``folder`` with ``since`` pinned to its first-run value, so restarts don't skip new data."""
    requested_since = folder.since.astimezone(UTC).isoformat() if folder.since else ""
    initial_since = get_or_store_initial_value(checkpoint, "since", requested_since)
    return replace(
        folder, since=datetime.fromisoformat(initial_since) if initial_since else None
    )
