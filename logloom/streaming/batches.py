"""Event-time batching of streaming logs. Late lines are never dropped; they update the affected batches.

A batch is written as soon as it opens, and rewritten with a higher ``revision`` whenever it changes. If a
late line eliminates a batch, a ``withdrawn`` tombstone is written. :class:`Output` reads only current
batches; downstream consumers do the same by keeping the latest revision per ``source`` and ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.times import seconds_before
from logloom.jobs.handlers import AccessHandler, TraceHandler
from logloom.jobs.ingest import as_records, to_telemetry
from logloom.operators.batching import batch_messages, group_into_batches
from logloom.operators.context import Context
from logloom.operators.fleet import TraceFleet
from logloom.operators.rows import aggregate_by_key
from logloom.operators.templates import EXAMPLE
from logloom.sinks.output import REQUEST, TRACE, Output
from logloom.sinks.timeline import TimelineTable
from logloom.storage import materialize
from logloom.streaming.ingest import ingest_checkpoint
from logloom.streaming.runner import start_load_stream

_BATCH_SCHEMA = """
    source string, seq bigint, trace_time timestamp,
    lines array<struct<ts: timestamp, seq: bigint, line: string>>
"""


class LiveBatches:
    """Incrementally maintained batches, stored with their lines in the output directory.

    :param layout: :class:`TimelineTable` options; use more buckets and shorter periods at higher volumes
    """

    def __init__(self, output: Output, **layout: int) -> None:
        path = output.live_batches.path
        self.table = TimelineTable(
            output.spark, path, _BATCH_SCHEMA, ["source", "seq"], "trace_time", **layout
        )

    def add(self, lines: DataFrame, load_id: str) -> DataFrame:
        """Merge in timestamped lines with a ``batch_seconds`` column and return the changed batches.

        Each source is rebatched starting from the batch of its earliest new line, so in-order lines only
        recompute the open batch. Replaying a load is idempotent and returns the same result.
        """
        if not self.table.has_load(load_id):
            seconds = F.max("batch_seconds").cast("long")
            cutoff = seconds_before(F.min("ts"), seconds).alias("reach")
            cutoffs = aggregate_by_key(
                lines, "source", cutoff, seconds.alias("batch_seconds")
            )
            reopened = materialize(self.table.read_since(cutoffs), "reopened")
            existing = reopened.join(cutoffs, "source").selectExpr(
                "source", "batch_seconds", "inline(lines)"
            )
            combined = existing.unionByName(lines.select(existing.columns))
            self.table.revise(
                reopened, group_into_batches(combined, F.col("batch_seconds")), load_id
            )
        return batch_messages(self.table.read_load(load_id)).withColumn(
            "revision", F.lit(load_id)
        )

    def handle(
        self, lines: DataFrame, handler: TraceHandler, load_id: str
    ) -> DataFrame:
        """Apply the handler to a micro-batch, replacing its default batching with :meth:`add`."""
        seconds = F.lit(handler.batch_seconds)
        return handler.handle(
            lines, lambda df: self.add(df.withColumn("batch_seconds", seconds), load_id)
        )


def start_event_time_batches(
    stream: DataFrame,
    handler: TraceHandler,
    context: Context,
    output: Output,
    *,
    to_lines: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    until_drained: bool = False,
    **layout: int,
) -> StreamingQuery:
    """Write a raw copy of a log stream and maintain one trace per event-time batch of filtered lines.

    :param to_lines: converts a micro-batch to log lines, if the stream isn't already in that format
    """
    if not handler.joins_lines:
        raise ValueError("the batch length must be above 0")
    handler.setup(output.spark)
    batches = LiveBatches(output, **layout)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        lines = output.copy_raw(to_lines(batch_df), TRACE, load_id)
        output.write(
            as_records(batches.handle(lines, handler, load_id), TRACE, context), load_id
        )

    return start_load_stream(
        stream,
        write_batch,
        ingest_checkpoint(output, TRACE),
        until_drained=until_drained,
    )


def start_web_servers(
    access_lines: DataFrame,
    error_lines: DataFrame,
    read_sources: Callable[[], DataFrame],
    context: Context,
    output: Output,
    *,
    template: str = EXAMPLE,
    batch_seconds: int = 10,
    until_drained: bool = False,
    **layout: int,
) -> StreamingQuery:
    """Stream the standard deployment's requests and batched error logs to one table under one key.

    :param read_sources: returns the hostname lookup table; called for every micro-batch
    """
    access_handler = AccessHandler(template)
    error_handler = TraceHandler(batch_seconds=batch_seconds)
    batches = LiveBatches(output, **layout)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        def copy_raw(kind: str) -> DataFrame:
            return output.copy_raw(
                batch_df.filter(F.col("kind") == kind).drop("kind"), kind, load_id
            )

        sources = read_sources()
        requests = to_telemetry(copy_raw(REQUEST), access_handler, context, sources)
        traces = as_records(
            batches.handle(copy_raw(TRACE), error_handler, load_id),
            TRACE,
            context,
            sources,
        )
        output.write(requests.unionByName(traces, allowMissingColumns=True), load_id)

    combined = access_lines.withColumn("kind", F.lit(REQUEST)).unionByName(
        error_lines.withColumn("kind", F.lit(TRACE))
    )
    return start_load_stream(
        combined,
        write_batch,
        ingest_checkpoint(output, "web"),
        until_drained=until_drained,
    )


def start_fleet_traces(
    lines: DataFrame,
    read_sources: Callable[[], DataFrame],
    output: Output,
    *,
    until_drained: bool = False,
    **layout: int,
) -> StreamingQuery:
    """Stream a fleet's free-text logs using per-source filters, batch length, severity and context.

    :param read_sources: returns the source settings table; called for every micro-batch
    """
    batches = LiveBatches(output, **layout)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        fleet = TraceFleet(read_sources())
        filtered = fleet.sift(output.copy_raw(batch_df, TRACE, load_id))
        records = fleet.records(
            filtered.singles(), batches.add(filtered.to_batch(), load_id)
        )
        output.write(records.withColumn("kind", F.lit(TRACE)), load_id)

    return start_load_stream(
        lines,
        write_batch,
        ingest_checkpoint(output, TRACE),
        until_drained=until_drained,
    )
