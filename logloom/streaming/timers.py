"""Processing-time log batching: a source's first line starts a timer that emits one trace on expiry.

Pending lines are buffered in the raw copy. The only state is a table of active timers, written by every
micro-batch that has work to do. It also records which timers expired, so a replay emits the same traces.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.jobs.handlers import TraceHandler
from logloom.jobs.ingest import as_records
from logloom.operators.batching import batch_messages
from logloom.operators.context import Context
from logloom.sinks.output import TRACE, Output
from logloom.sinks.tables import Table
from logloom.streaming.ingest import ingest_checkpoint
from logloom.streaming.runner import start_load_stream, stop_when

_TIMER_SCHEMA = "source string, opened_ms bigint, first_load string, has_ended boolean"


class WallClockBatches:
    """Batching job for one log. A trace holds the filtered lines received during its timer, in ``seq`` order."""

    def __init__(self, handler: TraceHandler, context: Context, output: Output) -> None:
        if not handler.joins_lines:
            raise ValueError("the batch length must be above 0")
        handler.setup(output.spark)
        self._handler = handler
        self._context = context
        self._output = output
        self._timers = Table(output.spark, f"{output.path}/_timers", _TIMER_SCHEMA)
        self._loads: list[str] = []
        self._next_end_ms, self._is_idle = 0.0, False

    def start(
        self,
        stream: DataFrame,
        to_lines: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    ) -> StreamingQuery:
        """Start or resume the stream. Timers keep running during downtime and expire without new input.

        :param to_lines: converts a micro-batch to log lines, if the stream isn't already in that format
        """
        self._loads, self._next_end_ms, self._is_idle = self._timers.loads(), 0.0, False

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            new_rows = batch_df.filter("tick IS NULL").drop("tick")
            lines = None if new_rows.isEmpty() else to_lines(new_rows)
            # The first micro-batch may be a replay, so it never counts as idle.
            self._is_idle = lines is None and self._next_end_ms == math.inf
            if lines is not None or _now_ms() >= self._next_end_ms:
                self._advance(lines, load_id)

        # Emit a tick every second to trigger micro-batches even when no lines arrive.
        ticks = stream.sparkSession.readStream.load(
            format="rate", numPartitions=1
        ).selectExpr("true AS tick")
        stream_with_ticks = stream.unionByName(ticks, allowMissingColumns=True)
        return start_load_stream(
            stream_with_ticks, process_batch, ingest_checkpoint(self._output, TRACE)
        )

    def stop_after_timers(
        self, query: StreamingQuery, timeout_seconds: float = math.inf
    ) -> bool:
        """Stop the stream once its input is drained and all timers have expired."""
        return stop_when(query, lambda: self._is_idle, timeout_seconds)

    def _advance(self, lines: DataFrame | None, load_id: str) -> None:
        """Expire due timers, start timers for newly active sources, and emit traces for expired timers."""
        raw_table = self._output.raw(TRACE)
        duration_ms = 1000 * self._handler.batch_seconds
        raw_lines = (
            raw_table.read_load()
            if lines is None
            else self._output.copy_raw(lines, TRACE, load_id)
        )
        prior_loads = [load for load in self._loads if load < load_id]

        now_ms = _now_ms()
        prior_timers = self._timers.read_load(*prior_loads[-1:]).filter("NOT has_ended")
        prior_timers = prior_timers.withColumn(
            "has_ended", F.col("opened_ms") + duration_ms <= now_ms
        )
        sources = (
            raw_lines.filter(self._handler.line_filter.keeps())
            .select("source")
            .distinct()
        )
        new_timers = sources.join(
            prior_timers.filter("NOT has_ended"), "source", "anti"
        ).withColumns(
            {
                "opened_ms": F.lit(now_ms),
                "first_load": F.lit(load_id),
                "has_ended": F.lit(False),
            }
        )
        timers = self._timers.read_load(
            self._timers.append(prior_timers.unionByName(new_timers), load_id)
        )

        oldest = dict(
            timers.groupBy("has_ended")
            .agg(F.min(F.struct("first_load", "opened_ms")))
            .collect()
        )
        if expired := oldest.get(True):
            pending = [
                load
                for load in prior_loads
                if load >= expired.first_load and raw_table.has_load(load)
            ]
            self._output.write(
                self._traces(
                    timers.filter("has_ended"), raw_table.read_by_load(*pending)
                ),
                load_id,
            )
        active = oldest.get(False)
        self._loads = [
            *(load for load in prior_loads if active and load >= active.first_load),
            load_id,
        ]
        self._next_end_ms = active.opened_ms + duration_ms if active else math.inf

    def _traces(self, expired_timers: DataFrame, pending_lines: DataFrame) -> DataFrame:
        lines = (
            pending_lines.filter(self._handler.line_filter.keeps())
            .join(expired_timers, "source")
            .filter("load >= first_load")
        )
        batches = lines.groupBy(
            "source", F.timestamp_millis("opened_ms").alias("event_time")
        ).agg(
            F.min("seq").alias("seq"),
            F.sort_array(F.collect_list(F.struct("seq", "line"))).alias("lines"),
        )
        traces = batch_messages(batches).withColumn(
            "severity", F.lit(self._handler.severity)
        )
        return as_records(traces, TRACE, self._context)


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
