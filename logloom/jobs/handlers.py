"""Handlers that parse log lines into records. Jobs manage the source, raw copy, context and outputs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import trim_eol
from logloom.operators.requests import parse_requests
from logloom.operators.templates import Template, as_template
from logloom.operators.traces import (
    DEFAULT_SEVERITY,
    UNTIMED,
    LineFilter,
    route_by_severity,
    severity_level,
    to_traces,
)
from logloom.sinks.output import REQUEST, TRACE


class LineHandler(ABC):
    """Base class for handlers. Subclass it to ingest a custom log format in any batch or streaming job."""

    # The ``kind`` value assigned to the output records.
    kind: str

    # Whether a record can span multiple lines. If so, the handler needs its entire input at once.
    joins_lines = False

    def setup(self, spark: SparkSession) -> None:
        """Run once before any input is read. Raise an exception here to abort the job."""

    @abstractmethod
    def handle(self, lines: DataFrame) -> DataFrame:
        """Parse each line into zero or more records, or a single error row.

        Every output row has the ``source`` and ``seq`` of its input line. Records also have
        ``event_time``, handler-specific columns and optionally ``properties``. Error rows have a
        ``reason`` and the original ``ts`` and ``line``.
        """


class AccessHandler(LineHandler):
    """Parse each access log line into a request. See ``parse_requests`` for the options."""

    kind = REQUEST

    def __init__(
        self,
        template: Template | str | None = None,
        *,
        lenient: bool = False,
        drop_query: bool = False,
    ) -> None:
        self.template = as_template(template)
        self.lenient = lenient
        self.drop_query = drop_query

    def handle(self, lines: DataFrame) -> DataFrame:
        parsed = parse_requests(
            lines, self.template, lenient=self.lenient, drop_query=self.drop_query
        )
        return parsed.withColumnRenamed("start_time", "event_time")


class TraceHandler(LineHandler):
    """Emit one trace per line that passes the filter, or one per batch if ``batch_seconds`` is positive.

    Matching lines without a timestamp can't be batched and are quarantined with the reason ``untimed``.
    """

    kind = TRACE

    def __init__(
        self,
        include: Sequence[str] = (),
        exclude: Sequence[str] = (),
        severity: str = DEFAULT_SEVERITY,
        batch_seconds: int = 0,
    ) -> None:
        self.line_filter = LineFilter(include, exclude)
        self.severity = severity_level(severity)
        self.batch_seconds = batch_seconds
        self.joins_lines = batch_seconds > 0

    def setup(self, spark: SparkSession) -> None:
        self.line_filter.check(spark)

    def handle(
        self, lines: DataFrame, batch_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """:param batch_fn: overrides the default per-load batching of matching lines with a timestamp"""
        filtered = lines.filter(self.line_filter.keeps())
        if batch_fn and self.joins_lines:
            traces = batch_fn(filtered.filter("ts IS NOT NULL")).withColumn(
                "severity", F.lit(self.severity)
            )
        else:
            traces = to_traces(filtered, self.severity, self.batch_seconds)
        if self.joins_lines:
            missing_ts = filtered.filter("ts IS NULL").withColumn(
                "reason", F.lit(UNTIMED)
            )
            traces = traces.unionByName(missing_ts, allowMissingColumns=True)
        return traces.withColumnRenamed("trace_time", "event_time")


class SeverityRouter(LineHandler):
    """Apply multiple independent ``(severity, filter)`` routes to the same log."""

    kind = TRACE

    def __init__(self, routes: Sequence[tuple[str, LineFilter]]) -> None:
        self.routes = [
            (severity_level(name), line_filter) for name, line_filter in routes
        ]

    def setup(self, spark: SparkSession) -> None:
        for _, line_filter in self.routes:
            line_filter.check(spark)

    def handle(self, lines: DataFrame) -> DataFrame:
        return route_by_severity(lines, self.routes).withColumnRenamed(
            "trace_time", "event_time"
        )


class StatsHandler(LineHandler):
    """Emit one metric per ``name=number`` token after `` STATS ``. Any invalid token rejects the line."""

    kind = "metric"
    schema = "token_no int, name string, value bigint"

    _MARK = " STATS "
    _GOOD_TOKENS = r"\A *+(?:[a-z_]++=-?[0-9]{1,18}+(?: ++|\z))*+\z"

    def handle(self, lines: DataFrame) -> DataFrame:
        payload = F.get(F.split(trim_eol("line"), self._MARK, 2), 1)
        tokens = F.when(
            payload.rlike(self._GOOD_TOKENS),
            F.regexp_extract_all(payload, F.lit("[^ ]+"), 0),
        ).otherwise(F.array(F.lit(None)))
        stats_lines = lines.filter(F.col("line").contains(self._MARK))
        return stats_lines.select(
            "*", F.posexplode(tokens).alias("place", "token")
        ).selectExpr(
            *lines.columns,
            "ts AS event_time",
            "nvl2(token, place + 1, NULL) AS token_no",
            "substring_index(token, '=', 1) AS name",
            "bigint(substring_index(token, '=', -1)) AS value",
            "nvl2(token, NULL, 'bad_token') AS reason",
        )
