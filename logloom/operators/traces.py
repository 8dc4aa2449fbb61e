"""Filter free-text logs, assign severity levels, and build one trace per line or batch."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.patterns import is_valid_pattern, matches
from logloom.functions.text import trim_eol
from logloom.operators.batching import batch_lines

# Maps each accepted lowercase severity name to its canonical level.
SEVERITIES = {
    "verbose": "Verbose",
    "information": "Information",
    "info": "Information",
    "warning": "Warning",
    "warn": "Warning",
    "error": "Error",
    "err": "Error",
    "critical": "Critical",
    "crit": "Critical",
}
DEFAULT_SEVERITY = "Information"

# Rejection reason for a line that passes the filter and needs batching but has no timestamp.
UNTIMED = "untimed"


@dataclass(frozen=True)
class LineFilter:
    """A filter that keeps lines matching at least one ``include`` pattern and no ``exclude`` pattern.

    An empty ``include`` matches every line. Each pattern is a separate regular expression that may
    match anywhere in the line after trailing CRs and LFs are stripped.
    """

    include: Sequence[str] = ()
    exclude: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.include, str) or isinstance(self.exclude, str):
            raise TypeError("include and exclude are lists of patterns")

    def check(self, spark: SparkSession) -> None:
        """Validate the patterns up front, so an invalid regex raises ``ValueError`` before the job runs."""
        patterns = [*self.include, *self.exclude]
        if not patterns:
            return
        validity_checks = [is_valid_pattern(F.lit(pattern)) for pattern in patterns]
        for pattern, is_valid in zip(
            patterns, spark.sql("VALUES (0)").select(*validity_checks).first()
        ):
            if not is_valid:
                raise ValueError(
                    f"pattern {pattern!r} is not a valid regular expression"
                )

    def keeps(self, line: Column | str = "line") -> Column:
        text = trim_eol(line)

        def matches_any(patterns: Sequence[str]) -> Column:
            conditions = (matches(text, pattern) for pattern in patterns)
            return reduce(operator.or_, conditions, F.lit(False))

        is_included = matches_any(self.include) if self.include else F.lit(True)
        return is_included & ~matches_any(self.exclude)


def severity_level(name: str) -> str:
    """Return the canonical level for a severity name, ignoring case. Raise ``ValueError`` if unknown."""
    if name.lower() not in SEVERITIES:
        raise ValueError(
            f"unknown severity {name!r}; use one of {', '.join(SEVERITIES)}"
        )
    return SEVERITIES[name.lower()]


def filter_lines(
    lines: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the lines that pass :class:`LineFilter`, unchanged. Supports batch and streaming DataFrames."""
    line_filter = LineFilter(include, exclude)
    line_filter.check(lines.sparkSession)
    return lines.filter(line_filter.keeps())


def to_traces(
    lines: DataFrame, severity: str = DEFAULT_SEVERITY, batch_seconds: int = 0
) -> DataFrame:
    """Build one trace per line, or per batch of a source's lines if ``batch_seconds`` is positive.

    ``severity`` applies to every trace and is never parsed from the line.
    """
    level = severity_level(severity)
    traces = (
        batch_lines(lines, batch_seconds)
        if batch_seconds > 0
        else to_single_line_messages(lines)
    )
    return traces.withColumn("severity", F.lit(level))


def to_single_line_messages(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert each line to a message, stripping the line ending and retaining ``passthrough_columns``."""
    return lines.select(
        "source",
        "seq",
        F.col("ts").alias("trace_time"),
        trim_eol("line").alias("message"),
        F.lit(1).cast("long").alias("line_count"),
        *passthrough_columns,
    )


def route_by_severity(
    lines: DataFrame, routes: Sequence[tuple[str, LineFilter]]
) -> DataFrame:
    """Emit one trace per line and matching ``(severity, filter)`` route, in a single scan."""
    levels = F.array(
        *(
            F.when(line_filter.keeps("message"), severity_level(name))
            for name, line_filter in routes
        )
    ).cast("array<string>")
    return (
        to_single_line_messages(lines)
        .withColumn("severity", F.explode(levels))
        .dropna(subset="severity")
    )
