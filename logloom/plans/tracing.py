"""Queries over free-text logs: filters, traces, batches, entries and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import messages
from logloom.analytics.search import search_logs
from logloom.jobs.handlers import SeverityRouter, StatsHandler, TraceHandler
from logloom.jobs.ingest import ingest, ingest_fleet_traces, to_telemetry
from logloom.models.templates import mine_templates
from logloom.operators.context import CONTEXT_COLUMNS, Context
from logloom.operators.multiline import join_multiline_entries
from logloom.operators.rows import LINE_KEY
from logloom.operators.traces import LineFilter, filter_lines, to_traces
from logloom.plans.inputs import SITE_CONTEXT, create_scratch_output
from logloom.sources.tables import LINE_TABLES, read_lines, read_table

PROBLEM_PATTERNS = ("ERROR|FATAL", "(?i)timeout", r"\[(error|crit)\]")
NOISE_PATTERNS = ("health", " DEBUG ")
SEARCH_PATTERNS = (
    "(?i)ÜBERSCHRITTEN|JÜNKES|NAÏVE",
    "depth[[:punct:]]{2}",
    " rt=[[:^digit:]]",
)

SEVERITY_ROUTES = (
    ("crit", LineFilter([r" FATAL |\[(crit|alert|emerg)\]"])),
    ("err", LineFilter([r" ERROR |\[error\]"])),
    ("warn", LineFilter([r" WARN |\[warn\]|timeout"])),
    ("info", LineFilter([r" INFO |\[(info|notice)\]"])),
    ("verbose", LineFilter([" DEBUG "])),
)


def problem_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that report an error or a timeout."""
    return filter_lines(_lines(spark, data_dir), include=PROBLEM_PATTERNS)


def lines_without_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out health checks and debug output."""
    return filter_lines(_lines(spark, data_dir), exclude=NOISE_PATTERNS)


def problem_lines_without_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both the problem and noise filters. Exclude patterns take precedence."""
    return filter_lines(_lines(spark, data_dir), PROBLEM_PATTERNS, NOISE_PATTERNS)


def line_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line to a trace with the default severity."""
    return to_traces(_lines(spark, data_dir))


def problem_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each problem line to a trace with a fixed error severity."""
    return to_traces(problem_lines(spark, data_dir), severity="ERR")


def trace_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's context, with the role name and instance defaulting to the hostname."""
    sources = read_table(spark, data_dir, "log_sources")
    traces = to_telemetry(
        _lines(spark, data_dir),
        TraceHandler(),
        Context(SITE_CONTEXT.destination_key),
        sources,
    )
    return traces.select(*LINE_KEY, *CONTEXT_COLUMNS)


def batched_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one trace per source and 10-second batch, quarantining lines without a timestamp."""
    output = create_scratch_output(spark)
    ingest(
        _lines(spark, data_dir),
        TraceHandler(batch_seconds=10),
        SITE_CONTEXT,
        output,
        keep_raw=False,
    )
    return output.traces().selectExpr(
        "source", "trace_time AS batch_start", "message", "line_count", "severity"
    )


def routed_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest traces, assigning severities with five routing filters over the same log."""
    lines = read_lines(spark, data_dir, "trace_lines")
    output = create_scratch_output(spark)
    ingest(lines, SeverityRouter(SEVERITY_ROUTES), SITE_CONTEXT, output, keep_raw=False)
    return output.traces().select(*LINE_KEY, "severity", "trace_time", "message")


def fleet_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all free-text logs using each source's filters, batch interval, severity and context."""
    sources = read_table(spark, data_dir, "log_sources")
    output = create_scratch_output(spark)
    ingest_fleet_traces(_lines(spark, data_dir), sources, output, keep_raw=False)
    return output.traces().selectExpr(
        "source",
        "seq AS first_seq",
        "trace_time",
        "message",
        "line_count",
        "severity",
        *CONTEXT_COLUMNS,
    )


def stats_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metrics with a custom handler and return its records and errors."""
    handler = StatsHandler()
    output = create_scratch_output(spark)
    ingest(_lines(spark, data_dir), handler, SITE_CONTEXT, output)
    metrics = output.records(handler.kind, handler.schema).select(
        *LINE_KEY, "token_no", "name", "value"
    )
    errors = output.quarantine().selectExpr(*LINE_KEY, "reason AS error")
    return metrics.unionByName(errors, allowMissingColumns=True)


def multiline_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stack traces and other indented continuation lines into multiline log entries."""
    return join_multiline_entries(_lines(spark, data_dir))


def message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message patterns (numbers and IDs masked) with counts and first and last occurrences."""
    return messages.message_patterns(read_lines(spark, data_dir, "trace_lines"))


def pattern_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message patterns that are new or spike in frequency on a given day."""
    return messages.pattern_spikes(read_lines(spark, data_dir, "trace_lines"))


def mined_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's mined template and its space-separated parameter values."""
    return mine_templates(read_lines(spark, data_dir, "trace_lines")).selectExpr(
        *LINE_KEY,
        "template_id",
        "template",
        "array_join(parameters, ' ') AS parameters",
    )


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all raw logs and return each match with two context lines before and after it."""
    logs = {
        name.removesuffix("_lines"): read_table(spark, data_dir, name)
        for name in LINE_TABLES
    }
    return search_logs(logs, SEARCH_PATTERNS, around=2)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trace_lines")
