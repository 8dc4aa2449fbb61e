"""Startup validation and defaults for the per-source settings table."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.patterns import is_valid_pattern
from logloom.operators.templates import SERVER_DIALECT
from logloom.operators.traces import DEFAULT_SEVERITY, SEVERITIES

ACCESS, TRACE = "access", "trace"

_ARRAY_COLUMNS = ("custom_properties", "include_patterns", "exclude_patterns")


def validate_sources(sources: DataFrame) -> DataFrame:
    """Apply defaults to each source and add a ``problem`` column, which is null for valid sources.

    ``problem`` names the first failed check, in order: ``kind``, ``custom`` (an entry without ``=``),
    ``pattern``, ``key`` (no destination key), ``format`` (adjacent variables) and ``severity``.
    Null array elements are removed, null arrays become empty, and ``severity`` is normalized to a level.
    """
    return sources.withColumns(_columns_with_defaults()).withColumn(
        "problem", _validation_error()
    )


def get_runnable_sources(sources: DataFrame, kind: str) -> DataFrame:
    """Return the sources of the given kind that pass validation, with defaults applied."""
    return validate_sources(sources.filter(F.col("kind") == kind)).filter(
        "problem IS NULL"
    )


def has_adjacent_variables(log_format: Column) -> Column:
    """Whether a template has two variables with nothing between. False for null."""
    return F.coalesce(log_format.rlike(SERVER_DIALECT.variable * 2), F.lit(False))


def with_hostname(df: DataFrame, sources: DataFrame, how: str = "left") -> DataFrame:
    """Add the ``hostname`` of each row's source."""
    return df.join(sources.select("source", "hostname"), "source", how)


# Cache these expressions: they are slow to build, and streaming jobs validate settings in every micro-batch.


@cache
def _columns_with_defaults() -> dict[str, Column]:
    severity_map = F.create_map(
        *(F.lit(text) for entry in SEVERITIES.items() for text in entry)
    )
    severity = F.lower(F.coalesce("severity", F.lit(DEFAULT_SEVERITY)))
    return {
        **{
            name: F.expr(f"coalesce(array_compact({name}), array())")
            for name in _ARRAY_COLUMNS
        },
        "role_name": F.expr("coalesce(nullif(role_name, ''), hostname)"),
        "role_instance": F.expr("coalesce(nullif(role_instance, ''), hostname)"),
        "no_reject": F.expr("coalesce(no_reject, false)"),
        "no_query": F.expr("coalesce(no_query, false)"),
        "batch_seconds": F.expr("coalesce(batch_seconds, 0)"),
        "severity": F.when(
            F.col("kind") == TRACE, F.try_element_at(severity_map, severity)
        ),
    }


@cache
def _validation_error() -> Column:
    is_trace = F.col("kind") == TRACE
    patterns = F.concat("include_patterns", "exclude_patterns")
    return (
        F.when(~F.col("kind").isin(ACCESS, TRACE), "kind")
        .when(
            F.exists("custom_properties", lambda entry: ~entry.contains("=")), "custom"
        )
        .when(is_trace & ~F.forall(patterns, is_valid_pattern), "pattern")
        .when(F.expr("coalesce(destination_key, '') = ''"), "key")
        .when(~is_trace & has_adjacent_variables(F.col("log_format")), "format")
        .when(is_trace & F.isnull("severity"), "severity")
    )
