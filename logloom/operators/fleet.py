"""Process a whole fleet's logs in one query plan, using per-source settings.

Settings are joined to the lines as data, so the plan doesn't grow with the number of sources,
templates or patterns. The joins have no hints: Spark broadcasts the settings when their measured
size allows it, and otherwise uses a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.patterns import java_pattern
from logloom.functions.text import trim_eol
from logloom.operators.batching import batch_messages, group_into_batches
from logloom.operators.context import (
    CONTEXT_COLUMNS,
    parse_custom_properties,
    merge_properties,
)
from logloom.operators.fields import PerRowFields, max_field_count, per_row_fields
from logloom.operators.requests import (
    REQUEST_COLUMNS,
    parse_requests,
    request_fields_for,
)
from logloom.operators.rows import LINE_KEY, quoted_columns
from logloom.operators.settings import (
    ACCESS,
    TRACE,
    validate_sources,
    has_adjacent_variables,
)
from logloom.operators.traces import UNTIMED, to_single_line_messages
from logloom.storage import materialize

_RUNNABLE = "runs"
_TYPICAL_FIELD_COUNT = 24


def extract_fleet_field_maps(lines_df: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the lines that match their source's template, with a ``fields`` map added."""
    fields = per_row_fields(
        _field_count(lines_df, sources, _filter_valid_templates(sources))
    )
    matched_df = fields.matching(_with_layouts(lines_df, sources, fields))
    return matched_df.select(*quoted_columns(lines_df), fields.as_map().alias("fields"))


def parse_by_source_template(
    lines_df: DataFrame,
    sources: DataFrame,
    *,
    lenient: bool = False,
    columns: tuple[str, ...] = REQUEST_COLUMNS,
) -> DataFrame:
    """Run ``parse_requests`` with each source's template, ignoring its other settings.

    Lines are dropped if their source is unlisted, is not an access log, or has an invalid template.
    """
    fields = request_fields_for(
        _field_count(lines_df, sources, _filter_valid_templates(sources))
    )
    parsed_df = parse_requests(
        _with_layouts(lines_df, sources, fields),
        fields,
        lenient=lenient,
        columns=columns,
    )
    return parsed_df.select(*quoted_columns(lines_df), *columns, "reason")


def parse_fleet_requests(
    lines_df: DataFrame, sources: DataFrame, columns: tuple[str, ...] = REQUEST_COLUMNS
) -> DataFrame:
    """Run ``parse_requests`` with the template, options and context of each line's source.

    ``properties`` holds line-level properties and ``custom`` holds source-level ones. Lines from a
    non-runnable source are rejected with the reason ``unlisted_source`` or ``source_<problem>``.
    """
    passthrough_cols = (*CONTEXT_COLUMNS, "custom")
    validated_df = _validate_settings(sources, ACCESS)
    fields = request_fields_for(
        _field_count(lines_df, sources, validated_df.filter(_is_source_runnable()))
    )
    settings_df = validated_df.select(
        "source", "verdict", fields.layout, "no_reject", "no_query", *passthrough_cols
    )
    parsed_df = parse_requests(
        lines_df.join(settings_df, "source", "left"),
        fields,
        lenient=F.col("no_reject"),
        drop_query=F.col("no_query"),
        columns=columns,
    )
    reason = F.coalesce(_source_reject_reason(), "reason").alias("reason")
    return parsed_df.select(
        *quoted_columns(lines_df), *columns, reason, *passthrough_cols
    )


def with_custom_properties(requests_df: DataFrame) -> DataFrame:
    """Merge the ``custom`` map from :func:`parse_fleet_requests` into ``properties``."""
    merged_properties = merge_properties(F.col("properties"), F.col("custom"))
    return requests_df.withColumn("properties", merged_properties).drop("custom")


class TraceFleet:
    """Converts a fleet's free-text log lines into traces using validated source settings."""

    def __init__(self, sources: DataFrame) -> None:
        patterns = {
            filter_type: F.when(
                _is_source_runnable(),
                F.transform(f"{filter_type}_patterns", java_pattern),
            )
            for filter_type in ("include", "exclude")
        }
        self._settings = materialize(
            _validate_settings(sources, TRACE).withColumns(patterns), "settings"
        )

    def sift(self, lines_df: DataFrame) -> LineFilterResult:
        """Apply each source's include and exclude filters once and materialize the result."""
        rules_df = self._settings.select(
            "source", "verdict", "batch_seconds", "include", "exclude"
        )
        passes_filters = (
            (F.size("include") == 0) | _any_matches("include")
        ) & ~_any_matches("exclude")
        is_missing_timestamp = (F.col("batch_seconds") > 0) & F.isnull("ts")
        reason = F.coalesce(
            _source_reject_reason(), F.when(is_missing_timestamp, UNTIMED)
        ).alias("reason")
        filtered_df = lines_df.join(rules_df, "source", "left").filter(
            ~_is_source_runnable() | passes_filters
        )
        return LineFilterResult(
            materialize(
                filtered_df.select(*LINE_KEY, "ts", "line", "batch_seconds", reason),
                "sifted",
            )
        )

    def records(self, unbatched_df: DataFrame, batched_df: DataFrame) -> DataFrame:
        """Union unbatched and batched traces, with ``event_time`` and their source's severity and context."""
        traces_df = unbatched_df.unionByName(batched_df, allowMissingColumns=True)
        metadata_df = self._settings.selectExpr(
            "source", "severity", *CONTEXT_COLUMNS, "custom AS properties"
        )
        return traces_df.join(metadata_df, "source", "left").withColumnRenamed(
            "trace_time", "event_time"
        )


class LineFilterResult:
    """The lines that passed a fleet's filters, plus those rejected with a ``reason``.

    A line is rejected if its source is not runnable, as in :func:`parse_fleet_requests`, or if it should be
    batched but has no timestamp.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._goes_to_batch = F.isnull("reason") & (F.col("batch_seconds") > 0)

    def singles(self) -> DataFrame:
        """Return single-line traces for sources with batching disabled, plus the rejected lines."""
        return to_single_line_messages(
            self._rows.filter(~self._goes_to_batch), "ts", "line", "reason"
        )

    def to_batch(self) -> DataFrame:
        """Return the lines to be batched, with their source's ``batch_seconds``."""
        return self._rows.filter(self._goes_to_batch).drop("reason")

    def batches(self) -> DataFrame:
        return group_into_batches(self.to_batch(), F.col("batch_seconds"))


def fleet_traces(lines_df: DataFrame, sources: DataFrame) -> DataFrame:
    """Build traces using per-source settings. Rejected lines are included with a ``reason``."""
    fleet = TraceFleet(sources)
    filter_result = fleet.sift(lines_df)
    return fleet.records(
        filter_result.singles(), batch_messages(filter_result.batches())
    )


def _filter_valid_templates(sources: DataFrame) -> DataFrame:
    return sources.filter(
        (F.col("kind") == ACCESS) & ~has_adjacent_variables(F.col("log_format"))
    )


def _field_count(
    lines_df: DataFrame, sources: DataFrame, valid_sources_df: DataFrame
) -> int:
    """Return the number of fields to plan for. Each adds parsing cost to every line.

    An unusually long template counts only if its source is valid and, for batch input, has lines. Checking
    that takes an extra scan of the lines, which isn't worth it for templates of typical length.
    """
    max_fields = max_field_count(sources)
    if max_fields <= _TYPICAL_FIELD_COUNT:
        return max_fields
    return max_field_count(
        valid_sources_df
        if lines_df.isStreaming
        else lines_df.select("source").distinct().join(valid_sources_df, "source")
    )


def _with_layouts(
    lines_df: DataFrame, sources: DataFrame, fields: PerRowFields
) -> DataFrame:
    return lines_df.join(
        _filter_valid_templates(sources).select("source", fields.layout), "source"
    )


def _validate_settings(sources: DataFrame, kind: str) -> DataFrame:
    """Validate every source for processing as ``kind``, adding its ``verdict`` and ``custom`` map."""
    validation_error = F.coalesce("problem", F.when(F.col("kind") != kind, "kind"))
    validation_status = F.coalesce(
        F.concat(F.lit("source_"), validation_error), F.lit(_RUNNABLE)
    )
    custom_properties = parse_custom_properties(F.col("custom_properties"))
    return validate_sources(sources).withColumns(
        {"verdict": validation_status, "custom": custom_properties}
    )


def _is_source_runnable() -> Column:
    return F.col("verdict").eqNullSafe(_RUNNABLE)


def _source_reject_reason() -> Column:
    return F.when(
        ~_is_source_runnable(), F.coalesce("verdict", F.lit("unlisted_source"))
    )


def _any_matches(patterns_col: str) -> Column:
    text = trim_eol("line")
    return F.exists(patterns_col, lambda pattern: F.regexp_like(text, pattern))
