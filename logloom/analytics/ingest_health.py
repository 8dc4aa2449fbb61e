"""Reports on the ingest itself: what was dropped, repeated, late, silent or in another format."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.patterns import java_pattern
from logloom.functions.status import is_status_code
from logloom.functions.text import line_bytes, trim_eol
from logloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    slot_number,
    slot_start,
    utc_date,
)
from logloom.operators.ordered import BLOCK, with_preceding_max, with_quantile_blocks
from logloom.operators.quantiles import cumulative_histogram, value_at_quantile
from logloom.operators.requests import parse_requests, rejected, to_requests
from logloom.operators.rows import LINE_KEY, deduplicate_lines
from logloom.operators.settings import TRACE, get_runnable_sources
from logloom.operators.templates import Template
from logloom.storage import materialize_with_metrics

_REASON_COUNT_COLUMNS = {
    "no_match": "no_match",
    "name": "bad_name",
    "timestamp": "bad_timestamp",
    "duration": "bad_duration",
}


def dropped_per_minute(dropped: DataFrame, *by: str) -> DataFrame:
    """Lines and bytes per UTC minute of ``ts`` and the columns ``by``. Works on streams too."""
    return (
        dropped.filter("ts IS NOT NULL")
        .groupBy(*by, slot_start("ts", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum(line_bytes("line")).alias("byte_count"),
        )
    )


def reconcile_line_counts(lines: DataFrame, template: Template | str) -> DataFrame:
    """Account for each source's rows: repeated, accepted or rejected, untimed or out of order."""
    placed = with_quantile_blocks(lines.select("source", "seq", "ts"), "seq")
    distinct = placed.groupBy("source", BLOCK, "seq", "ts").agg(
        F.count("*").alias("copies")
    )
    arrivals = (
        with_preceding_max(distinct, ["source"], "seq", "ts")
        .groupBy("source")
        .agg(
            F.sum("copies").alias("rows_read"),
            F.count("*").alias("lines"),
            F.count_if(F.isnull("ts")).alias("untimed"),
            F.count_if(F.col("ts") < F.col("ts_before")).alias("out_of_order"),
        )
    )
    faults = (
        deduplicate_lines(
            rejected(parse_requests(lines, template, columns=())), "reason"
        )
        .groupBy("source")
        .agg(
            F.count("*").alias("rejected"),
            *(
                F.count_if(F.col("reason") == key).alias(name)
                for key, name in _REASON_COUNT_COLUMNS.items()
            ),
        )
    )
    return (
        arrivals.join(faults, "source", "left")
        .fillna(0)
        .selectExpr(
            "source",
            "rows_read",
            "rows_read - lines AS repeats",
            "lines - rejected AS accepted",
            *_REASON_COUNT_COLUMNS.values(),
            "rejected / lines AS reject_rate",
            "untimed",
            "out_of_order",
        )
    )


def reconcile_load_outputs(
    raw: DataFrame, requests: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Per line, its rows in each of a load's three outputs, and what became of it.

    If nothing was lost or written twice, ``raw_copies`` is ``requests`` plus ``rejects``.
    """
    outputs = {"raw_copies": raw, "requests": requests, "rejects": rejects}
    labelled = (
        rows.withColumn("output", F.lit(name)) for name, rows in outputs.items()
    )
    lines = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    ).groupBy(*LINE_KEY)
    return lines.agg(
        *(F.count_if(F.col("output") == name).alias(name) for name in outputs),
        *(
            F.max(name).alias(name)
            for name in ("start_time", "operation_name", "reason")
        ),
    )


def format_drift(
    lines: DataFrame, templates: Mapping[str, Template | str]
) -> DataFrame:
    """Per source and day, how many lines each named template fits, and which fits best.

    The first template is the configured one; a day has drifted if another fits more lines. A wrong
    template can still match by swallowing fields, so a fit also needs a three-digit status.
    """
    counts = {name: f"fits_{name.lower()}" for name in templates}
    rows = lines.filter("ts IS NOT NULL")
    for name, template in templates.items():
        fits = F.isnull("reason") & is_status_code("response_code")
        parsed = parse_requests(rows, template, columns=("response_code",))
        rows = parsed.select(*rows.columns, fits.alias(counts[name]))
    days = (
        deduplicate_lines(rows, utc_date("ts").alias("day"), *counts.values())
        .groupBy("source", "day")
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(c).alias(c) for c in counts.values()),
        )
    )
    most = F.greatest(F.lit(1), *counts.values())
    best = F.coalesce(
        *(F.when(F.col(count) == most, name) for name, count in counts.items())
    )
    drifted = F.coalesce(best != next(iter(templates)), F.lit(False))
    return days.withColumns({"best": best, "drifted": drifted})


def ingest_lag(
    lines: DataFrame, template: Template | str, late_seconds: int = 60
) -> DataFrame:
    """Per source, how long lines waited between their logged time and being read."""
    timed = to_requests(
        lines.filter("ts IS NOT NULL"), template, lenient=True, columns=("logged_time",)
    )
    lags = deduplicate_lines(
        timed.filter("logged_time IS NOT NULL"),
        micros_between("logged_time", "ts").alias("lag"),
    )
    lag, count = F.col("lag"), F.col("n")
    return (
        cumulative_histogram(lags, ["source"], "lag", n=F.count("*"))
        .groupBy("source")
        .agg(
            F.sum(count).alias("line_count"),
            F.min(lag).alias("min_lag_us"),
            value_at_quantile("lag", "n", 0.5).alias("median_lag_us"),
            value_at_quantile("lag", "n", 0.99).alias("p99_lag_us"),
            F.max(lag).alias("max_lag_us"),
            F.sum(
                F.when(lag > late_seconds * MICROS_PER_SECOND, count).otherwise(0)
            ).alias("late_lines"),
            F.sum(F.when(lag < 0, count).otherwise(0)).alias("early_lines"),
        )
    )


def detect_inactive_periods(
    signs: DataFrame, sources: DataFrame, longer_than: int = HOUR
) -> DataFrame:
    """The periods in which a listed source gave no sign of life, from rows of ``source`` and ``ts``.

    ``kind`` is ``gap`` between two signs, ``stopped`` from the last sign to the end of the data, or
    ``never``. No silence fits within a slot of its own length, so each slot's first and last sign
    stand for all of them.
    """
    slots = (
        signs.filter("ts IS NOT NULL")
        .groupBy("source", slot_number("ts", longer_than).alias("slot"))
        .agg(
            F.min(F.unix_micros("ts")).alias("first"),
            F.max(F.unix_micros("ts")).alias("last"),
        )
    )
    slots, span = materialize_with_metrics(
        slots, "signs", begin=F.min("first"), end=F.max("last")
    )
    resumed = F.lead("first").over(Window.partitionBy("source").orderBy("slot"))
    kind = (
        F.when(F.isnull("slot"), "never")
        .when(resumed.isNull(), "stopped")
        .otherwise("gap")
    )
    pauses = (
        sources.select("source")
        .join(slots, "source", "left")
        .select(
            "source",
            F.coalesce("last", F.lit(span["begin"])).alias("since"),
            F.coalesce(resumed, F.lit(span["end"])).alias("until"),
            kind.alias("kind"),
        )
    )
    shortest = F.when(F.col("kind") == "never", 0).otherwise(
        longer_than * MICROS_PER_SECOND + 1
    )
    return pauses.selectExpr(
        "source",
        "timestamp_micros(since) AS silent_from",
        "timestamp_micros(until) AS silent_to",
        "until - since AS silent_us",
        "kind",
    ).filter(F.col("silent_us") >= shortest)


def filter_rule_hits(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """What each include and exclude pattern of each runnable trace source matches.

    ``sole_hits`` are the hits that no other pattern of the same side shares, and ``kept_hits`` those
    that pass the whole filter. Lines are first counted by the set of patterns that they match, so
    only a few rows per source are shuffled.
    """
    rules = get_runnable_sources(sources, TRACE).select(
        "source",
        F.array_distinct("include_patterns").alias("include"),
        F.array_distinct("exclude_patterns").alias("exclude"),
    )
    sides = ("include", "exclude")
    text = trim_eol("line")
    translated = {
        side: F.map_from_arrays(side, F.transform(side, java_pattern)) for side in sides
    }
    matching = [
        F.map_keys(
            F.map_filter(side, lambda _, pattern: F.regexp_like(text, pattern))
        ).alias(side)
        for side in sides
    ]
    # Grouped by the join's own key, a busy source could not be split.
    outcomes = (
        lines.join(rules.withColumns(translated), "source")
        .groupBy(F.struct("source", *matching).alias("outcome"))
        .agg(F.count("*").alias("n"))
        .select("outcome.*", "n")
    )

    patterns = rules.selectExpr(
        "source", "stack(2, 'include', include, 'exclude', exclude) AS (side, patterns)"
    ).selectExpr("source", "side", "explode(patterns) AS pattern")
    of_side = F.when(F.col("side") == "include", F.col("include")).otherwise(
        F.col("exclude")
    )
    hit = F.array_contains(of_side, F.col("pattern"))
    conditions = {
        "line_count": F.isnotnull("n"),
        "hits": hit,
        "sole_hits": hit & (F.size(of_side) == 1),
        "kept_hits": hit & (F.size("exclude") == 0),
    }
    return (
        patterns.join(outcomes, "source", "left")
        .groupBy("source", "side", "pattern")
        .agg(
            *(
                F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name)
                for name, c in conditions.items()
            )
        )
    )
