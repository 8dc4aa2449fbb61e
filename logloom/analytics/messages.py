"""Pattern reports for free-text logs. Each report deduplicates its input lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import mask_ids, trim_eol
from logloom.functions.times import utc_date
from logloom.operators.rows import deduplicate_lines


def message_patterns(lines: DataFrame) -> DataFrame:
    """Aggregate lines by message pattern, obtained by masking numbers and ids."""
    messages = deduplicate_lines(lines, "ts", trim_eol("line").alias("message"))
    return messages.groupBy(mask_ids("message").alias("pattern")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("source").alias("sources"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.min("message").alias("example"),
    )


def pattern_spikes(lines: DataFrame, min_lines: int = 5, factor: int = 3) -> DataFrame:
    """Find the days on which a pattern is new or reaches ``factor`` times its prior daily average.

    The first day of the log only serves as a baseline and is never reported.
    """
    timestamped_lines = lines.filter("ts IS NOT NULL")
    first_day = F.lit(timestamped_lines.select(utc_date(F.min("ts"))).first()[0]).cast(
        "date"
    )
    occurrences = deduplicate_lines(
        timestamped_lines,
        mask_ids(trim_eol("line")).alias("pattern"),
        utc_date("ts").alias("day"),
    )
    count = F.col("line_count")
    prior_count = (
        F.sum(count).over(Window.partitionBy("pattern").orderBy("day")) - count
    )
    daily_counts = (
        occurrences.groupBy("pattern", "day")
        .agg(F.count("*").alias("line_count"))
        .withColumns({"before": prior_count, "elapsed": F.datediff("day", first_day)})
    )
    is_spike = (count >= min_lines) & (
        count * F.col("elapsed") >= factor * F.col("before")
    )
    return daily_counts.filter(is_spike & (F.col("elapsed") > 0)).selectExpr(
        "pattern",
        "day",
        "line_count",
        "before / elapsed AS expected",
        "before = 0 AS is_new",
    )
