"""Reassemble multiline log entries, such as stack traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import trim_eol
from logloom.operators.ordered import BLOCK, with_quantile_blocks
from logloom.operators.rows import LINE_KEY

# Matches empty lines and lines that start with a space or a tab.
INDENTED_LINE_PATTERN = r"\A(?:[ \t]|\z)"


def join_multiline_entries(
    lines_df: DataFrame,
    continuation_pattern: str = INDENTED_LINE_PATTERN,
    blocks: int | None = None,
) -> DataFrame:
    """Return one row per entry: a start line and its continuation lines, concatenated with LF.

    Lines are deduplicated and ordered by ``seq``; a source's first line always starts an entry. Each
    source is range-partitioned into blocks by ``seq``, so no task has to process a whole source. A
    block's leading continuation lines are reassigned to the block where their entry started. Rows with
    a null ``source`` or ``seq`` are dropped, and a null line continues an entry without adding text.
    """
    text = trim_eol("line")
    is_entry_start = F.coalesce(~text.rlike(continuation_pattern), F.lit(False))
    flagged_df = (
        with_quantile_blocks(lines_df, "seq", blocks)
        .dropna(subset=list(LINE_KEY))
        .select(
            "source",
            BLOCK,
            "seq",
            "ts",
            text.alias("text"),
            is_entry_start.alias("opens"),
        )
    )
    start_seq = F.when(F.col("opens"), F.col("seq"))

    preceding_window = (
        Window.partitionBy("source")
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_start_block = F.max(F.when(F.isnotnull("first_opener"), F.col(BLOCK))).over(
        preceding_window
    )
    block_mapping_df = (
        flagged_df.groupBy("source", BLOCK)
        .agg(F.min(start_seq).alias("first_opener"))
        .withColumn(
            "home",
            F.coalesce(last_start_block, F.min(BLOCK).over(preceding_window), BLOCK),
        )
    )
    target_block = F.when(
        F.col("seq") >= F.col("first_opener"), F.col(BLOCK)
    ).otherwise(F.col("home"))
    # Start lines stay in their own block, so only continuation lines need the target block lookup.
    start_lines_df = flagged_df.filter("opens").withColumnRenamed(BLOCK, "home")
    continuations_df = (
        flagged_df.filter("NOT opens")
        .join(block_mapping_df, ["source", BLOCK])
        .withColumn("home", target_block)
    )
    reassigned_df = start_lines_df.unionByName(
        continuations_df.select(*start_lines_df.columns)
    )

    running_window = Window.partitionBy("source", "home").orderBy("seq")
    first_seq = F.coalesce(
        F.max(start_seq).over(running_window), F.min("seq").over(running_window)
    )
    # Duplicates of a line belong to the same entry, so collect_set removes them without an extra shuffle.
    entry_lines = F.sort_array(F.collect_set(F.struct("seq", "text", "ts")))
    return (
        reassigned_df.withColumn("first_seq", first_seq)
        .groupBy("source", "home", "first_seq")
        .agg(
            F.min_by("ts", "seq").alias("entry_time"),
            F.array_size(entry_lines).cast("long").alias("line_count"),
            F.array_join(entry_lines["text"], "\n").alias("message"),
        )
        .drop("home")
    )
