"""Mine message templates from unstructured logs without predefined masking rules.

The constant words of a logging statement always co-occur, so among lines with the same word count they
have the same frequency at their positions, while variable words are rarer. A line's signature is its
largest set of equally frequent words. Lines with the same signature share a template, in which the
varying positions become variables. The approach follows Yu et al., "Brain: Log Parsing with
Bidirectional Parallel Tree" (2023). It needs only frequency counts, with no pairwise line comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.rows import LINE_KEY, deduplicate_lines, aggregate_by_key
from logloom.storage import materialize

VARIABLE = "<*>"


def mine_templates(
    lines: DataFrame,
    min_support: int = 5,
    max_variants: int = 3,
    dominance: float = 0.9,
) -> DataFrame:
    """Deduplicate lines and return the ``template_id``, ``template`` and ``parameters`` of each.

    :param min_support: minimum number of lines a word must appear in to count as constant. A line
        with no such word becomes its own template.
    :param max_variants: a position with at most this many distinct words, which meet ``min_support``
        on average, distinguishes similar templates instead of becoming a variable
    :param dominance: a word with at least this share of the occurrences at its position stays
        constant, regardless of outlier lines
    """
    words = F.regexp_extract_all("line", F.lit(r"\S+"), 0).alias("words")
    messages = materialize(
        deduplicate_lines(lines, "line").select(*LINE_KEY, words), "messages"
    )
    group_key = F.coalesce("signature", F.xxhash64("words")).alias("group")
    grouped = messages.join(
        _compute_signatures(messages, min_support), list(LINE_KEY), "left"
    )
    grouped = materialize(grouped.select(*LINE_KEY, "words", group_key), "groups")

    variable_positions = _find_variable_positions(
        grouped, min_support, max_variants, dominance
    )

    def is_variable(word: Column, position: Column) -> Column:
        return F.map_contains_key("variables", position) & ~F.col("variables")[
            position
        ].eqNullSafe(word)

    masked_words = F.transform(
        "words",
        lambda word, position: F.when(is_variable(word, position), VARIABLE).otherwise(
            word
        ),
    )
    parameters = F.filter("words", is_variable)
    return (
        grouped.join(variable_positions, "group", "left")
        .select(
            *LINE_KEY,
            F.array_join(masked_words, " ").alias("template"),
            parameters.alias("parameters"),
        )
        .select(
            *LINE_KEY,
            F.xxhash64("template").alias("template_id"),
            "template",
            "parameters",
        )
    )


def _find_variable_positions(
    grouped: DataFrame, min_support: int, max_variants: int, dominance: float
) -> DataFrame:
    """For each group, map every variable position to its dominant word, or to null if there is none."""
    word_groups = grouped.select(
        "group", F.posexplode("words").alias("place", "word")
    ).groupBy("group", "place", "word")
    variant_count = F.count("*")
    line_count = F.sum("count")
    is_constant = (variant_count == 1) | (
        variant_count <= F.least(F.lit(max_variants), line_count / min_support)
    )
    dominant_word = F.when(
        F.max("count") >= dominance * line_count, F.max_by("word", "count")
    )
    position_stats = (
        word_groups.count()
        .groupBy("group", "place")
        .agg(is_constant.alias("is_fixed"), dominant_word.alias("word"))
    )
    word_by_position = F.map_from_entries(F.collect_list(F.struct("place", "word")))
    return aggregate_by_key(
        position_stats.filter("NOT is_fixed"),
        "group",
        word_by_position.alias("variables"),
    )


def _compute_signatures(messages: DataFrame, min_support: int) -> DataFrame:
    """Compute each line's signature by hashing its largest set of equally frequent words."""
    words = messages.select(
        *LINE_KEY,
        F.size("words").alias("length"),
        F.posexplode("words").alias("place", "text"),
    ).select(*LINE_KEY, F.xxhash64("length", "place", "text").alias("word"))
    word_counts = words.groupBy("word").agg(F.count("*").alias("frequency"))
    frequent_words = materialize(
        word_counts.filter(F.col("frequency") >= min_support), "words"
    )
    candidates = materialize(
        words.join(frequent_words, "word")
        .groupBy(*LINE_KEY, "frequency")
        .agg(F.count("*").alias("size"), F.bit_xor("word").alias("signature")),
        "sets",
    )
    # Words that have the same frequency by chance rarely co-occur, so filter on co-occurrence.
    cooccurrence_counts = aggregate_by_key(
        candidates, "signature", F.count("*").alias("together")
    )
    return (
        candidates.join(cooccurrence_counts, "signature")
        .filter("size = 1 OR 2 * together > frequency")
        .groupBy(*LINE_KEY)
        .agg(F.max_by("signature", F.struct("size", "frequency")).alias("signature"))
    )
