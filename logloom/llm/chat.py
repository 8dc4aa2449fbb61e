"""Format conversations as training examples, one per assistant reply.

Each example contains all turns up to and including its reply, and the loss mask covers only that reply's
text. Every reply is therefore trained on once, in its original context. Uses only built-in Spark
expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.storage import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format where each turn is ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    These delimiters and the ``reserved`` strings from other templates are escaped in roles and text by
    inserting a backslash after their first character. Existing backslashes are doubled, so escaping is
    lossless.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        control_strings = self.control_strings
        if any(len(token) < 2 or "\\" in token for token in control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        # Prevent the end of a text and the start of a delimiter from forming another control string.
        first_chars = {token[0] for token in control_strings}
        if any(first_chars.intersection(token[1:]) for token in control_strings):
            raise ValueError(
                "a character that opens a control string must not occur inside one"
            )
        if sum(a.startswith(b) for a in control_strings for b in control_strings) > len(
            control_strings
        ):
            raise ValueError("no control string may start with another")

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self.control_strings))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with unescaped ``role`` and ``text``."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){start}(.*?){separator}(.*?){end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_lot: int = 16,
) -> DataFrame:
    """Build one training example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns`` (its turn count, unique within the conversation),
    ``is_complete`` (whether it includes every turn), the ``formatted`` text, and the loss mask as
    ``loss_start`` (zero-based) and ``loss_length``, both in code points.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text is
    treated as empty, duplicate rows count as separate turns, rows with a null ``conv_id`` form a single
    conversation, and other columns are ignored. Nothing is truncated. Empty input produces empty output.

    :param keep_unanswered: if a conversation doesn't end in a reply, add a final example with an empty
        loss mask so that no turn is dropped
    :param examples_per_lot: bucket size for distributing a conversation's examples across tasks, since
        output size is quadratic in conversation length. No intermediate row is larger than the conversation.
    """
    if examples_per_lot < 1:
        raise ValueError("a lot must hold at least one example")
    replicated = _replicate_to_buckets(
        _render_turns(turns, template, target_role), examples_per_lot
    )
    buckets = _format_buckets(replicated, template, keep_unanswered)
    examples = buckets.select("conv_id", "formatted", F.inline("targets"))
    formatted = F.left("formatted", "end").alias("formatted")
    return examples.select(
        "conv_id", "n_turns", "is_complete", formatted, "loss_start", "loss_length"
    )


def masked_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))
    )


def _render_turns(
    turns: DataFrame, template: ChatTemplate, target_role: str
) -> DataFrame:
    """Render each turn as a ``head`` (the role with its delimiters) and a ``body`` (the escaped text)."""
    role, text = (
        template.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    return turns.select(
        "conv_id",
        "turn",
        F.col("role").eqNullSafe(target_role).alias("is_reply"),
        F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)).alias(
            "head"
        ),
        text.alias("body"),
    )


def _replicate_to_buckets(turns: DataFrame, examples_per_lot: int) -> DataFrame:
    """Replicate each turn to every bucket of its conversation.

    ``lot`` is the bucket index and ``lots`` the bucket count, which is usually 1. Replies are counted
    first, without reading the text, so that turns can be replicated within their existing partitions.
    """
    num_buckets = F.ceil(F.count("*") / examples_per_lot).alias("lots")
    bucket_counts = (
        turns.filter("is_reply")
        .groupBy(F.col("conv_id").alias("long_id"))
        .agg(num_buckets)
    )
    long_conversations = materialize(bucket_counts.filter("lots > 1"), "lots")
    return (
        turns.join(
            long_conversations, F.col("conv_id").eqNullSafe(F.col("long_id")), "left"
        )
        .withColumn("lots", F.coalesce("lots", F.lit(1)))
        .withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        # Without this repartition, a shuffle join would leave all of a conversation's buckets in one task.
        .repartition("conv_id", "lot")
    )


def _format_buckets(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Return each bucket's formatted conversation and the ``targets`` that mark where its examples end."""
    turn_window = Window.partitionBy("conv_id", "lot").orderBy(
        F.asc_nulls_last("turn"), "head", "body"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    indexed = turns.withColumn(
        "whole", F.concat("head", "body", F.lit(template.turn_end))
    ).withColumns(
        {
            "n_turns": F.row_number().over(turn_window),
            "end": F.sum(F.length("whole")).over(cumulative_window).cast("int"),
            "is_complete": F.lead("is_reply").over(turn_window).isNull(),
            "is_in_lot": F.count_if("is_reply").over(cumulative_window) % F.col("lots")
            == F.col("lot"),
        }
    )
    loss_length = F.when(F.col("is_reply"), F.length("body")).otherwise(0)
    loss_start = F.col("end") - len(template.turn_end) - loss_length
    mask = loss_start.alias("loss_start"), loss_length.alias("loss_length")
    is_example_end = F.col("is_reply") | (F.col("is_complete") & F.lit(keep_unanswered))
    target = F.when(
        is_example_end & F.col("is_in_lot"),
        F.struct("n_turns", "is_complete", "end", *mask),
    )
    turn_texts = F.sort_array(F.collect_list(F.struct("n_turns", "whole")))["whole"]
    return indexed.groupBy("conv_id", "lot").agg(
        F.array_join(turn_texts, "").alias("formatted"),
        F.sort_array(F.collect_list(target)).alias("targets"),
    )
