"""All chat turns in these tests are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logloom.llm.chat import ChatTemplate, expand_replies, masked_text
from logloom.llm.queries import chat_round_trip
from logloom.llm.tables import read_corpus_table
from logloom.session import temporarily
from tests.llm.support import get_executed_plan, uses_python_udf, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<a>", "<b>", "<c>", reserved=())


def test_round_trip_preserves_conversations(spark, corpus):
    conversations = defaultdict(list)
    for row in corpus.rows("conversations"):
        conversations[row["conv_id"]].append(
            (row["turn"] is None, row["turn"], row["role"] or "", row["text"] or "")
        )

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return conv_id, len(turns), turns_digest, len(loss_text), loss_digest

    result = chat_round_trip(read_corpus_table(spark, corpus.path, "conversations"))
    assert not uses_python_udf(result)
    assert result.schema.simpleString().startswith(
        "struct<conv_id:bigint,n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,"
        "formatted_chars:bigint"
    )
    assert sorted(row[:5] for row in result.collect()) == sorted(
        build_expected_row(*item) for item in conversations.items()
    )


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    turns = [
        (1, 3, "assistant", "<c>"),
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "hi"),
        (1, 4, "user", "bye"),
    ]
    df = table(
        spark,
        f"{TURN_SCHEMA}, formatted int, end int",
        [(*turn, 0, 0) for turn in [*turns, (2, 0, "user", "?")]],
    )
    first = "<a>user<b>😀<c><a>assistant<b>hi<c>"
    second = first + "<a>assistant<b><\\c><c>"
    assert sorted(
        expand_replies(df, SHORT_TEMPLATE)
        .withColumn("loss", masked_text(SHORT_TEMPLATE))
        .collect()
    ) == [
        (1, 2, False, first, 29, 2, "hi"),
        (1, 3, False, second, 49, 4, "<c>"),
    ]
    unanswered = expand_replies(df, SHORT_TEMPLATE, keep_unanswered=True).filter(
        "is_complete"
    )
    assert sorted(unanswered.select("conv_id", "n_turns", "loss_length").collect()) == [
        (1, 4, 0),
        (2, 1, 0),
    ]


def test_escaping_leaves_no_control_strings_and_is_reversible(spark):
    rng, template = random.Random(0), ChatTemplate()
    parts = [
        *template.control_strings,
        "\\",
        "<",
        "/s>",
        "[",
        "INST]",
        "|im_end|>",
        "\n",
        "😀",
        "$0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(1000)]
    escaped = template.escape(F.col("text"))
    df = table(spark, "text string", zip(texts)).select(
        "text", escaped, template.unescape(escaped)
    )
    for text, escaped_text, restored_text in df.collect():
        assert restored_text == text
        assert not any(control in escaped_text for control in template.control_strings)


def test_long_conversation_is_expanded_across_multiple_partitions(spark):
    df = table(
        spark, TURN_SCHEMA, [(None, turn, "assistant", "again") for turn in range(200)]
    )
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = expand_replies(df).select(F.spark_partition_id(), "n_turns").collect()
    assert sorted(row.n_turns for row in rows) == list(range(1, 201))
    assert len({row[0] for row in rows}) > 3


def test_expand_replies_shuffles_once(spark, corpus):
    examples = expand_replies(read_corpus_table(spark, corpus.path, "conversations"))
    assert get_executed_plan(examples).count("Exchange hashpartitioning") == 1


def test_examples_are_independent_of_batch_size(spark):
    rng = random.Random(0)
    choices = (
        [None, 1, 2],
        [None, *range(9)],
        [None, "user", "assistant"],
        [None, "a", "b"],
    )
    df = table(spark, TURN_SCHEMA, [map(rng.choice, choices) for _ in range(90)])
    baseline, *batched = (
        Counter(
            expand_replies(
                df, keep_unanswered=True, examples_per_lot=batch_size
            ).collect()
        )
        for batch_size in (100, 3, 1)
    )
    assert batched == [baseline, baseline] and set(baseline.values()) == {1}


@pytest.mark.parametrize(
    "reserved", [("<",), ("<\\>",), ("a<",), ("<|im",), ("<|im_end|>",)]
)
def test_rejects_ambiguous_templates(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=reserved)
