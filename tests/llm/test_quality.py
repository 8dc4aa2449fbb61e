import random
from collections import Counter

from pyspark.sql import functions as F

from logloom.llm import queries
from logloom.llm.decision_list import Condition, Rule, first_match, learn_decision_list
from logloom.llm.quality import QualityRules, learn_quality_rules, text_statistics
from logloom.llm.tables import read_corpus_table
from tests.llm.support import get_executed_plan, uses_python_udf, table, split_words

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if frequencies[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_document_counts_and_base_rule_match_reference(spark, corpus):
    result = queries.document_quality(spark, corpus.path)
    assert result.dtypes[:8] == [
        *((name, "bigint") for name in ("doc_id", *COUNT_COLUMNS)),
        ("base_failed", "boolean"),
        ("kept", "boolean"),
    ]
    assert not uses_python_udf(result) and "Exchange" not in get_executed_plan(result)
    rows = result.collect()
    assert sorted(row[:6] for row in rows) == sorted(
        (doc_id, *counts(text)) for doc_id, text in corpus.texts().items()
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.rule is None)


def test_random_text_counts_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "ab ", "a", "😀 ", "\n", "\r\n", " ", "|\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1000)]
    # Enough distinct trigrams to cause 32-bit hash collisions.
    texts.append(" ".join(map(str, range(300_000))))
    statistics = table(spark, "text string", zip(texts)).select(
        text_statistics(F.col("text")).alias("counted")
    )
    assert [
        tuple(row.counted[name] for name in COUNT_COLUMNS)
        for row in statistics.collect()
    ] == list(map(counts, texts))


def test_rules_agree_with_held_out_labels(spark, sample_root):
    documents, labels = (
        read_corpus_table(spark, sample_root / "sf0.01", name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(documents, labels.filter("doc_id % 3 > 0"))
    held_out = (
        rules.judge(documents)
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1


def test_sequential_covering_learns_two_conjunctions_from_noisy_labels(spark):
    rng = random.Random(0)
    points = [
        (rng.random(), rng.uniform(-5, 5), rng.choice([None, rng.random()]))
        for _ in range(3000)
    ]
    true_labels = [(x > 0.7 and y <= -1) or y > 4 for x, y, _ in points]
    labelled = [
        (*point, label, label != (rng.random() < 0.03))
        for point, label in zip(points, true_labels)
    ]
    df = table(
        spark,
        "x double, y double, noise double, truth boolean, label boolean",
        labelled,
    )
    features = {name: F.col(name) for name in ("noise", "x", "y")}

    rules = learn_decision_list(df, features, F.col("label"))
    assert {
        frozenset(condition.feature for condition in rule.conditions)
        for rule in rules[:2]
    } == {
        frozenset("y"),
        frozenset("xy"),
    }
    assert df.filter(
        first_match(rules, features).isNotNull() != F.col("truth")
    ).count() < 0.02 * len(points)


def test_returns_name_of_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", True, 5),)),
        Rule((Condition("x", True, 1), Condition("x", False, 9))),
    ]
    matches = table(spark, "x int", zip([7, 5, 1, None])).select(
        first_match(rules, {"x": F.col("x")})
    )
    assert [row[0] for row in matches.collect()] == [
        "x > 5",
        "x > 1 AND x <= 9",
        None,
        None,
    ]


def test_falls_back_to_base_rule_without_usable_labels(spark):
    documents = table(
        spark,
        "doc_id long, text string",
        [(1, " ".join(map(str, range(60)))), (None, None)],
    )
    labels = table(spark, "doc_id long, quality int", [(1, None), (2, 0), (None, 0)])
    assert learn_quality_rules(documents, labels) == QualityRules()


def test_filter_preserves_conflicting_columns_and_duplicates_and_computes_statistics_once(
    spark,
):
    valid_row = (" ".join(map(str, range(60))), "mine", 1)
    documents = table(
        spark,
        "text string, kept string, statistics int",
        [valid_row, valid_row, ("short", "x", 2)],
    )
    filtered = QualityRules((Rule((Condition("n_words", True, 99),)),)).keep(
        documents.repartition(2)
    )
    assert get_executed_plan(filtered).count("split(") == 1
    assert filtered.collect() == [valid_row, valid_row]
