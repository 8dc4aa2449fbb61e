"""Quality filtering by rules that are learned from labelled documents and can be read by people.

Every text is reduced to a few counts by built-in expressions. A fixed base rule rejects texts that are
too short or too repetitive, and a learned decision list judges the others. Applying both is one pass
with no shuffle and no Python, and works on streams too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.decision_list import Rule, first_match, learn_decision_list
from logloom.operators.rows import compute_once

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_NON_LETTER = r"[^\x20\x09-\x0D\p{L}\p{M}]"
_CAPITAL = r"\p{Lu}"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class BaseRule:
    """Fails a text with too few words, or with too many of them in repeated three-word windows."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def fails(self, statistics: Column) -> Column:
        words = statistics["n_words"]
        repeated = statistics["n_repeat_words"]
        return (words < self.min_words) | (
            100 * repeated > self.max_repeat_percent * words
        )


@dataclass(frozen=True)
class QualityRules:
    """The base rule, and the ordered rules over :func:`features` that reject further documents."""

    learned: tuple[Rule, ...] = ()
    base: BaseRule = BaseRule()

    def judge(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``statistics``, ``base_failed``, ``rule`` and ``kept``, in place of columns of these names.

        ``rule`` is the first learned rule that rejects a text that passed the base rule, or null. A null
        text is an empty one, which fails the base rule, and long texts are counted whole. Each row is judged
        on its own, so repeated rows stay repeated and no rows give none.
        """
        statistics = F.col("statistics")
        base_failed = F.col("base_failed")
        return (
            _with_statistics(documents, text_column)
            .withColumn("base_failed", self.base.fails(statistics))
            .withColumn(
                "rule",
                F.when(
                    ~base_failed,
                    first_match(self.learned, quality_features(statistics)),
                ),
            )
            .withColumn("kept", ~base_failed & F.col("rule").isNull())
        )

    def keep(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """The documents that no rule rejects, with their own columns unchanged."""
        wrapped = documents.select(
            F.struct("*").alias("row"), F.col(text_column).alias("text")
        )
        return self.judge(wrapped).filter("kept").select("row.*")


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    base: BaseRule = BaseRule(),
    max_labels: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityRules:
    """Learn which documents to reject, of those that pass the base rule. Label 0 means bad.

    At most ``max_labels`` documents take part, drawn by a hash of their id; that also bounds what is
    broadcast to find their texts. Null labels and labels of unknown documents are left out, and of
    several labels for one document the lowest counts. Without labels only the base rule remains.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    verdicts = labels.select(id_column, F.col(label_column).cast("int") == 0).toDF(
        "id", "bad"
    )
    known = (
        verdicts.dropna()
        .groupBy("id")
        .agg(F.max("bad").alias("bad"))
        .join(texts, "id", "left_semi")
    )
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_labels)

    examples = _with_statistics(texts.join(F.broadcast(sample), "id"), "text")
    statistics = F.col("statistics")
    learned = learn_decision_list(
        examples.filter(~base.fails(statistics)),
        quality_features(statistics),
        F.col("bad"),
    )
    return QualityRules(learned, base)


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text, all 0 for null. ASCII white space parts the words.

    - ``n_words``, and ``word_chars``, the code points in them
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_non_letters`` and ``n_capitals``
    - ``n_lines`` that have a word, and ``n_dup_lines``, those of them that equal an earlier one
    - ``n_repeat_words``, the words in any three-word window that occurs more than once
    """
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_non_letters": F.regexp_count(text, F.lit(_NON_LETTER)),
            "n_capitals": F.regexp_count(text, F.lit(_CAPITAL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_ngram_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(
        all_words, lambda words: _let(all_lines, lambda lines: counts(words, lines))
    )


def quality_features(statistics: Column) -> dict[str, Column]:
    """What rules may test, by name. A ratio is null where it has no denominator."""

    def ratio(part: str, whole: str) -> Column:
        return F.try_divide(statistics[part], statistics[whole])

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "non_letter_share": ratio("n_non_letters", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": statistics["n_words"],
    }


def _with_statistics(rows: DataFrame, text_column: str) -> DataFrame:
    return compute_once(rows, [{"statistics": text_statistics(F.col(text_column))}])


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words in repeated windows by sorting, so that long texts cost no more than n log n.

    Windows are first sorted as plain numbers, each a hash above its start. The few with an equal hash
    are then sorted by their words, which makes the count exact.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(_WINDOW_WORDS)]

    def spelled_out(hashed: Column) -> Column:
        start = hashed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    hashed = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*window(start)), 32) + start
    )
    suspects = _items_with_duplicate_keys(
        hashed, lambda number: F.shiftright(number, 32)
    )
    repeated = _items_with_duplicate_keys(
        F.transform(suspects, spelled_out), lambda found: found["words"]
    )
    places = F.transform(
        repeated["start"], lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(places)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items that share their key with another. Sorting the items must sort their keys."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, place: (key(item) == key(F.get(ordered, place - 1)))
            | (key(item) == key(F.get(ordered, place + 1))),
        )

    return _let(F.sort_array(items), beside_an_equal)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, however often a loop in the body reads it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
