"""Language identification using a sparse linear model over TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted with FTRL on a bounded
sample, a fifth of which is held out for temperature scaling. Texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.ftrl import Example, Ftrl, fit_temperature, log_softmax
from logloom.llm.workers import map_values, worker_singleton, utf8_bytes

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "language string, score double"
_WEIGHTS_SCHEMA = "feature long, weights array<double>, temperature double"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class CharacterNgrams:
    """Lowercase character n-grams of length 1 to ``longest``, hashed into ``2 ** hash_bits`` features."""

    longest: int = 3
    hash_bits: int = 18

    @property
    def size(self) -> int:
        return 1 << self.hash_bits

    def of(self, text: str) -> np.ndarray:
        """Return the feature index of each n-gram, after padding the text with a space on both sides."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        hashes = [np.ones_like(code_points)]
        for offset in range(self.longest):
            shifted = code_points[offset:]
            hashes.append((hashes[-1][: len(shifted)] ^ shifted) * _HASH_MULTIPLIER)
        return np.concatenate(hashes[1:]) >> (32 - self.hash_bits)

    def tf_idf(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique feature indices and their L2-normalised TF-IDF values, using sublinear TF."""
        indices, counts = np.unique(self.of(text), return_counts=True)
        values = (1 + np.log(counts)) * idf[indices]
        return indices.astype(np.int32), (values / np.linalg.norm(values)).astype(
            np.float32
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language classifier. Its size is bounded by the feature count times the language count.

    Row 0 of ``weights`` is all zeros, followed by one row per feature with a non-zero weight after
    regularisation. ``weight_rows`` maps each feature index to its row.
    """

    languages: tuple[str, ...]
    ngrams: CharacterNgrams
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred`` column and its calibrated probability, ``score``.

        The full text is the only input. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages. Ties are broken by language name. Returns one row per
        input row, including duplicates, without a shuffle.
        """
        get_model = worker_singleton(df.sparkSession, lambda: self)
        prediction = map_values(
            utf8_bytes(text_column),
            lambda text: get_model().identify(_decode_utf8(text)),
            _PREDICTION_SCHEMA,
        )
        predicted = df.withColumn("lang_pred", prediction).withColumn(
            "score", F.col("lang_pred.score")
        )
        return predicted.withColumn("lang_pred", F.col("lang_pred.language"))

    def keep(
        self,
        documents: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to documents classified as one of ``languages`` with a score of at least ``min_score``.

        Rows are returned unchanged. ``languages`` defaults to all of the model's languages; if the model
        has none, the default only drops texts without letters.
        """
        if not self.languages and languages is None:
            return documents.filter(_has_letter(text_column))
        predicted = self.predict(
            documents.select(F.struct("*").alias("row")), f"row.{text_column}"
        )
        is_allowed = F.col("lang_pred").isin(
            list(self.languages if languages is None else languages)
        )
        return predicted.filter(is_allowed & (F.col("score") >= min_score)).select(
            "row.*"
        )

    def identify(self, text: str) -> tuple[str, float]:
        """Return the predicted language and score for a single text."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        indices, values = self.ngrams.tf_idf(text, self.idf)
        scores = np.exp(
            log_softmax(
                values @ self.weights[self.weight_rows[indices]] / self.temperature
            )
        )
        best_index = scores.argmax()
        return self.languages[best_index], float(scores[best_index])


def train_language_model(
    documents: DataFrame,
    max_examples: int = 5000,
    ngrams: CharacterNgrams = CharacterNgrams(),
    trainer: Ftrl = Ftrl(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on labelled rows whose text contains a letter, ignoring other columns.

    The weights and temperature are fitted on at most ``max_examples`` distinct texts, sampled by hash and
    stratified by language, regardless of duplicate counts. Document frequencies count every row,
    including duplicates. If there are no valid rows, the model has no languages.
    """
    label = F.col(label_column).cast("string")
    valid_documents = documents.filter(label.isNotNull() & _has_letter(text_column))
    labelled = valid_documents.select(
        F.col(text_column).alias("text"), label.alias("label")
    )
    count_exprs = F.count("*").alias("rows"), F.count_distinct(
        F.xxhash64("text")
    ).alias("texts")
    label_counts = (
        labelled.groupBy("label").agg(*count_exprs).limit(max_examples + 1).collect()
    )
    if len(label_counts) > max_examples:
        raise ValueError("there are more languages than max_examples")
    distinct_counts = {row.label: row.texts for row in label_counts}
    languages = tuple(sorted(distinct_counts))

    total_rows = sum(row.rows for row in label_counts)
    idf = 1 + np.log((1 + total_rows) / (1 + _document_frequencies(labelled, ngrams)))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["text"], batch["label"].to_pylist())
        )
        examples = [
            Example(
                *ngrams.tf_idf(_decode_utf8(text.as_py()), idf), languages.index(label)
            )
            for text, label in rows
        ]
        yield _fit_weights(examples, ngrams.size, len(languages), trainer)

    # FTRL updates are sequential, so coalesce the bounded sample into a single partition.
    sample = _stratified_sample(labelled, distinct_counts, max_examples).select(
        utf8_bytes("text").alias("text"), "label"
    )
    fitted = sample.coalesce(1).mapInArrow(fit_partition, _WEIGHTS_SCHEMA).toArrow()

    weight_rows = np.zeros(ngrams.size, np.int32)
    weight_rows[fitted["feature"].to_numpy()] = 1 + np.arange(len(fitted))
    weights = np.vstack([np.zeros(len(languages)), *fitted["weights"].to_numpy()])
    temperature = fitted["temperature"][0].as_py() if len(fitted) else 1.0
    return LanguageModel(languages, ngrams, idf, weight_rows, weights, temperature)


def _document_frequencies(labelled: DataFrame, ngrams: CharacterNgrams) -> np.ndarray:
    """Count the texts containing each feature. Each task emits one partial count per observed feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(ngrams.size, np.int64)
        for batch in batches:
            for text in batch["text"]:
                # NumPy increments a repeated index only once, so a feature counts once per text.
                doc_counts[ngrams.of(_decode_utf8(text.as_py()))] += 1
        nonzero_indices = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": nonzero_indices, "texts": doc_counts[nonzero_indices]}
        )

    partial_counts = labelled.select(utf8_bytes("text").alias("text")).mapInArrow(
        count_partition, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(ngrams.size)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return frequencies


def _stratified_sample(
    labelled: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts, roughly balanced by language, in deterministic hash order.

    Duplicates share a hash bucket, so ``distinct_counts`` must count distinct texts per language, not rows.
    """
    labels = F.lit(list(distinct_counts)).cast("array<string>")
    counts = F.lit(list(distinct_counts.values())).cast("array<long>")
    bucket = F.pmod(
        F.xxhash64("text"), F.map_from_arrays(labels, counts)[F.col("label")]
    )
    sampled = labelled.filter(bucket < limit // max(len(distinct_counts), 1)).distinct()
    return sampled.orderBy(F.xxhash64("label", "text")).limit(limit)


def _fit_weights(
    examples: Sequence[Example], num_features: int, num_classes: int, trainer: Ftrl
) -> pa.RecordBatch:
    """Fit the model and return one row per feature with a non-zero weight, plus the calibrated temperature."""
    train_set, calibration_set = _train_calibration_split(examples, num_classes)
    weights = trainer.fit(train_set, num_features, num_classes)
    logits = np.array(
        [values @ weights[indices] for indices, values, _ in calibration_set]
    )
    temperature = fit_temperature(
        logits, [example.label for example in calibration_set]
    )

    nonzero_indices = np.flatnonzero(weights.any(axis=1))
    nonzero_weights = pa.array(list(weights[nonzero_indices]), pa.list_(pa.float64()))
    return pa.record_batch(
        {
            "feature": nonzero_indices,
            "weights": nonzero_weights,
            "temperature": np.full(len(nonzero_indices), temperature),
        }
    )


def _train_calibration_split(
    examples: Sequence[Example], num_classes: int
) -> tuple[list[Example], list[Example]]:
    """Hold out every fifth example per language, so that rare languages still appear in the training set."""
    train_set = []
    calibration_set = []
    class_counts = [0] * num_classes
    for example in examples:
        class_counts[example.label] += 1
        (
            train_set
            if class_counts[example.label] % _CALIBRATION_STRIDE
            else calibration_set
        ).append(example)
    return train_set, calibration_set


def _has_letter(text_column: str) -> Column:
    return F.col(text_column).rlike(r"\p{L}")


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")
