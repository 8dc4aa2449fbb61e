import zlib

import numpy as np
import pytest

from logloom.llm import queries
from logloom.llm.ftrl import Example, Ftrl, fit_temperature, log_softmax
from logloom.llm.language import CharacterNgrams, train_language_model
from logloom.llm.tables import read_corpus_table
from tests.llm.support import Corpus, table

# Synthetic languages: one vowel-only, one consonant-only, and one rare.
LABELLED_TEXTS = [
    *((f"aeio uaei {'oua ' * i}", "vow") for i in range(20)),
    *((f"krst pfth {'grr ' * i}", "con") for i in range(20)),
    ("жщя юфы", "rare"),
    (None, "nothing"),
    ("123", "digits"),
    ("aeio", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(spark, "text string, lang string", LABELLED_TEXTS * 2)
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_root):
    corpus = Corpus(sample_root / "sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in corpus.rows("documents")}
    held_out = (
        queries.document_languages(spark, corpus.path).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }

    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.04)


def test_only_texts_without_letters_are_undetermined(spark, corpus):
    texts = corpus.texts()
    result = queries.document_languages(spark, corpus.path)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.lang_pred == "und") == (
            not any(char.isalpha() for char in texts[row.doc_id])
        )
        assert 0 <= row.score <= 1


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, corpus, tmp_path
):
    relabelled = read_corpus_table(spark, corpus.path, "documents").selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'leak', lang) AS lang"
    )
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    results = [
        sorted(queries.document_languages(spark, path).collect())
        for path in (corpus.path, str(tmp_path))
    ]
    assert results[0] == results[1]


def test_predict_detects_rare_languages_and_overwrites_conflicting_columns(
    spark, model
):
    assert model.languages == ("con", "rare", "vow")
    df = table(
        spark,
        "text string, score string, lang_pred int",
        [(text, "x", 1) for text in ("OUA", "grr", "щя", "")],
    )
    assert [row.lang_pred for row in model.predict(df).collect()] == [
        "vow",
        "con",
        "rare",
        "und",
    ]


def test_filter_drops_unwanted_and_unknown_languages(spark, model):
    rows = [
        ("oua oua", 1),
        ("oua oua", 1),
        ("grr grr", 2),
        ("漢字かな漢字かな", 3),
        (None, 4),
    ]
    documents = table(spark, "text string, score int", rows)
    assert model.keep(documents).collect() == rows[:3]
    assert model.keep(documents, ["con"]).collect() == [rows[2]]


def test_idf_uses_all_rows_regardless_of_sample_size(spark):
    ngrams = CharacterNgrams()
    sampled_model = train_language_model(
        table(spark, "text string, lang string", LABELLED_TEXTS[:40]), max_examples=6
    )
    feature_index = ngrams.of("k")[1]
    assert sampled_model.idf[feature_index] == pytest.approx(1 + np.log(41 / 21))


def test_learns_language_with_mostly_duplicate_rows(spark):
    df = table(
        spark,
        "text string, lang string",
        [*LABELLED_TEXTS[:40], *[LABELLED_TEXTS[40]] * 5000],
    )
    assert train_language_model(df, max_examples=60).identify("жщя")[0] == "rare"


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    documents = table(
        spark, "text string, lang string", [("words", None), ("123", None)]
    )
    empty_model = train_language_model(documents)
    assert (
        empty_model.predict(documents).select("lang_pred", "score").collect()
        == [("und", 0.0)] * 2
    )
    assert empty_model.keep(documents).collect() == [("words", None)]


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([label, rng.integers(3, 500)]), np.array([1.0, 0.1]), label)
        for label in [0, 1, 2] * 100
    ]
    dense, sparse = (Ftrl(l1=l1).fit(examples, 500, 3) for l1 in (0, 0.5))
    assert dense[3:].any() and not sparse[3:].any()
    assert sparse[:3].argmax(axis=1).tolist() == [0, 1, 2]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = [
        rng.choice(3, p=probabilities) for probabilities in np.exp(log_softmax(logits))
    ]
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
