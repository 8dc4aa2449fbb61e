import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logloom.llm.tables import SCHEMAS, read_corpus_table
from logloom.storage import materialize
from tests.llm.support import table, split_words

COPY, JUNK, NUMBERS = 10**6, 10**6 + 1, 10**6 + 2


@pytest.fixture(scope="module")
def good_ids(corpus):
    texts = corpus.texts()
    positive_ids = (
        row["doc_id"] for row in corpus.rows("labels") if row["quality"] == 1
    )
    return {
        doc_id for doc_id in positive_ids if len(split_words(texts.get(doc_id))) >= 50
    }


@pytest.fixture(scope="module")
def kept(spark, corpus, good_ids):
    """Return the IDs retained by each stage, after adding one synthetic document for each filter to drop."""
    text = corpus.texts()[min(good_ids)]
    rng = random.Random(0)
    synthetic_texts = {
        COPY: text.replace(" ", "  "),
        JUNK: text.replace(" ", "### "),
        NUMBERS: " ".join(str(rng.randrange(10**5)) for _ in range(200)),
    }
    extra = table(
        spark,
        SCHEMAS["documents"],
        [(*item, None, None, None) for item in synthetic_texts.items()],
    )
    docs = read_corpus_table(spark, corpus.path, "documents").union(extra)
    docs = docs.selectExpr(
        "*",
        "'mine' AS kept",
        "'mine' AS score",
        "'mine' AS component_id",
        "'mine' AS row",
    )

    ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus.path))
        ids_by_stage[name] = {row.doc_id for row in docs.select("doc_id").collect()}
    return ids_by_stage


def test_each_filter_drops_its_synthetic_document(kept):
    assert {COPY, JUNK, NUMBERS} & kept["quality_rules"] == {COPY, NUMBERS}
    assert {COPY, JUNK, NUMBERS} & kept["language_id"] == {COPY}
    assert COPY not in kept["simhash_near_dedup"]
    assert kept["best_fit_packing"] == kept["simhash_near_dedup"]


def test_good_documents_pass_the_filters(kept, good_ids):
    assert len(good_ids & kept["language_id"]) >= 0.99 * len(good_ids)


def test_pipeline_resumes_from_failed_stage(spark, corpus, tmp_path, monkeypatch):
    started_stages = []

    def resume_with(**conditions):
        def make_stage(name):
            def filter_docs(spark, docs, sf_dir):
                started_stages.append(name)
                return docs.filter(conditions[name])

            return name, filter_docs

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_stage, conditions))
        )
        return corpus_pipeline.resume_pipeline(spark, corpus.path, str(tmp_path))

    with pytest.raises(Exception, match="made-up failure"):
        resume_with(first="doc_id > 0", second="raise_error('made-up failure') IS NULL")
    assert [stage_dir.name for stage_dir in tmp_path.iterdir()] == ["first"]

    result = resume_with(first="doc_id > 0", second="doc_id < 9")
    assert started_stages == ["first", "second", "second"]
    assert {row.doc_id for row in result.collect()} == {
        doc_id for doc_id in corpus.texts() if 0 < doc_id < 9
    }


def test_tokeniser_arrow_batch_size_is_bounded(spark, monkeypatch):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    def fake_training_pieces(docs, *_):
        chunks = docs.withColumns(
            {"piece": F.lit(0), "length": F.lit(2048), "batch": batch_bytes("text")}
        )
        return chunks.drop("text")

    monkeypatch.setattr(corpus_pipeline, "training_pieces", fake_training_pieces)
    docs = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(id || ' ', 30000) AS text"
    )
    original_conf = spark.conf.getAll
    chunks = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len(chunks) == 200 and max(chunk.batch for chunk in chunks) < 4 << 20
    assert spark.conf.getAll == original_conf


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus.path).collect() == []
