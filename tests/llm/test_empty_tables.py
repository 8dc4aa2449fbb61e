import pytest

from logloom.llm import queries
from logloom.llm.tables import read_corpus_table


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.document_licences,
        queries.token_round_trip,
        queries.document_languages,
        queries.document_shards,
        queries.document_quality,
        queries.nearest_embeddings,
        queries.archived_pages,
        queries.packed_documents,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus.path).collect() == []


def test_chat_round_trip_returns_no_rows_for_empty_table(spark, empty_corpus):
    assert (
        queries.chat_round_trip(
            read_corpus_table(spark, empty_corpus.path, "conversations")
        ).collect()
        == []
    )
