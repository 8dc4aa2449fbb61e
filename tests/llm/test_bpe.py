import base64
import random
from hashlib import sha256

import pytest
import sentencepiece
import tiktoken

from logloom.llm import bpe, queries, workers
from logloom.llm.vocabularies import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, get_executed_plan, table

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_TOKENS = tuple(bytes([byte]) for byte in range(256))


def tiktoken_encoder(name):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, read_vocabulary(name).splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_document_encoding_matches_tiktoken_and_round_trips(spark, corpus):
    encode = tiktoken_encoder("byte_bpe_50k.tiktoken")

    def compute_expected(text):
        ids = encode(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = queries.token_round_trip(spark, corpus.path)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
    )
    assert "Exchange" not in get_executed_plan(result)
    assert sorted(result.collect()) == sorted(
        (doc_id, *compute_expected(text)) for doc_id, text in corpus.texts().items()
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_random_text_encoding_matches_tiktoken(spark, name):
    rng = random.Random(0)
    fragments = [
        *"".join(text for text in EDGE_CASE_TEXTS if text and len(text) < 99),
        "aaaa",
        "....",
        " the",
        "\n\n",
        "00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    vocabulary = bpe.ByteVocabulary.from_rank_file(read_vocabulary(name))
    encode = tiktoken_encoder(name)

    df = table(
        spark, "text string, ids string", [(text, "clashes") for text in texts]
    ).coalesce(2)
    result = bpe.decode(bpe.encode(df, vocabulary), vocabulary).collect()
    assert result == [(text, encode(text), text.encode()) for text in texts]


def test_sentencepiece_model_derives_ids_and_scores_from_ranks():
    vocabulary = bpe.ByteVocabulary((*BYTE_TOKENS, b"bc", b"ab", b"abc"))
    model = sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary.sentencepiece_model()
    )
    assert [model.id_to_piece(rank) for rank in range(259)] == vocabulary.pieces()
    assert model.get_score(258) == -258


def test_lower_ranks_merge_first_and_exact_matches_skip_merging(spark):
    vocabulary = bpe.ByteVocabulary((*BYTE_TOKENS, b"bc", b"ab", b"aa", b"xyz"))
    rows = bpe.encode(
        table(spark, "text string", zip(["abc", "aaa", "xyz", "xyzz", None])),
        vocabulary,
    ).collect()
    assert [row.ids for row in rows] == [
        [97, 256],
        [258, 97],
        [259],
        [120, 121, 122, 122],
        [],
    ]


def test_invalid_token_ids_decode_to_null(spark):
    ids = [[104, 0xC3], [], None, [104, None], [256], [-1], [105]]
    rows = bpe.decode(
        table(spark, "ids array<int>", zip(ids)).coalesce(1),
        bpe.ByteVocabulary(BYTE_TOKENS),
    ).collect()
    assert [row.decoded for row in rows] == [
        b"h\xc3",
        b"",
        None,
        None,
        None,
        None,
        b"i",
    ]


@pytest.mark.parametrize("tokens", [BYTE_TOKENS[1:], (*BYTE_TOKENS, b"a")])
def test_rejects_vocabulary_with_missing_or_duplicate_tokens(tokens):
    with pytest.raises(ValueError):
        bpe.ByteVocabulary(tokens)


def test_word_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(workers, "_MEMO_ENTRIES", 8)
    cache = workers.WordCache(lambda words: [word.upper() for word in words])
    for start in range(30):
        words = [b"w%d" % (number % 23) for number in range(start, 2 * start)] + [
            b"long" * 99
        ]
        assert cache.encode_all(words) == b"".join(words).upper()
