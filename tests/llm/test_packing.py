import math
import random
import struct
import tracemalloc
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from logloom.llm import queries
from logloom.llm.bin_search import best_fit_decreasing, improve_by_swaps
from logloom.llm.packing import assemble_sequences, pack, tokenise_and_chunk
from logloom.llm.tokenising import build_text_tokeniser
from logloom.llm.vocabularies import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, table

PIECE_SCHEMA = "doc_id long, piece int, length long"


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def count_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        sequences[row.sequence_id].append(row)
    for parts in sequences.values():
        *offsets, total = accumulate((part.length or 0 for part in parts), initial=0)
        assert [part.offset for part in parts] == offsets and total <= capacity
    return len(sequences)


def test_documents_are_tokenised_chunked_and_packed_near_optimally(spark, corpus):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("word_bpe_49k.json"))
    expected = []
    for doc_id, text in corpus.texts().items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(ids_to_bytes(chunk)),
                )
            )

    result = queries.packed_documents(spark, corpus.path)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
    rows = result.collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_sequences(rows, 2048)
        <= 1.005 * math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


@pytest.mark.parametrize(
    "name, drops_white_space",
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_assembled_sequences_preserve_document_token_ids(
    spark, name, drops_white_space
):
    texts = dict(enumerate(EDGE_CASE_TEXTS[:16]))
    vocabulary = read_vocabulary(name)
    documents = table(
        spark,
        "doc_id long, text string, start int",
        [(*item, 1) for item in texts.items()],
    )
    chunks = tokenise_and_chunk(
        documents.coalesce(1), vocabulary, 8, 7, drops_white_space
    )

    restored = defaultdict(dict)
    for sequence in assemble_sequences(pack(chunks, 8, pool_size=10)).collect():
        assert (
            len(sequence.ids) == 4 * sum(part.length for part in sequence.parts) <= 32
        )
        for part in sequence.parts:
            restored[part.doc_id][part.piece] = sequence.ids[4 * part.offset :][
                : 4 * part.length
            ]
    tokenizer = Tokenizer.from_buffer(vocabulary)
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert b"".join(
            part for _, part in sorted(restored[doc_id].items())
        ) == ids_to_bytes([*ids, 7])


@pytest.mark.parametrize("change", [None, "keep case", "add a word"])
def test_per_word_tokenisation_matches_full_text_tokenisation(change):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("word_bpe_49k.json"))
    rng = random.Random(0)
    if change == "keep case":
        tokenizer.normalizer = normalizers.NFC()
    if change == "add a word":
        tokenizer.add_tokens(["eTh"])
    parts = [
        *"".join(EDGE_CASE_TEXTS[3:13]),
        *["the", "The", "ING", ".", ",", "'s", " ", " ", " "] * 20,
    ]
    tokenise = build_text_tokeniser(tokenizer.to_str().encode(), by_word=True)
    for text in ("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)):
        assert tokenise(text.encode()) == ids_to_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_word_cache_respects_memory_budget_and_preserves_token_ids():
    vocabulary = read_vocabulary("word_bpe_49k.json")
    rng = random.Random(0)
    budget = 200_000
    # Synthetic words, almost all unique.
    texts = [
        " ".join(f"w{rng.randrange(10**9)}" for _ in range(50)).encode()
        for _ in range(200)
    ]
    expected = list(map(build_text_tokeniser(vocabulary, by_word=False), texts))

    tokenise = build_text_tokeniser(vocabulary, by_word=True, memo_bytes=budget)
    tracemalloc.start()
    try:
        assert all(tokenise(text) == ids for text, ids in zip(2 * texts, 2 * expected))
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert budget / 2 < allocated_bytes < 1.25 * budget


def test_packing_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    chunks = table(
        spark, PIECE_SCHEMA, [(doc_id, 0, rng.randint(1, 20)) for doc_id in range(500)]
    )
    first, second = (
        sorted(pack(chunks.repartition(n), 20, pool_size=100).collect()) for n in (1, 5)
    )
    assert first == second and len(first) == 500
    count_sequences(first, 20)


def test_pack_handles_duplicates_nulls_and_conflicting_columns(spark):
    chunks = [
        (1, 0, 6, "x", "y"),
        (1, 0, 6, "x", "y"),
        (None, None, 4, "x", "y"),
        (2, 0, None, "x", "y"),
    ]
    packed = pack(
        table(spark, f"{PIECE_SCHEMA}, offset string, size string", chunks), 10
    )
    assert packed.columns == [
        "doc_id",
        "piece",
        "length",
        "size",
        "sequence_id",
        "offset",
    ]
    rows = packed.collect()
    assert len(rows) == 4 and count_sequences(rows, 10) == 2


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="outside 0 to 10"):
        pack(table(spark, PIECE_SCHEMA, [(1, 0, 11)]), 10)


def test_swaps_reduce_best_fit_bin_count():
    sizes = [4, 4, 3, 3, 3, 3] * 50
    initial_bins = best_fit_decreasing(sizes, 10)
    assert len(initial_bins) == 117
    assert len(improve_by_swaps(initial_bins, sizes, 10)) == 100


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), max_size=40), st.booleans())
def test_swap_search_reaches_local_optimum(sizes, from_best_fit):
    initial_bins = (
        best_fit_decreasing(sizes, 30)
        if from_best_fit
        else [[item] for item in range(len(sizes))]
    )
    result = improve_by_swaps(initial_bins, sizes, 30)
    assert sorted(item for items in result for item in items) == list(range(len(sizes)))
    bins = [[sizes[item] for item in items] for items in result]
    assert len(bins) <= len(initial_bins) and all(
        sum(item_sizes) <= 30 for item_sizes in bins
    )

    for bin_a, bin_b in permutations(bins, 2):
        for n_outgoing, n_incoming in ((0, 1), (1, 1), (1, 2)):
            for outgoing_sizes in combinations(bin_a, n_outgoing):
                for incoming_sizes in combinations(bin_b, n_incoming):
                    delta = sum(incoming_sizes) - sum(outgoing_sizes)
                    new_loads = sum(bin_a) + delta, sum(bin_b) - delta
                    assert max(new_loads) > 30 or max(new_loads) <= max(
                        sum(bin_a), sum(bin_b)
                    )
