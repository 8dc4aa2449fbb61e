import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from logloom.llm import queries
from logloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_classes,
    spanning_edges,
)
from logloom.session import temporarily
from tests.llm.support import table, split_words
from tests.support.compare import collect_shuffle_metrics


def simhash(text):
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text)
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def flip_random_bits(value, count, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), count))


def signed(value):
    return int(np.uint64(value).astype(np.int64))


def test_components_match_all_pairs_reference(spark, corpus):
    fingerprints = {doc_id: simhash(text) for doc_id, text in corpus.texts().items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    labels = reference_component_labels(fingerprints, edges)

    result = queries.near_duplicates(spark, corpus.path)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert sorted(result.collect()) == sorted(
        (key, f"{fingerprints[key]:016x}", labels[key]) for key in fingerprints
    )


@pytest.mark.parametrize(
    "distance, block_size", [(1, 1024), (4, 1024), (4, 8), (7, 16)]
)
def test_spanning_edges_preserve_hamming_distance_components(
    spark, distance, block_size
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, rng.choice([distance, distance + 1]), rng)
            for centre in centres
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[2], rng.randint(1, 6), rng) for _ in range(150)
    }
    close_pairs = [
        (signed(a), signed(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    nodes = [signed(value) for value in fingerprints]

    # Use small Arrow batches so that tiles span multiple batches.
    with temporarily(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges = spanning_edges(
            table(spark, "fingerprint long", zip(nodes)), distance, block_size
        ).collect()
    assert reference_component_labels(nodes, edges) == reference_component_labels(
        nodes, close_pairs
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    cluster = [signed(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges = spanning_edges(
        table(spark, "fingerprint long", zip(cluster)), 4, block_size=256
    ).collect()
    assert len(set(reference_component_labels(cluster, edges).values())) == 1
    assert len(edges) < 40 * len(cluster)


def test_shuffle_records_per_fingerprint_are_bounded(spark):
    fingerprints = spark.range(1000).selectExpr("xxhash64(id) AS fingerprint")
    assert (
        sum(
            n_rows
            for _, n_rows in collect_shuffle_metrics(spanning_edges(fingerprints, 4))
        )
        == 9 * 1000
    )


@pytest.mark.parametrize("company", [0, 8])
def test_pair_sharing_one_signature_matches_at_any_wildcard_position(spark, company):
    rng = random.Random(0)
    segments = [range(21), range(21, 42), range(42, 64)]
    # Unrelated random fingerprints spread the signatures across multiple tasks.
    fingerprints = [rng.getrandbits(64) for _ in range(10_000)]
    pairs = []
    for wildcard in range(64):
        other_segments = [segment for segment in segments if wildcard not in segment]
        left = rng.getrandbits(64)
        right = (
            left
            ^ 1 << wildcard
            ^ sum(
                1 << bit for segment in other_segments for bit in rng.sample(segment, 2)
            )
        )
        pairs.append(tuple(sorted([signed(left), signed(right)])))
        # When `company` > 0, extra fingerprints make the wildcard segment's value a hot key for `left` only.
        other_segments_mask = sum(
            1 << bit for segment in other_segments for bit in segment
        )
        fingerprints += [
            left,
            right,
            *(left ^ rng.getrandbits(64) & other_segments_mask for _ in range(company)),
        ]

    edges = spanning_edges(
        table(spark, "fingerprint long", zip(map(signed, fingerprints))),
        5,
        block_size=8,
    )
    assert set(edges.collect()) == set(pairs)


def test_null_texts_match_blank_texts_and_duplicate_or_null_ids_are_preserved(spark):
    rows = [
        (4, None),
        (3, ""),
        (None, " "),
        (2, "a b"),
        (2, "a b"),
        (2, "c"),
        (1, "C"),
        (None, "d"),
    ]
    components = near_duplicate_classes(table(spark, "doc_id long, text string", rows))
    expected = [(4, 3), (3, 3), (None, 3), (2, 2), (2, 2), (2, 1), (1, 1), (None, None)]
    assert Counter(components.drop("fingerprint").collect()) == Counter(expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = "the same few words in every copy"
    rows = [
        (1, text, 7, 8),
        (1, text, 7, 8),
        (2, text.upper(), 0, 0),
        (None, text, 0, 0),
        (3, None, None, None),
    ]
    documents = table(
        spark, "doc_id long, text string, fingerprint int, component_id int", rows
    )
    deduplicated = drop_near_duplicates(documents).collect()
    assert sorted(deduplicated) == [rows[0], rows[4]]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_deduplication_keeps_components_with_shared_or_null_ids(spark, broadcast_limit):
    originals = [
        (1, "first text"),
        (5, "second text"),
        (None, "third text"),
        (None, "fourth text"),
    ]
    duplicates = [(5, "First text"), (9, "Second text"), (None, "third text")]
    documents = table(
        spark, "doc_id long, text string", originals + duplicates
    ).selectExpr("*", "0 key", "0 row")
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        deduplicated = drop_near_duplicates(documents).collect()
    assert Counter(deduplicated) == Counter((*row, 0, 0) for row in originals)


def test_supports_string_ids_and_custom_column_names(spark):
    pages = table(
        spark,
        "id string, body string, text int",
        [("b", "x y", 1), ("a", "X  Y", 2), ("c", "z", 3)],
    )
    components = near_duplicate_classes(pages, id_column="id", text_column="body")
    assert {row.id: row.component_id for row in components.collect()} == {
        "a": "a",
        "b": "a",
        "c": "c",
    }
