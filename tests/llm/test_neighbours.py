from collections import defaultdict

import numpy as np
import pytest

from logloom.llm import queries
from logloom.llm.neighbours import VectorIndex, measure_recall
from logloom.llm.prefix_forest import PrefixForest
from tests.llm.support import table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_id, count):
    scores = {
        key: float(np.sum(vector * vectors[query_id]))
        for key, vector in vectors.items()
        if key != query_id
    }
    return sorted(scores, key=lambda key: (-scores[key], key))[:count]


def test_nearest_embeddings_meet_recall_target_with_exact_scores(spark, corpus):
    arrays = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in corpus.rows("embeddings")
    }
    vectors = {
        key: vector
        for key, vector in arrays.items()
        if np.isfinite(vector).all() and vector.any()
    }
    result = queries.nearest_embeddings(spark, corpus.path)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )

    neighbours = defaultdict(list)
    for row in sorted(result.collect()):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14
        )
        neighbours[row.query_id].append(row)
    assert neighbours.keys() == {key for key in vectors if key % 20 == 0}
    for rows in neighbours.values():
        assert [row.rank for row in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
    hits = sum(
        len(
            {row.vec_id for row in rows} & set(brute_force_neighbours(vectors, key, 20))
        )
        for key, rows in neighbours.items()
    )
    assert hits >= 0.9 * 20 * len(neighbours)


def test_clustered_vectors_with_varying_norms_need_low_search_effort(spark):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(100, 48))[np.arange(3000) // 30] + 0.2 * rng.normal(
        size=(3000, 48)
    )
    vectors = dict(enumerate(directions * rng.uniform(0.7, 1, (3000, 1))))
    df = table(spark, SCHEMA, vectors.items())
    index = VectorIndex.build(df, segment_size=1000, block_size=40)
    query_df = df.filter("vec_id % 29 = 0")

    exact = index.exact_search(query_df, 5).cache()
    assert [row.vec_id for row in sorted(exact.collect())] == [
        key
        for query_id in range(0, 3000, 29)
        for key in brute_force_neighbours(vectors, query_id, 5)
    ]
    effort = index.calibrate(query_df, 5, max_probes=40)
    assert effort < 0.002
    assert measure_recall(index.search(query_df, 5, effort), exact) >= 0.9
    assert sorted(index.search(query_df, 5, effort=1).collect()) == sorted(
        exact.collect()
    )


def test_search_handles_ties_duplicates_short_vectors_and_too_few_candidates(spark):
    entries = [
        (3, [1, 0]),
        (3, [1, 0]),
        (2, [1]),
        (2, [0.5, 0]),
        (1, [1, 0]),
        (4, [-2, 1]),
        (None, [9, 9]),
        (5, None),
    ]
    df = table(
        spark, f"{SCHEMA}, hashes int, score int", [(*entry, 0, 0) for entry in entries]
    )
    neighbours = VectorIndex.build(df, segment_size=1).search(
        df.filter("vec_id IN (3, 5)"), 20, effort=0
    )
    assert sorted(neighbours.collect()) == [
        (3, 1, 1, 1.0),
        (3, 2, 2, 1.0),
        (3, 3, 4, -2.0),
    ]


@pytest.mark.parametrize("entries", [0, 10, 200, 10_000])
def test_candidate_search_stops_at_longest_prefix_with_enough_entries(entries):
    rng = np.random.default_rng(entries)
    hashes, unindexed_hashes = (
        rng.integers(0, 2**64, (n_rows, 4), np.uint64) for n_rows in (300, 5)
    )
    query_hashes = np.vstack([unindexed_hashes, hashes[:2]])
    forest = PrefixForest(hashes)

    for query, candidates in zip(
        query_hashes, forest.candidates(query_hashes, entries), strict=True
    ):
        prefix_lengths = np.array(
            [[64 - int(value).bit_length() for value in row] for row in hashes ^ query]
        )
        level = next(
            (
                depth
                for depth in range(64, 0, -1)
                if (prefix_lengths >= depth).sum() > entries
            ),
            0,
        )
        assert (
            candidates.tolist()
            == np.flatnonzero((prefix_lengths >= level).any(axis=1)).tolist()
        )
        required_entries = forest.entries_to_reach(
            np.tile(query, (300, 1)), np.arange(300)
        )
        assert (
            candidates.tolist() == np.flatnonzero(required_entries <= entries).tolist()
        )
