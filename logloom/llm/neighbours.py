"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each vector gets one random-hyperplane hash per tree. Vectors are hash-partitioned into segments of
bounded size, which spreads out duplicates and clusters, and each segment has its own forest. Every block
of queries is searched against every segment, and the per-segment top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.prefix_forest import HASH_BITS, PrefixForest
from logloom.llm.workers import map_slices, worker_singleton
from logloom.storage import materialize, materialize_with_metrics

_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An index ``table`` with ``id``, ``vector`` and ``hashes`` columns, plus its build parameters.

    Vectors that are null or zero, have a null or non-finite component, or have a null id are dropped from
    both the index and the queries. Short vectors are zero-padded. Rows that share an id are treated as
    one entry or query and take the maximum score. A query's own id is excluded from its results.

    Queries use the same columns as the indexed rows. Searches return ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the double-precision inner product. Ties go to the smaller id. Other columns
    are ignored, and the result is empty if the index or the query set is empty.
    """

    table: DataFrame
    columns: tuple[str, str]
    dimensions: int
    segments: int
    trees: int
    seed: int
    block_size: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        trees: int = 64,
        segment_size: int = 16_384,
        block_size: int = 32_768,
        seed: int = 0,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> VectorIndex:
        """Build the index. A search task holds about ``segment_size`` entries and ``block_size`` queries."""
        vectors, metrics = materialize_with_metrics(
            _filter_valid_vectors(df, id_column, vector_column),
            "vectors",
            count=F.count("*"),
            dimensions=F.max(F.size("vector")),
            longest=F.max(
                F.aggregate(
                    "vector", F.lit(0.0), lambda norm, value: F.hypot(norm, value)
                )
            ),
        )
        dimensions = metrics["dimensions"] or 1
        table = materialize(
            _with_hashes(vectors, dimensions, trees, seed, metrics["longest"]), "index"
        )
        num_segments = max(1, math.ceil(metrics["count"] / segment_size))
        return cls(
            table,
            (id_column, vector_column),
            dimensions,
            num_segments,
            trees,
            seed,
            block_size,
        )

    def search(self, queries: DataFrame, count: int, effort: float) -> DataFrame:
        """Return each query's ``count`` approximate nearest neighbours, or all entries if there are fewer.

        :param effort: the average fraction of each tree to cover before the bottom-up search stops. Higher
            values improve recall, and 1 is exact. Use :meth:`calibrate` to tune it for a target recall.
        """
        return _merge_top_k(
            self._visit(
                queries,
                partial(_search_forest, count=count, effort=effort),
                _HITS_SCHEMA,
            ),
            count,
        )

    def exact_search(self, queries: DataFrame, count: int) -> DataFrame:
        """Return each query's ``count`` nearest neighbours by brute force."""
        return _merge_top_k(
            self._visit(queries, partial(_search_exact, count=count), _HITS_SCHEMA),
            count,
        )

    def calibrate(
        self,
        queries: DataFrame,
        count: int,
        recall: float = 0.95,
        max_probes: int = 200,
    ) -> float:
        """Return the minimum effort to reach ``recall`` against brute force on up to ``max_probes`` queries."""
        valid_queries = _filter_valid_vectors(queries, *self.columns)
        probes = (
            valid_queries.orderBy(F.xxhash64("id", "vector"))
            .limit(max_probes)
            .toDF(*self.columns)
        )
        hits = self._visit(
            probes,
            partial(_min_search_efforts, count=count),
            f"{_HITS_SCHEMA}, effort double",
        )
        return (
            _merge_top_k(hits, count).agg(F.percentile("effort", recall)).first()[0]
            or 0.0
        )

    def _visit(
        self,
        queries: DataFrame,
        search_fn: Callable[[_VectorBlock, _VectorBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``search_fn`` to every (segment, query block) pair."""
        hashed_queries = _with_hashes(
            _filter_valid_vectors(queries, *self.columns),
            self.dimensions,
            self.trees,
            self.seed,
        )
        hashed_queries, metrics = materialize_with_metrics(
            hashed_queries, "queries", count=F.count("*")
        )
        # The index is replicated per block, so use only enough blocks to fit in memory and occupy all cores.
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = math.ceil(
            max(metrics["count"] / self.block_size, parallelism / self.segments)
        )

        def assign_bucket(num_buckets: int) -> Column:
            return F.pmod(F.hash("id", "vector"), F.lit(num_buckets))

        def explode_buckets(num_buckets: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

        def repartition_by_pair(
            df: DataFrame, segment: Column, block: Column
        ) -> DataFrame:
            bucketed = df.select("*", segment.alias("segment"), block.alias("block"))
            keyed = bucketed.withColumn(
                "visit", F.col("segment") * num_blocks + F.col("block")
            )
            # Each pair is compute-heavy for its size, so prevent Spark from coalescing these partitions.
            return keyed.repartitionById(self.segments * num_blocks, "visit")

        index_groups = repartition_by_pair(
            self.table, assign_bucket(self.segments), explode_buckets(num_blocks)
        ).groupBy("visit")
        query_groups = repartition_by_pair(
            hashed_queries, explode_buckets(self.segments), assign_bucket(num_blocks)
        ).groupBy("visit")
        to_block = partial(
            _VectorBlock.of, dimensions=self.dimensions, trees=self.trees
        )
        cogrouped = index_groups.cogroup(query_groups)
        return cogrouped.applyInArrow(
            lambda segment, block: search_fn(to_block(segment), to_block(block)), schema
        )


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    flagged = retrieved.select("query_id", "vec_id", F.lit(1).alias("is_found"))
    recall = (
        exact.join(flagged, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("is_found")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return vectors.filter(F.col("id").isNotNull() & is_finite & is_nonzero).distinct()


def _with_hashes(
    vectors: DataFrame,
    dimensions: int,
    trees: int,
    seed: int,
    max_norm: float | None = None,
) -> DataFrame:
    """Pad or truncate the vectors to ``dimensions`` and add a ``hashes`` column.

    Hyperplane hashes approximate angles, not inner products. Indexed vectors therefore get an extra
    component that brings their norm to ``max_norm``, while queries get a zero in that position. The
    smallest angle then corresponds to the largest inner product.
    """
    shape = (dimensions + 1, trees * HASH_BITS)
    get_hyperplanes = worker_singleton(
        vectors.sparkSession, lambda: np.random.default_rng(seed).standard_normal(shape)
    )

    def compute_hashes(batch: pa.ListArray) -> list[np.ndarray]:
        points = _to_matrix(batch, dimensions).astype(np.float64) / (max_norm or 1)
        residual_sq_norm = (
            1 - np.square(points).sum(axis=1) if max_norm else np.zeros(len(points))
        )
        augmented = np.column_stack([points, np.sqrt(np.maximum(residual_sq_norm, 0))])
        return list(
            np.packbits(augmented @ get_hyperplanes() > 0, axis=1).view(np.int64)
        )

    padding = F.array_repeat(F.lit(0), dimensions - F.size("vector"))
    padded = vectors.withColumn(
        "vector", F.slice(F.concat("vector", padding), 1, dimensions)
    )
    return padded.withColumn(
        "hashes", map_slices(F.col("vector"), compute_hashes, "array<long>")
    )


def _merge_top_k(hits: DataFrame, count: int) -> DataFrame:
    """Deduplicate the per-segment hits and keep the top ``count`` for each query."""
    deduplicated = hits.groupBy("query_id", "vec_id").agg(
        *(F.max(name).alias(name) for name in hits.columns[2:])
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), *hits.columns[1:]
    ).filter(F.col("rank") <= count)


@dataclass(frozen=True, eq=False)
class _VectorBlock:
    """An index segment or query block, held as NumPy arrays within a task."""

    ids: np.ndarray
    points: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int, trees: int) -> _VectorBlock:
        points = _to_matrix(table["vector"].combine_chunks(), dimensions).astype(
            np.float64
        )
        hashes = _to_matrix(table["hashes"].combine_chunks(), trees).view(np.uint64)
        return cls(table["id"].to_numpy(), points, hashes)


def _search_forest(
    segment: _VectorBlock, queries: _VectorBlock, count: int, effort: float
) -> pa.Table:
    num_entries, trees = segment.hashes.shape
    # Exceeding this per-tree budget ensures that some tree yields enough candidates besides the query itself.
    candidates = PrefixForest(segment.hashes).candidates(
        queries.hashes, trees * max(effort * num_entries, count)
    )
    return _build_hits_table(
        segment, queries, *_find_nearest(segment, queries, candidates, count)
    )


def _search_exact(segment: _VectorBlock, queries: _VectorBlock, count: int) -> pa.Table:
    return _build_hits_table(
        segment,
        queries,
        *_find_nearest(segment, queries, repeat(np.arange(len(segment.ids))), count),
    )


def _min_search_efforts(
    segment: _VectorBlock, queries: _VectorBlock, count: int
) -> pa.Table:
    """Return the exact hits, each with the minimum effort the forest search needs to retrieve it."""
    query_indices, entry_indices, scores = _find_nearest(
        segment, queries, repeat(np.arange(len(segment.ids))), count
    )
    entries_needed = PrefixForest(segment.hashes).entries_to_reach(
        queries.hashes[query_indices], entry_indices
    )
    efforts = pa.array(entries_needed / max(segment.hashes.size, 1))
    return _build_hits_table(
        segment, queries, query_indices, entry_indices, scores
    ).append_column("effort", efforts)


def _find_nearest(
    segment: _VectorBlock,
    queries: _VectorBlock,
    candidates: Iterable[np.ndarray],
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``count`` candidates as query row indices, segment row indices and scores."""
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_index, (query_id, query_vector, entry_indices) in enumerate(
        zip(queries.ids, queries.points, candidates)
    ):
        entry_indices = entry_indices[segment.ids[entry_indices] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so duplicate vectors get identical scores.
        scores = np.einsum(
            "ij,j->i", segment.points.take(entry_indices, axis=0), query_vector
        )
        top_k = _top_k_indices(scores, segment.ids[entry_indices], count)
        results.append(
            (np.full(len(top_k), query_index), entry_indices[top_k], scores[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top ``count`` scores, deduplicated by id. Ties go to the smaller id."""
    threshold = (
        np.partition(scores, -count)[-count] if len(scores) > count else -math.inf
    )
    candidates = np.flatnonzero(scores >= threshold)
    if len(np.unique(ids[candidates])) < count:
        candidates = np.arange(len(scores))
    ranked = candidates[np.lexsort((ids[candidates], -scores[candidates]))]
    return ranked[np.sort(np.unique(ids[ranked], return_index=True)[1])[:count]]


def _build_hits_table(
    segment: _VectorBlock,
    queries: _VectorBlock,
    query_indices: np.ndarray,
    entry_indices: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "query_id": queries.ids[query_indices],
            "vec_id": segment.ids[entry_indices],
            "score": scores,
        }
    )


def _to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)
