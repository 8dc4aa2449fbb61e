"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one
segment differs by at most one bit. Masking that bit as a wildcard makes the segments equal. Each distinct
fingerprint is therefore indexed under its 64 single-wildcard segment variants. Candidates that share a
signature are verified, and the resulting edges are grouped into connected components. No match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logloom.llm.workers import map_values, utf8_bytes
from logloom.operators.graphs import connected_components
from logloom.operators.rows import aggregate_by_key
from logloom.storage import materialize

FINGERPRINT_BITS = 64
_SHINGLES_PER_BATCH = 1 << 16
_MAX_BUFFERED_EDGES = 1 << 20
# Longer runs shuffle fewer rows, but each extra bit doubles the group that must be co-located in one task.
_WILDCARDS_PER_RUN = 8
_SIGNATURES_PER_TASK = 200_000
_SEGMENT_VALUE = f"shiftrightunsigned(shiftleft(fingerprint, {FINGERPRINT_BITS} - start - width), {FINGERPRINT_BITS} - width)"


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning the id, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    id in the row's connected component. Null and blank texts have fingerprint zero and are matched like any
    other, and long texts are not truncated. ``component_id`` is null only if every id in the component is
    null. Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    simhash = fingerprint(text_column, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(F.col(id_column).alias("id"), simhash), "fingerprints"
    )
    distinct = aggregate_by_key(
        fingerprints, "fingerprint", F.min("id").alias("first_id")
    )

    edges = spanning_edges(distinct.select("fingerprint"), max_distance)
    roots = connected_components(edges).toDF("fingerprint", "root")
    nodes = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    nodes = materialize(nodes, "roots")
    clusters = nodes.join(
        aggregate_by_key(nodes, "root", F.min("first_id").alias("component_id")), "root"
    )
    labelled = fingerprints.join(clusters, "fingerprint")
    return labelled.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Rows that share an id are each clustered by their
    own text, and rows with the same id and text are deduplicated. Empty input gives empty output.
    """
    doc_id = F.col(id_column)
    text = F.col(text_column)
    key = F.struct(
        doc_id.isNull().alias("is_unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("hash"),
    )
    keyed = documents.select(
        key.alias("key"), text.alias("text"), F.struct("*").alias("row")
    )
    clusters = near_duplicate_classes(
        keyed, shingle_words, max_distance, id_column="key"
    )

    key_counts = clusters.groupBy(
        "key", (F.col("key") == F.col("component_id")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count"), "surplus"
    )
    # Only retained keys that occur more than once need the dropDuplicates shuffle.
    repeated_keys = materialize(duplicate_keys.filter("stays"), "repeated")
    rows = keyed.drop("text")
    deduplicated = rows.join(repeated_keys, "key", "left_semi").dropDuplicates(["key"])
    return (
        rows.join(duplicate_keys, "key", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def fingerprint(text_column: str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute a text's 64-bit SimHash, setting each bit that is set in over half its XXH64 shingle hashes.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Every occurrence of a shingle
    counts. A text with fewer than ``shingle_words`` words is a single shingle, and blank text gives zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_values(
        utf8_bytes(text_column),
        partial(_simhash, width=shingle_words, seed=seed),
        "long",
    )


def spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each near-duplicate cluster of distinct ``fingerprint`` values.

    A signature bucket larger than ``block_size`` is first refined with more fingerprint bits, which very
    large corpora require. A bucket that is still oversized, for example due to many near duplicates, is split
    into blocks, and each pair of blocks is compared in its own tile. Tasks emit a spanning forest of the
    verified matches, which gives the same connected components as emitting every pair.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    segments = _explode_segments(fingerprints, max_distance // 2 + 1)
    frequent, signature_count = _frequent_segments(segments, block_size)
    infrequent = segments.join(frequent, ["start", "width", "value"], "left_anti")
    # By default, Spark would size partitions by the shuffled rows, not by the signatures they explode into.
    tiles = _build_unskewed_tiles(
        infrequent, partitions=signature_count // _SIGNATURES_PER_TASK + 1
    )
    tiles = tiles.union(
        _build_skewed_tiles(segments, frequent, max_distance, block_size)
    )
    return tiles.mapInArrow(
        partial(_verify_tiles, max_distance=max_distance), "a long, b long"
    )


def _simhash(text: bytes, width: int, seed: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(width, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _explode_segments(fingerprints: DataFrame, count: int) -> DataFrame:
    """Explode fingerprints into one row per segment, with ``start`` (bit offset), ``width`` and ``value``."""

    def build_segment(start: int, end: int) -> Column:
        return F.struct(F.lit(start).alias("start"), F.lit(end - start).alias("width"))

    boundaries = [FINGERPRINT_BITS * index // count for index in range(count + 1)]
    segments = F.array(
        *(build_segment(start, end) for start, end in pairwise(boundaries))
    )
    return fingerprints.select("fingerprint", F.inline(segments)).withColumn(
        "value", F.expr(_SEGMENT_VALUE)
    )


def _with_signatures(
    segments: DataFrame, first_bit: str = "0", last_bit: str = "width - 1"
) -> DataFrame:
    """Explode each segment into one row per wildcard position from ``first_bit`` to ``last_bit``.

    ``signature`` encodes the remaining bits and the wildcard position.
    """
    variants = segments.selectExpr(
        "*", f"explode(sequence({first_bit}, {last_bit})) AS wildcard"
    )
    return variants.selectExpr(
        "*",
        "shiftleft(value & ~shiftleft(1L, wildcard), 6) | (start + wildcard) AS signature",
    )


def _frequent_segments(segments: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return the segment values that may cause signature skew, and the total signature count.

    Each signature matches two segment values, so skew can be detected by counting segments, which are far
    fewer than signatures.
    """
    observation = Observation()
    signature_count = F.zeroifnull(F.sum(F.col("count") * F.col("width")))
    counts = (
        segments.groupBy("start", "width", "value")
        .count()
        .observe(observation, signature_count.alias("all"))
    )
    frequent = materialize(
        counts.filter(F.col("count") > block_size // 2).drop("count"), "frequent"
    )
    return frequent, observation.get["all"]


def _build_unskewed_tiles(segments: DataFrame, partitions: int) -> DataFrame:
    """Group each signature's fingerprints into tile 0, shuffling only one row per run of segment bits.

    Segments that share a signature are equal outside the run containing its wildcard. Rows are therefore
    partitioned by those other bits, and the run's signatures are generated after the shuffle. Frequent
    segment values are excluded, which bounds the number of rows per partition key.
    """
    runs = segments.withColumn(
        "run", F.expr(f"explode(sequence(0, width - 1, {_WILDCARDS_PER_RUN}))")
    )
    other_bits = F.expr(
        f"{_SEGMENT_VALUE} & ~shiftleft({(1 << _WILDCARDS_PER_RUN) - 1}L, run)"
    )
    partitioned = runs.drop("value").repartition(partitions, "start", "run", other_bits)
    last_bit = f"least(run + {_WILDCARDS_PER_RUN}, width) - 1"
    signatures = _with_signatures(
        partitioned.withColumn("value", F.expr(_SEGMENT_VALUE)), "run", last_bit
    )
    return signatures.sortWithinPartitions("signature").selectExpr(
        "signature", "0L AS tile", "fingerprint"
    )


def _build_skewed_tiles(
    segments: DataFrame, frequent: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return all fingerprints sharing a signature with a frequent segment, partitioned and sorted by tile."""
    skewed_signatures = materialize(
        _with_signatures(frequent).select("signature"), "crowded"
    )
    candidates = _with_signatures(segments).select("signature", "fingerprint")
    candidates = _refine_signatures(
        candidates.join(skewed_signatures, "signature", "left_semi"), max_distance
    )
    block_counts = candidates.groupBy("signature").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    tiles = _assign_tiles(
        candidates, materialize(block_counts.filter("blocks > 1"), "crowds")
    )
    return tiles.repartition("signature", "tile").sortWithinPartitions(
        "signature", "tile"
    )


def _refine_signatures(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Extend each signature with the fingerprint bits under each of ``max_distance + 1`` interleaved masks.

    The masks are disjoint, so near duplicates match under at least one and still share a signature.
    """
    count = max_distance + 1
    masks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, count))
        for offset in range(count)
    ]
    refined = (
        F.xxhash64("signature", F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in np.array(masks, np.uint64).view(np.int64).tolist()
    )
    return signatures.select(
        F.explode(F.array(*refined)).alias("signature"), "fingerprint"
    )


def _assign_tiles(signatures: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Replicate rows in oversized buckets to every ``tile`` that includes their block; others get tile 0."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block = F.col("other_block")
    tile = F.least(block, other_block) * num_blocks + F.greatest(block, other_block)
    return (
        signatures.join(block_counts, "signature", "left")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select("signature", tile.alias("tile"), "fingerprint")
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in a partition's tiles and yield spanning edges.

    Near duplicates share many tiles, so buffered forests are merged to remove redundant edges.
    """

    def merge_forests(forests: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(np.hstack(forests), return_inverse=True)
        roots = _union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        return pa.record_batch(list(_edges_to_roots(nodes, roots)), names=["a", "b"])

    forests, num_edges = [], 0
    for fingerprints, boundaries in _iter_complete_tiles(batches):
        if num_edges > _MAX_BUFFERED_EDGES:
            yield merge_forests(forests)
            forests, num_edges = [], 0
        forests.append(_spanning_forest(fingerprints, boundaries, max_distance))
        num_edges += forests[-1].shape[1]
    yield merge_forests(forests)


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and tile boundaries from sorted batches.

    The last tile of each batch is buffered because it may continue in the next batch.
    """
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        boundaries = np.append(
            0, np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        )
        pending = rows[:, boundaries[-1] :]
        yield rows[2, : boundaries[-1]], boundaries
    yield pending[2], np.array([0, pending.shape[1]])


def _spanning_forest(
    fingerprints: np.ndarray, boundaries: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compare fingerprints pairwise within each tile, and link each to the smallest in its component."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    tile_end = np.repeat(boundaries[1:], np.diff(boundaries))
    rows, offset = np.arange(len(fingerprints)), 1
    while len(rows := rows[rows + offset < tile_end[rows]]):
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
        offset += 1
    return _edges_to_roots(nodes, roots)


def _edges_to_roots(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    is_non_root = roots != np.arange(len(nodes))
    return np.array([nodes[roots[is_non_root]], nodes[is_non_root]])


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorised union-find over the (``left``, ``right``) edges and return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
