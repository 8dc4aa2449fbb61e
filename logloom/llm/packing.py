"""Pack documents into fixed-length training sequences, splitting only those that exceed the length.

Token ids are stored as 4-byte little-endian integers, the layout that training data loaders memory-map.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.llm.bin_search import best_fit_decreasing, improve_by_swaps
from logloom.llm.tokenising import (
    BYTES_PER_TOKEN_ID,
    ids_to_bytes,
    build_text_tokeniser,
)
from logloom.llm.workers import map_values, worker_singleton, utf8_bytes
from logloom.operators.rows import quoted_columns
from logloom.storage import materialize_with_metrics


def tokenise_and_chunk(
    documents: DataFrame,
    tokenizer_json: bytes,
    capacity: int,
    eos_id: int,
    drops_white_space: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    memo_bytes: int | None = None,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split the result into chunks of at most ``capacity``.

    Each output row has the document id, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids``. Null or empty text yields only the EOS token. Duplicate rows are
    chunked independently, empty input gives empty output, and other columns are ignored.

    :param tokenizer_json: contents of a ``tokenizers`` JSON file; no special tokens are added
    :param drops_white_space: set this if the tokenizer splits on whitespace and discards it.
        Token ids are then cached per word, which is many times faster.
    :param memo_bytes: approximate memory limit for each worker's word cache, which otherwise grows to
        a few hundred MB. Evicted words are tokenised again, so the limit does not affect the output.
    """
    _check_capacity(capacity)
    get_tokeniser = worker_singleton(
        documents.sparkSession,
        lambda: build_text_tokeniser(tokenizer_json, drops_white_space, memo_bytes),
    )
    eos_bytes = ids_to_bytes([eos_id])
    token_ids = map_values(
        utf8_bytes(text_column),
        lambda text: get_tokeniser()(text) + eos_bytes,
        "binary",
    )
    tokenised = documents.select(
        F.col(id_column).alias("id"), token_ids.alias("all_ids")
    )

    num_tokens = (F.length("all_ids") / BYTES_PER_TOKEN_ID).cast("long")
    start = F.col("start")
    chunk_starts = F.posexplode(
        F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity))
    ).alias("piece", "start")
    return tokenised.select("*", chunk_starts).select(
        F.col("id").alias(id_column),
        "piece",
        "start",
        F.least(num_tokens - start, F.lit(capacity)).alias("length"),
        F.substring(
            "all_ids",
            (start * BYTES_PER_TOKEN_ID + 1).cast("int"),
            capacity * BYTES_PER_TOKEN_ID,
        ).alias("ids"),
    )


def pack(
    chunks: DataFrame,
    capacity: int,
    key: Sequence[str] = ("doc_id", "piece"),
    pool_size: int = 20_000,
) -> DataFrame:
    """Bin-pack chunks into sequences, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Chunks are hash-partitioned by ``key`` into pools of about ``pool_size`` rows. Each pool is packed with
    best-fit decreasing, refined by swaps, and leaves about one sequence partially filled. Ties are broken
    by key, so the result is independent of input partitioning. Duplicate rows are packed separately, a null
    ``length`` counts as 0, and a length below 0 or above ``capacity`` raises ``ValueError``.

    Existing ``sequence_id`` and ``offset`` columns are replaced. All other columns are preserved, and a
    task holds one pool of full rows in memory. Output rows are grouped by sequence.
    """
    _check_capacity(capacity)
    items = chunks.select(
        F.xxhash64(*key).alias("draw"),
        F.zeroifnull("length").cast("long").alias("size"),
        F.struct(*quoted_columns(chunks.drop("sequence_id", "offset"))).alias("row"),
    )
    items, metrics = materialize_with_metrics(
        items,
        "pieces",
        count=F.count("*"),
        misfits=F.count_if(~F.col("size").between(0, capacity)),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have a length outside 0 to {capacity}"
        )
    num_pools = max(1, math.ceil(metrics["count"] / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        hash_order = pc.sort_indices(pool["draw"]).to_numpy()
        item_indices, bin_indices, offsets = _places(
            pool["size"].take(hash_order).to_pylist(), capacity
        )
        sequence_ids = bin_indices * num_pools + pool["pool"][0].as_py()
        rows = pool["row"].take(hash_order[item_indices])
        return pa.table({"row": rows, "sequence_id": sequence_ids, "offset": offsets})

    schema = (
        StructType([items.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # Pools are small but CPU-intensive, so Spark must not coalesce their partitions based on size.
    pooled = items.withColumn(
        "pool", F.pmod("draw", F.lit(num_pools)).cast("int")
    ).repartitionById(num_pools, "pool")
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Concatenate packed chunks from :func:`tokenise_and_chunk` into one row per sequence.

    Each row has ``sequence_id``, the unpadded ``ids``, and ``parts``, which lists each chunk's document id,
    piece, offset and length for building attention masks.
    """
    part = F.struct("offset", "length", id_column, "piece")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(part.alias("part"), "ids"))).alias(
            "contents"
        )
    )
    token_ids = F.aggregate(
        "contents.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("contents.part").alias("parts")
    )


def _places(sizes: list[int], capacity: int) -> np.ndarray:
    """Bin-pack the items and return their indices, bin indices and offsets, ordered by bin."""
    placements = []
    for bin_index, items in enumerate(
        improve_by_swaps(best_fit_decreasing(sizes, capacity), sizes, capacity)
    ):
        offsets = accumulate((sizes[item] for item in items), initial=0)
        placements += zip(items, repeat(bin_index), offsets)
    return np.array(placements).T


def _check_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
