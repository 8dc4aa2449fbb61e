import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from logloom.llm import queries
from logloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import uses_python_udf, table

SCHEMA = "doc_id long, grp long, size long"


def optimal_max_shard_size(sizes, n_shards):
    """Return the smallest maximum shard size over all contiguous partitions, using dynamic programming."""
    ends = best = np.array([0, *accumulate(sizes)])
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], end - ends[: i + 1]).min()
                for i, end in enumerate(ends)
            ]
        )
    return best[-1]


def shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_documents_fill_sixteen_shards_with_duplicate_texts_colocated(spark, corpus):
    texts = {doc_id: text.encode() for doc_id, text in corpus.texts().items()}
    result = queries.document_shards(spark, corpus.path)
    assert not uses_python_udf(result)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    rows = result.collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )

    group_sizes = Counter()
    for text in texts.values():
        group_sizes[
            int.from_bytes(xxhash.xxh64(text, seed=42).digest(), signed=True)
        ] += (len(text) + 1)
    sizes = shard_sizes(rows)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) == optimal_max_shard_size(
        [group_sizes[key] for key in sorted(group_sizes)], 16
    )


@pytest.mark.parametrize(
    "shards, page_size, hot_rows",
    [(1, 4, 0), (7, 4, 0), (16, 8, 40), (5, 3, 200), (16, 1024, 0)],
)
def test_assign_shards_minimises_max_shard_size(spark, shards, page_size, hot_rows):
    rng = random.Random(shards + page_size)
    groups = [rng.randrange(300) for _ in range(400)] + [150] * hot_rows
    items = [
        (doc_id, group, int(rng.paretovariate(1.5) * 20))
        for doc_id, group in enumerate(groups)
    ]
    rows = assign_shards(
        table(spark, SCHEMA, items), shards, "grp", page_size=page_size
    ).collect()

    ordered_keys = [
        (row.grp, row.doc_id)
        for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert ordered_keys == sorted((group, doc_id) for doc_id, group, _ in items)
    assert len({(row.grp, row.shard) for row in rows}) == len(set(groups))
    group_sizes = [
        sum(size for _, group, size in items if group == key)
        for key in sorted(set(groups))
    ]
    assert max(shard_sizes(rows).values()) == optimal_max_shard_size(
        group_sizes, shards
    )


def test_handles_nulls_duplicates_conflicting_columns_and_more_shards_than_groups(
    spark,
):
    items = [
        (1, None, 5, "a", "b"),
        (1, None, 5, "a", "b"),
        (None, 1, 7, "c", "d"),
        (2, 2, None, "e", "f"),
    ]
    result = assign_shards(
        table(spark, f"{SCHEMA}, shard string, order string", items), 9, "grp"
    )
    assert result.columns == ["doc_id", "grp", "size", "order", "shard", "slot"]
    rows = result.collect()
    assert sorted(row.order for row in rows) == ["b", "b", "d", "f"]
    assert max(shard_sizes(rows).values()) == 10


def test_rejects_negative_sizes(spark):
    with pytest.raises(ValueError, match="negative"):
        assign_shards(table(spark, SCHEMA, [(1, 1, -1)]), 2, "grp")


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    df = table(spark, SCHEMA, [(doc_id, -doc_id, 1) for doc_id in range(30)])
    write_shards(df, assign_shards(df, 3, "grp"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(19, 9, -1))
