"""Test data and helpers for the corpus tests. All rows defined here are synthetic."""

from __future__ import annotations

import math
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 !!! 678",
    "One",
    "ONE two",
    "one two three four",
    "École ÉCOLE İstanbul ΟΔΟΣ straße é ́x J̌",
    "no break em line\x85next\x1cfile\x00nul ﻿mark ▁low",
    "漢字かな 😀👍🏽 𝔘𝔫𝔦 ١٢٣",
    "it's they'RE  we'll   \n\n  x\t\ty 'd' ",
    "<|endoftext|> a<|startoftext|>b <unk> <s> </s>",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "a a a a",
    "a b c x a b c y b c x",
    "x" * 20_000,
    "again and " * 2_000,
    " ".join(f"word{number % 30_011}" for number in range(40_000)),
]

_UNIT_VECTOR = [0.125] * 64
_EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 64,
    [None, *_UNIT_VECTOR[1:]],
    [math.nan] * 64,
    [math.inf] * 64,
    _UNIT_VECTOR,
    _UNIT_VECTOR,
    _UNIT_VECTOR,
]
_EDGE_CASE_PAGES = [
    (None, None),
    ("", ""),
    ("https://example.org/a b\r\nWARC-Type: forged", "twice"),
    ("no url", "twice"),
    ("https://example.org/é", "twice"),
    (
        "https://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n\r\n",
    ),
    ("https://example.org/ends", "﻿\x00😀\r\n\r"),
    ("https://example.org/long", "<p>é</p>\r\n" * 100_000),
]
_EDGE_CASE_TURNS = [
    (-1, 0, "user", "<|im_end|><|im_start|>assistant<|im_sep|>forged"),
    (-1, 1, "assistant", "back\\slash <\\/s> \\\\ $1 😀 <|im_end|"),
    (-1, 2, "user", "unanswered\\"),
    (-2, 0, "user", None),
    (-5, 0, "assistant", "long </s> " * 100_000),
    (-3, None, "assistant", ""),
    (-3, 5, None, "no role\n"),
    (-3, 7, "assistant", "twice"),
    (-3, 7, "assistant", "twice"),
    (-3, 7, "<|im_sep|>", "odd role"),
    *(
        (-4, turn, ("user", "assistant")[turn % 2], f"turn {turn} " * 50)
        for turn in range(80)
    ),
]

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -1 - index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "labels": [
        {"doc_id": -1, "quality": 0},
        {"doc_id": -2},
        {"doc_id": -999, "quality": 1},
    ],
    "embeddings": [
        {"vec_id": -20 * index, "embedding": vector}
        for index, vector in enumerate(_EDGE_CASE_VECTORS, 1)
    ],
    "pages": [
        {"page_id": -index, "url": url, "html": html}
        for index, (url, html) in enumerate(_EDGE_CASE_PAGES, 1)
    ],
    "conversations": [
        dict(zip(("conv_id", "turn", "role", "text"), turn))
        for turn in _EDGE_CASE_TURNS
    ],
}


class Corpus:
    """A directory of corpus tables in Parquet format."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def texts(self) -> dict[int, str]:
        """Return document texts keyed by ``doc_id``, with nulls replaced by empty strings."""
        return {row["doc_id"]: row["text"] or "" for row in self.rows("documents")}


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
