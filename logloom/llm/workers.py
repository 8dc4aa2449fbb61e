"""Helpers for running Python text processing on executors with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

_ROWS_PER_SLICE = 256
_MEMO_ENTRIES = 1_000_000
_MAX_CACHE_KEY_BYTES = 48
# Bytes per cache entry for two object headers and its share of the dict's hash table.
_ENTRY_OVERHEAD = 150


def utf8_bytes(text: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def map_slices(
    column: Column, func: Callable[[pa.Array], Iterable], return_type: str
) -> Column:
    """Apply ``func`` to small slices of each Arrow batch. It must return one result per row.

    The UDF is deterministic, but is marked nondeterministic to stop Spark from re-evaluating it for
    every reference to its result.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_SLICE):
                yield pa.array(func(batch.slice(start, _ROWS_PER_SLICE)), arrow_type)

    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(column)


def map_values(column: Column, func: Callable[[Any], Any], return_type: str) -> Column:
    """Apply ``func`` to each value, converting only one slice of a batch to Python objects at a time."""
    return map_slices(
        column,
        lambda batch_slice: [func(value) for value in batch_slice.to_pylist()],
        return_type,
    )


def worker_singleton(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for an object that is built lazily once per Python worker and reused across tasks.

    ``build`` is broadcast with its closure, so it must capture only fixed-size data, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def get_instance() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]

    return get_instance


class WordCache:
    """A bounded cache of encodings for short words.

    :param encode: returns the encodings for a list of uncached words
    :param max_bytes: approximate memory limit for the cached words and their encodings
    """

    def __init__(
        self, encode: Callable[[list], Iterable[bytes]], max_bytes: int | None = None
    ) -> None:
        self._encode = encode
        self._known: dict[str | bytes, bytes] = {}
        self._max_bytes = math.inf if max_bytes is None else max_bytes
        self._bytes = 0

    def encode_all(self, words: list) -> bytes:
        """Return the concatenated encodings of ``words``, in input order."""
        encodings = list(map(self._known.get, words))
        if miss_indices := [
            index for index, encoding in enumerate(encodings) if encoding is None
        ]:
            uncached_words = list({words[index] for index in miss_indices})
            new_entries = dict(
                zip(uncached_words, self._encode(uncached_words), strict=True)
            )
            for index in miss_indices:
                encodings[index] = new_entries[words[index]]
            self._remember(new_entries)
        return b"".join(encodings)

    def _remember(self, entries: dict) -> None:
        cacheable = {
            word: encoding
            for word, encoding in entries.items()
            if len(word) <= _MAX_CACHE_KEY_BYTES
        }
        self._known.update(cacheable)
        self._bytes += (
            sum(map(len, cacheable))
            + sum(map(len, cacheable.values()))
            + _ENTRY_OVERHEAD * len(cacheable)
        )
        if len(self._known) > _MEMO_ENTRIES or self._bytes > self._max_bytes:
            self._forget_down_to(_MEMO_ENTRIES * 3 // 4, self._max_bytes * 3 / 4)

    def _forget_down_to(self, max_entries: int, size: float) -> None:
        # Evict in LIFO order, because frequent words tend to be cached first.
        while len(self._known) > max_entries or self._bytes > size:
            word, encoding = self._known.popitem()
            self._bytes -= len(word) + len(encoding) + _ENTRY_OVERHEAD
