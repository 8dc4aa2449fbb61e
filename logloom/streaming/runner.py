"""Start and stop streaming queries that write each micro-batch as a table load."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.session import temporarily
from logloom.sinks.tables import Table, new_load_id
from logloom.storage import Folder, passing_scratch

FLUSH_SECONDS = 3.0

_POLL_SECONDS = 0.05

# Spark's default state store keeps all state on the heap, which per-line state quickly exhausts.
# These defaults apply unless the session overrides them.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Writes one micro-batch under the given load ID. A replayed batch gets the same ID.
LoadWriter = Callable[[DataFrame, str], object]


def start_load_stream(
    stream: DataFrame,
    write_load: LoadWriter,
    checkpoint: Folder,
    *,
    until_drained: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream, or resume it from ``checkpoint``.

    :param until_drained: process the currently available data and then stop (``availableNow`` trigger)
    """
    # Batch IDs restart at 0 with a new checkpoint, so prefix them with a stream ID to keep load IDs unique.
    stream_id = get_or_store_initial_value(checkpoint, "stream_id", new_load_id())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch(batch_df.sparkSession):
            write_load(batch_df, f"{stream_id}-{batch_id:012d}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    writer = writer.foreachBatch(write_batch)
    spark = stream.sparkSession
    with temporarily(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_CONF.items()
        },
    ):
        return (writer.trigger(availableNow=True) if until_drained else writer).start()


def start_table_stream(
    stream: DataFrame,
    table: Table,
    write_load: LoadWriter | None = None,
    *,
    until_drained: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write a stream to ``table``, checkpointing in its directory. By default, append each batch as is."""

    def write_once(batch_df: DataFrame, load_id: str) -> None:
        if table.has_load(load_id):
            advance_state(batch_df)
        else:
            (write_load or table.append)(batch_df, load_id)

    return start_load_stream(
        stream,
        write_once,
        table_checkpoint(table),
        until_drained=until_drained,
        output_mode=output_mode,
    )


def advance_state(batch_df: DataFrame) -> None:
    """Run an already written micro-batch through the no-op sink, as state only updates on evaluation."""
    batch_df.write.format("noop").mode("append").save()


def table_checkpoint(table: Table) -> Folder:
    return table.folder / "_checkpoint"


def get_or_store_initial_value(checkpoint: Folder, name: str, value: str) -> str:
    """Return the checkpointed value for ``name``, storing ``value`` on the stream's first run."""
    if not (checkpoint / name).exists():
        checkpoint.write_text(name, value)
    return checkpoint.read_text(name)


def stop_after_flush(
    query: StreamingQuery, flush_seconds: float = FLUSH_SECONDS
) -> bool:
    """Wait up to ``flush_seconds`` for in-flight work, then stop. Return True if the work finished.

    An interrupted batch is replayed on restart, so no data is lost.
    """

    def is_idle() -> bool:
        status = query.status
        return status["message"].startswith("Waiting") and not status["isDataAvailable"]

    return stop_when(query, is_idle, flush_seconds)


def stop_when(
    query: StreamingQuery, is_done: Callable[[], bool], timeout_seconds: float
) -> bool:
    """Stop the query when ``is_done`` returns True or the timeout expires. Raise if the query failed."""
    deadline = time.monotonic() + timeout_seconds
    while not (done := not query.isActive or is_done()) and time.monotonic() < deadline:
        time.sleep(_POLL_SECONDS)
    error = query.exception()
    query.stop()
    if error is not None:
        raise error
    return done
