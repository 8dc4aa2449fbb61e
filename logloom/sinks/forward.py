"""Forward records as JSON to an external destination, in parallel from the executors."""

from __future__ import annotations

import gzip
import itertools
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.rows import create_empty_df
from logloom.storage import Folder, resolve_worker_filesystem

# Sends one batch of JSON records and raises on failure.
Sender = Callable[[list[str]], None]

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_DIGEST_DIGITS = 16


@dataclass(frozen=True)
class Forwarder:
    """Sends records in batches with at-least-once delivery: a retried task resends its records.

    Each record has a ``record_id`` that the destination can deduplicate on. For requests, it is the source
    and seq. One line can produce several records of other kinds, so their IDs also end in a content hash.

    :param attempts: maximum number of attempts per batch before the job fails
    :param first_pause: initial backoff in seconds, doubled after each retry
    """

    send: Sender
    batch_size: int = 500
    attempts: int = 4
    first_pause: float = 0.5

    def __post_init__(self) -> None:
        if self.batch_size < 1 or self.attempts < 1:
            raise ValueError(
                "the batch size and the number of attempts must be at least 1"
            )

    def forward(self, records: DataFrame) -> int:
        """Send records with all their columns and return the number sent. Context columns are required."""
        if "destination_key" not in records.columns:
            raise ValueError(
                "a destination key is required; add a context to the records"
            )
        is_request = (
            F.col("kind") == "request" if "kind" in records.columns else F.lit(False)
        )
        digest = F.left(
            F.sha2(F.to_json(F.struct("*"), _JSON_OPTIONS), 256), F.lit(_DIGEST_DIGITS)
        )
        record_id = F.concat_ws(
            ":", "source", "seq", F.when(~is_request, digest)
        ).alias("record_id")
        payloads = records.select(F.to_json(F.struct(record_id, "*"), _JSON_OPTIONS))
        sent_counts = payloads.mapInArrow(self._send_partition, "records long")
        return sent_counts.select(F.zeroifnull(F.sum("records"))).first()[0]

    def _send_partition(
        self, arrow_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        payloads = (
            payload
            for arrow_batch in arrow_batches
            for payload in arrow_batch.column(0).to_pylist()
        )
        sent_count = 0
        while batch := list(itertools.islice(payloads, self.batch_size)):
            self._send_patiently(batch)
            sent_count += len(batch)
        yield pa.record_batch({"records": [sent_count]})

    def _send_patiently(self, batch: list[str]) -> None:
        for attempt in range(self.attempts - 1):
            try:
                return self.send(batch)
            except Exception:
                time.sleep(self.first_pause * 2**attempt)
        return self.send(batch)


@dataclass(frozen=True)
class HttpSender:
    """Posts each batch to ``endpoint`` as gzipped JSON Lines. Raises on any HTTP error status."""

    endpoint: str
    timeout_seconds: float = 30.0

    def __call__(self, batch: list[str]) -> None:
        headers = {"Content-Type": "application/x-ndjson", "Content-Encoding": "gzip"}
        request = urllib.request.Request(
            self.endpoint, gzip.compress(_json_lines(batch)), headers
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            response.read()


class FolderSender:
    """Writes each batch as a JSON Lines file in a shared directory for a downstream consumer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = str(folder)
        self.uri = Folder(spark, folder).uri()

    def __call__(self, batch: list[str]) -> None:
        file_system, folder = resolve_worker_filesystem(self.uri)
        file_name = f"{uuid.uuid4().hex}-{len(batch)}.json"
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/_{file_name}") as temp_file:
            temp_file.write(_json_lines(batch))
        file_system.move(f"{folder}/_{file_name}", f"{folder}/{file_name}")


def read_delivered(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the records written by a :class:`FolderSender`, adding the batch size as ``batch_records``."""
    if not Folder(spark, folder).exists():
        return create_empty_df(spark, f"{schema}, batch_records bigint")
    records = spark.read.schema(schema).options(**_JSON_OPTIONS).json(folder)
    batch_size = F.regexp_extract("_metadata.file_name", r"-(\d+)\.json$", 1).cast(
        "long"
    )
    return records.withColumn("batch_records", batch_size)


def _json_lines(batch: list[str]) -> bytes:
    return "".join(f"{record}\n" for record in batch).encode()
