"""Write web pages to WARC 1.1 archives and read WARC records into DataFrames."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logloom.llm.workers import map_values, utf8_bytes
from logloom.operators.rows import create_empty_df
from logloom.session import clone_session
from logloom.storage import Folder, materialize

_CRLF = "\r\n"
# Terminates the WARC header, the HTTP headers within the block, and the record itself.
_BLANK_LINE = b"\r\n\r\n"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HOST_AND_TARGET = r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*)/?([^#]*)"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)

# The base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_FRAMED_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "header": pa.binary(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)
_BYTES_PER_BATCH = 8 << 20
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one capture per page to ``.warc.gz`` files in a new directory, published atomically.

    A capture consists of a response record plus concurrent request and metadata records; the metadata
    record stores the page ID. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the highest ID gets the response record and the others get revisit records that refer to it.
    Each record is compressed separately.

    Null HTML becomes an empty payload, and payloads are never truncated. Null IDs sort lowest, missing
    URLs default to ``about:blank``, and line breaks in URLs are percent-encoded. Duplicate rows are all
    written, with the same record IDs. Empty input produces archives with no records. Other columns are
    ignored.
    """
    url = F.coalesce(F.nullif(F.trim(url_column), F.lit("")), F.lit("about:blank"))
    captures = pages.select(
        F.col(id_column).alias("id"),
        F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        utf8_bytes(html_column).alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    capture_key = F.sha1(F.concat_ws("\n", F.col("id").cast("string"), "url", "sha1"))
    captures = captures.withColumn("key", capture_key)

    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = _serialise_captures(
        captures.join(_find_revisits(captures, min_revisit_bytes), "key", "left"),
        warc_date,
    )

    # Spark's text writer commits safely to any file system, but appends a separator to each row. A capture
    # ends with the high byte of its metadata record's size, which is zero, so drop it and let lineSep restore it.
    def compress_capture(capture: dict[str, bytes]) -> bytes:
        return b"".join(
            zlib.compress(record, compression_level, wbits=31)
            for record in capture.values()
        )[:-1]

    compressed = records.select(
        map_values(F.struct("*"), compress_capture, "binary").cast("string")
    )
    output_dir = Folder(pages.sparkSession, path)
    with (output_dir / "..").draft() as staging_dir:
        compressed.write.text(staging_dir.path, lineSep="\0")
        for name in staging_dir.names("part-"):
            (staging_dir / name).move_to(
                staging_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )
        staging_dir.move_to(output_dir)


def read_records(
    spark: SparkSession, path: str, pattern: str = "*.{warc,warc.gz}"
) -> DataFrame:
    """Read the archives at or under ``path`` into one row per record. Each task streams one archive.

    Each row contains the ``archive`` path, the uncompressed byte ``offset``, the full WARC ``header``, and
    the header fields ``record_type``, ``record_id``, ``target_uri``, ``date``, ``concurrent_to``,
    ``refers_to`` and ``stated_digest``. The block is split into ``http_head``, if present, and ``payload``,
    from which ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed. Unparseable data,
    truncated records and length mismatches produce rows with the error in ``damage``.
    """
    reader = clone_session(spark, _ONE_TASK_PER_FILE).read
    raw_chunks = reader.text(
        path,
        lineSep=_BLANK_LINE.decode(),
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    chunks_with_path = raw_chunks.selectExpr("_metadata.file_path", "binary(value)")
    # The union binds the result to the caller's session, while the scan keeps the cloned session's config.
    chunks = create_empty_df(spark, "archive string, piece binary").union(
        chunks_with_path
    )
    records = chunks.mapInArrow(
        _iter_record_batches, from_arrow_schema(_FRAMED_SCHEMA)
    ).withColumns(
        {
            "header": F.make_valid_utf8(F.col("header").cast("string")),
            "http_head": F.make_valid_utf8(F.col("http_head").cast("string")),
            "sha1": F.sha1("payload"),
        }
    )
    parsed_records = records.withColumn("fields", _parse_warc_fields(F.col("header")))

    def get_header_values(name: str) -> Column:
        return F.filter("fields", lambda field: field["name"] == name)["value"]

    def get_header_value(name: str) -> Column:
        return F.get(get_header_values(name), 0)

    return parsed_records.select(
        "archive",
        "offset",
        F.lower(get_header_value("warc-type")).alias("record_type"),
        get_header_value("warc-record-id").alias("record_id"),
        F.regexp_replace(get_header_value("warc-target-uri"), "^<(.*)>$", "$1").alias(
            "target_uri"
        ),
        get_header_value("warc-date").try_cast("timestamp").alias("date"),
        get_header_values("warc-concurrent-to").alias("concurrent_to"),
        get_header_value("warc-refers-to").alias("refers_to"),
        get_header_value("warc-payload-digest").alias("stated_digest"),
        "header",
        "http_head",
        "payload",
        F.length("payload").cast("long").alias("payload_bytes"),
        _base32("sha1").alias("payload_digest"),
        "damage",
    )


def extract_page_id(metadata_payload: Column) -> Column:
    """Extract the page ID string from a metadata record written by :func:`write_archives`; null if absent."""
    return F.try_url_decode(
        F.regexp_substr(
            metadata_payload.cast("string"), F.lit(r"(?m)(?<=^page-id: )\S+")
        )
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of each capture with a duplicate payload and the ``original`` that stores it.

    Digests are shuffled instead of payloads. The result is materialised so that Spark knows whether it is
    small enough to broadcast.
    """
    eligible = captures.where(F.length("payload") >= min_bytes)
    digests = materialize(eligible.select("sha1", "id", "key", "url"), "digests")
    original = F.max(F.struct("id", "key", "url")).alias("original")
    duplicate_groups = (
        digests.groupBy("sha1")
        .agg(original, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = digests.join(materialize(duplicate_groups, "originals"), "sha1").where(
        "key <> original.key"
    )
    return materialize(revisits.select("key", "original").distinct(), "revisits")


def _serialise_captures(captures: DataFrame, warc_date: str) -> DataFrame:
    """Serialise each capture into binary response (or revisit), request and metadata records."""
    capture_key = F.col("key")
    is_revisit = F.col("original").isNotNull()
    response_id = _record_id(capture_key, "response")
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": F.col("url")}

    def serialise_concurrent(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        record_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(capture_key, record_type),
        }
        return _serialise_record(
            {
                **record_fields,
                **common_fields,
                "WARC-Concurrent-To": response_id,
                "Content-Type": content_type,
            },
            block,
        )

    response_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": response_id,
        **common_fields,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _SAME_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id(F.col("original.key"), "response"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, b"").otherwise(F.col("payload"))
    response = F.concat(_serialise_header("HTTP/1.1 200 OK", http_fields), body)

    host, target = (
        F.regexp_extract("url", _HOST_AND_TARGET, group) for group in (1, 2)
    )
    request = _serialise_header(
        F.format_string("GET /%s HTTP/1.1", F.regexp_replace(target, " ", "%20")),
        {"Host": host},
    )
    metadata = F.concat_ws(
        "", F.lit("page-id: "), F.url_encode(F.col("id").cast("string")), F.lit(_CRLF)
    )
    return captures.select(
        _serialise_record(response_fields, response).alias("response"),
        serialise_concurrent(
            "request", "application/http; msgtype=request", request
        ).alias("request"),
        serialise_concurrent(
            "metadata", "application/warc-fields", metadata.cast("binary")
        ).alias("metadata"),
    )


def _serialise_record(fields: dict[str, Column | str], block: Column) -> Column:
    return F.concat(
        _serialise_header("WARC/1.1", {**fields, "Content-Length": F.length(block)}),
        block,
        F.lit(_BLANK_LINE),
    )


def _serialise_header(
    start_line: Column | str, fields: dict[str, Column | str]
) -> Column:
    """Serialise the start line, the non-null fields and a terminating blank line to bytes."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF)).cast("binary")


def _record_id(capture_key: Column, record_type: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same IDs."""
    digest = F.sha1(F.concat(capture_key, F.lit(record_type)))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _base32(sha1_column: str) -> Column:
    """Convert a 40-digit hex column to base32. Each group of ten hex digits yields eight base32 digits."""
    parts = (
        F.lpad(F.conv(F.substring(sha1_column, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def _parse_warc_fields(header: Column) -> Column:
    """Parse a header into an array of (lowercased ``name``, ``value``), unfolding continuation lines."""

    def parse_field(line: Column) -> Column:
        name = F.lower(F.substring_index(line, ":", 1))
        value = F.replace(F.substr(line, F.instr(line, ":") + 1), F.lit(_CRLF))
        return F.struct(name.alias("name"), F.btrim(value, F.lit(" \t")).alias("value"))

    return F.transform(F.split(header, r"\r\n(?![ \t])"), parse_field)


def _iter_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        pair
        for batch in batches
        for pair in zip(*(column.to_numpy(False) for column in batch.columns))
    )
    rows, batch_bytes = [], 0
    for archive, archive_chunks in groupby(chunks, itemgetter(0)):
        for offset, header, block, error in _split_records(
            map(itemgetter(1), archive_chunks)
        ):
            http_head, payload = None, block
            if _HTTP_CONTENT_TYPE.search(header):
                http_head, _, payload = block.partition(_BLANK_LINE)
            rows.append((archive, offset, header, http_head, payload, error))
            batch_bytes += len(header) + len(block)
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=_FRAMED_SCHEMA)
                rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_FRAMED_SCHEMA)


def _split_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[int, bytes, bytes, str | None]]:
    """Yield ``(offset, header, block, error)`` for each record in an archive split on blank lines.

    A block may contain blank lines or even nested records, so only Content-Length determines where it ends.
    """
    chunks, offset = iter(chunks), 0
    for chunk in chunks:
        header = chunk.lstrip(b"\r\n")
        start = offset + len(chunk) - len(header)
        offset = offset + len(chunk) + len(_BLANK_LINE)
        length_match = (
            _CONTENT_LENGTH.search(header) if header.startswith(b"WARC/") else None
        )
        if not length_match:
            if header:
                yield start, b"", header, "no record"
            continue

        length = int(length_match[1])
        parts = []
        block_start = offset
        while (
            offset - block_start < length and (part := next(chunks, None)) is not None
        ):
            parts += [part, _BLANK_LINE]
            offset += len(part) + len(_BLANK_LINE)
        block = b"".join(parts)
        if len(block) < length:
            yield start, header, block.removesuffix(_BLANK_LINE), "cut off"
        else:
            yield start, header, block[:length], (
                "wrong length" if block[length:].strip(b"\r\n") else None
            )
