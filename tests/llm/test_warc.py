import base64
import gzip
import zlib
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from logloom.llm import queries
from logloom.llm.captures import assemble_captures
from logloom.llm.warc import read_records, write_archives
from logloom.session import temporarily
from tests.llm.support import table

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_type, record_id, block=b"", **fields):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    lines += [
        f"{field.replace('_', '-')}: {value}"
        for field, values in fields.items()
        for value in values
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_round_trip_stores_duplicate_payloads_as_revisits(spark, corpus):
    payloads = {
        row["page_id"]: (row["html"] or "").encode() for row in corpus.rows("pages")
    }
    canonical_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}

    def make_expected_row(page_id, payload):
        type_and_ref = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    result = queries.archived_pages(spark, corpus.path)
    assert result.schema.simpleString() == (
        "struct<page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
        "refers_to:bigint>"
    )
    assert sorted(result.collect()) == sorted(
        make_expected_row(*page) for page in payloads.items()
    )


def test_writes_one_standard_warc_record_per_gzip_member(spark, tmp_path):
    pages = [(1, "https://example.org/a?b#c", "é"), (2, "https://example.org", "é")]
    write_archives(
        table(spark, PAGE_SCHEMA, pages).coalesce(1),
        str(tmp_path / "new" / "out"),
        NOON,
    )
    [archive_path] = (tmp_path / "new" / "out").glob("*.warc.gz")

    records = []
    for member in gzip_members(archive_path.read_bytes()):
        header, body = member.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-03-01T12:00:00Z")
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        records.append((fields["WARC-Type"], body[:-4]))
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
    assert records == [
        ("revisit", http_headers),
        ("request", b"GET /a?b HTTP/1.1\r\nHost: example.org\r\n\r\n"),
        ("metadata", b"page-id: 1\r\n"),
        ("response", http_headers + "é".encode()),
        ("request", b"GET / HTTP/1.1\r\nHost: example.org\r\n\r\n"),
        ("metadata", b"page-id: 2\r\n"),
    ]


def test_write_handles_small_payloads_duplicate_rows_and_column_collisions(
    spark, tmp_path
):
    pages = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    pages_df = table(
        spark, f"{PAGE_SCHEMA}, payload int, key int", [(*page, 0, 0) for page in pages]
    )
    write_archives(pages_df, str(tmp_path / "out"), NOON, min_revisit_bytes=3)
    captures = assemble_captures(read_records(spark, str(tmp_path / "out"))).collect()
    assert sorted(
        (row.metadata[0].payload, row.response.payload, bool(row.original))
        for row in captures
    ) == [
        (b"page-id: \r\n", b"", True),
        (b"page-id: 1\r\n", b"ab", False),
        (b"page-id: 2\r\n", b"ab", False),
        (b"page-id: 3\r\n", b"", True),
        (b"page-id: 4\r\n", b"abc", False),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path / "out"), NOON)


def test_captures_are_joined_across_archives_in_either_reference_direction(
    spark, tmp_path
):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1", WARC_Concurrent_To=["<r1>"]),
        make_warc_record("metadata", "m1b", WARC_Concurrent_To=["<gone>", "<r1>"]),
        make_warc_record("metadata", "m1a", WARC_Concurrent_To=["<r1>"]),
        make_warc_record("request", "q2"),
        make_warc_record("metadata", "m2", WARC_Concurrent_To=["<q2>"]),
        make_warc_record("request", "q3", WARC_Concurrent_To=["<r3>"]),
    ]
    gzip_records = [
        make_warc_record("response", "r1", b"body"),
        make_warc_record(
            "revisit", "r2", WARC_Concurrent_To=["\r\n  <q2>"], WARC_Refers_To=["<r1>"]
        ),
        make_warc_record("revisit", "r4", WARC_Refers_To=["<gone>"]),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(plain_records * 2))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )

    captures = assemble_captures(read_records(spark, str(tmp_path))).selectExpr(
        "capture_id",
        "response.record_type",
        "request.record_id",
        "metadata.record_id",
        "original.response.payload",
    )
    assert sorted(captures.collect()) == [
        ("<r1>", "response", "<q1>", ["<m1a>", "<m1b>"], None),
        ("<r2>", "revisit", "<q2>", ["<m2>"], b"body"),
        ("<r3>", None, "<q3>", [], None),
        ("<r4>", "revisit", None, [], None),
    ]


def test_reference_shared_by_all_records_does_not_merge_captures(spark):
    fetches = range(300)
    rows = [
        *(
            ("response", f"r{fetch}", ["crawl", f"dns{fetch}"], None)
            for fetch in fetches
        ),
        *(("request", f"q{fetch}", ["crawl", f"r{fetch}"], None) for fetch in fetches),
        *(
            ("metadata", f"m{fetch}", ["crawl", f"dns{fetch}"], None)
            for fetch in fetches
        ),
        ("metadata", "stray1", ["crawl", None], None),
        ("metadata", "stray2", ["crawl"], None),
    ]
    schema = "record_type string, record_id string, concurrent_to array<string>, refers_to string"
    captures = assemble_captures(table(spark, schema, rows * 2))
    assert sorted(
        captures.select(
            "capture_id", "request.record_id", "metadata.record_id"
        ).collect()
    ) == [
        *sorted((f"r{fetch}", f"q{fetch}", [f"m{fetch}"]) for fetch in fetches),
        ("stray1", None, ["stray1"]),
        ("stray2", None, ["stray2"]),
    ]


def test_uncompressed_archives_are_not_split_and_corruption_is_reported(
    spark, tmp_path
):
    blocks = [
        b"",
        b"\r\n",
        b"\xff\r\n\r",
        b"\r\n\r\n" * 3,
        make_warc_record("response", "inner", b"x" * 5000),
    ]
    records = [
        make_warc_record("resource", str(i), block) for i, block in enumerate(blocks)
    ]
    # Deliberately corrupted: stray bytes, a Content-Length that is too small, and a truncated last record.
    corrupt_records = [
        b"stray\r\n\r\n",
        make_warc_record("resource", "a", b"12")[:-4] + b"3\r\n\r\n",
        make_warc_record("resource", "b", b"y" * 99)[:-50],
    ]
    content = b"".join(records + corrupt_records)
    (tmp_path / "plain.warc").write_bytes(content)

    with temporarily(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        records_df = read_records(spark, str(tmp_path))
        rows = records_df.collect()
    assert records_df.sparkSession is spark
    assert [(row.offset, row.payload) for row in rows[:5]] == [
        (content.index(record), block) for record, block in zip(records, blocks)
    ]
    assert [row.damage for row in rows] == [None] * 5 + [
        "no record",
        "wrong length",
        "cut off",
    ]
