import gzip
import json
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logloom.jobs.handlers import StatsHandler
from logloom.jobs.ingest import as_records, to_telemetry
from logloom.operators.context import Context
from logloom.sinks.archive import archive_as_text, read_text_archive
from logloom.sinks.forward import FolderSender, Forwarder, HttpSender, read_delivered
from logloom.sinks.tables import DailyTable, KeyedTable, Table, append_to_tables
from logloom.sinks.timeline import TimelineTable
from logloom.storage import scratch_path
from tests.support.compare import (
    assert_rows,
    timestamp_at,
    read_files_recursively,
    lines_of,
    collect_rows,
)


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = Table(spark, tmp_path / "table", "id long")
    assert_rows(table.read(), [])
    with pytest.raises(PySparkException):
        table.append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('x')) AS id"), "first"
        )
    assert not read_files_recursively(tmp_path)
    table.append(spark.range(2), "first")
    table.append(spark.range(5), "first")
    table.append(spark.range(1), "second")
    assert_rows(table.read(), [(0,), (1,), (0,)])
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3


def test_multi_table_append_writes_only_tables_missing_the_load(spark, tmp_path):
    tables = {
        name: Table(spark, tmp_path / name, "id long")
        for name in ("even", "odd", "none")
    }
    tables["even"].append(spark.range(0, 4, 2), "run")
    df = spark.range(4).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') AS table")
    append_to_tables(df, tables, "run")
    assert [sorted(collect_rows(table.read())) for table in tables.values()] == [
        [(0,), (2,)],
        [(1,), (3,)],
        [],
    ]


def test_replace_days_leaves_existing_files_unchanged(spark, tmp_path):
    table = DailyTable(spark, tmp_path, "id int")
    schema = "id int, day string"
    table.replace_days(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema))
    snapshot = table.read()
    original_files = read_files_recursively(tmp_path)

    table.replace_days(spark.createDataFrame([(20, "b")], schema), ["b", "c"])
    assert_rows(table.read(), [(1, "a"), (20, "b")])
    assert_rows(snapshot, [(1, "a"), (2, "b"), (3, "c")])
    assert original_files.items() <= read_files_recursively(tmp_path).items()
    assert [Path(path).name for path in table.superseded()] == ["day=b", "day=c"]


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    schema = "key string, n int"
    table = KeyedTable(spark, tmp_path, schema, ["key"])
    table.append(spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], schema), "1")
    table.revise(
        table.read(), spark.createDataFrame([("a", 1), ("b", 2), ("d", 2)], schema), "2"
    )
    assert_rows(
        table.read_load("2"), [("b", 2, False), ("c", 1, True), ("d", 2, False)]
    )

    table.compact()
    table.append(spark.createDataFrame([("d", 3)], schema), "3")
    assert_rows(table.read(), [("a", 1), ("b", 2), ("d", 3)])
    assert [Path(path).name for path in table.superseded()] == ["load=1", "load=2"]


def test_timeline_revision_reads_bounded_file_count_and_prunes_buckets(spark, tmp_path):
    def open_table(**layout):
        return TimelineTable(
            spark, tmp_path, schema, ["owner", "time"], "time", **layout
        )

    def read_since(owner, second):
        return table.read_since(
            spark.sql("SELECT ? AS owner, ? AS reach", [owner, timestamp_at(second)])
        )

    schema = "owner string, time timestamp, n int"
    file_counts = []
    table = open_table(buckets=4, period_seconds=6, loads_per_part=2)
    for second in range(14):
        df = spark.sql(
            "SELECT explode(array('a', 'b', 'c')) AS owner, ? AS time, 1 AS n",
            [timestamp_at(second)],
        )
        table.append(df, f"{second:02d}")
        file_counts.append(len(read_since("a", second).inputFiles()))
    assert max(file_counts) == 2

    affected_rows = read_since("a", 7)
    assert (
        len(
            {
                Path(file).parent.name.partition("_")[0]
                for file in affected_rows.inputFiles()
            }
        )
        == 1
    )
    table.revise(
        affected_rows,
        affected_rows.filter(F.col("time") > timestamp_at(12)).withColumn(
            "n", F.lit(2)
        ),
        "14",
    )
    totals = open_table().read().groupBy("owner").agg(F.count("*"), F.sum("n"))
    assert_rows(totals, [("a", 8, 9), ("b", 14, 14), ("c", 14, 14)])
    assert not {f"file://{path}" for path in table.superseded()} & {
        file.rpartition("/")[0] for file in table.read().inputFiles()
    }


def test_text_archive_preserves_leading_byte_order_mark(spark, tmp_path):
    archive_as_text(
        lines_of(spark, ["\ufeffone"]).withColumn("log", F.lit("a+b/c d")),
        str(tmp_path),
    )
    assert collect_rows(read_text_archive(spark, str(tmp_path))) == [
        ("\ufeffone", "a+b/c d", "2024-02-26")
    ]


def test_text_archive_preserves_order_and_bytes_and_is_append_only(spark, tmp_path):
    lines = lines_of(spark, ["one\r", "", "drei ü"]).withColumn("log", F.lit("access"))
    archive_as_text(
        lines.coalesce(1).sortWithinPartitions(F.desc("seq")), str(tmp_path)
    )
    (file,) = tmp_path.glob("log=access/day=2024-02-26/*.txt")
    assert file.read_bytes() == "one\r\n\ndrei ü\n".encode()

    archive_as_text(lines.coalesce(1), str(tmp_path))
    assert [copy.read_bytes() for copy in file.parent.glob("*.txt")] == [
        file.read_bytes()
    ] * 2


@pytest.fixture
def records(spark):
    lines = lines_of(spark, ['"quoted"\0\n😀', *"abcdef"]).coalesce(1)
    return as_records(lines, "request", Context("key", "web", "web-1", ["env=test"]))


def test_forwarder_batches_complete_records_and_sends_final_partial_batch(
    spark, tmp_path, records
):
    assert Forwarder(FolderSender(spark, tmp_path), batch_size=3).forward(records) == 7
    batches = [file.read_bytes().splitlines() for file in tmp_path.iterdir()]
    assert sorted(map(len, batches)) == [1, 3, 3]
    assert min(
        (json.loads(line) for batch in batches for line in batch),
        key=lambda r: r["seq"],
    ) == {
        "record_id": "web/access:0",
        "source": "web/access",
        "seq": 0,
        "ts": "2024-02-26T00:00:00.000000Z",
        "line": '"quoted"\0\n😀',
        "destination_key": "key",
        "role_name": "web",
        "role_instance": "web-1",
        "properties": {"env": "test"},
        "kind": "request",
    }


def test_record_ids_are_unique_within_a_line_and_stable_across_duplicates(
    spark, tmp_path
):
    lines = lines_of(spark, ["x STATS a=1 a=1 b=2"])
    sender = FolderSender(spark, tmp_path)
    Forwarder(sender).forward(
        to_telemetry(lines.union(lines), StatsHandler(), Context("key"))
    )
    id_counts = (
        read_delivered(spark, sender.folder, "record_id string")
        .groupBy("record_id")
        .count()
    )
    assert [count for _, count in id_counts.collect()] == [2, 2, 2]


def test_folder_sender_resolves_absolute_uri_for_executors(spark):
    assert FolderSender(spark, "some where").uri == f"file:{Path.cwd()}/some%20where"


def test_forwarder_retries_and_fails_job_after_max_attempts(spark, tmp_path, records):
    sender, calls = FolderSender(spark, tmp_path), []

    def flaky_send(batch):
        calls.append(batch)
        if len(calls) % 3:
            raise ConnectionError("the destination is away")
        sender(batch)

    with pytest.raises(PySparkException, match="the destination is away"):
        Forwarder(flaky_send, attempts=2, first_pause=0).forward(records)
    assert Forwarder(flaky_send, attempts=3, first_pause=0).forward(records) == 7
    assert len(list(tmp_path.iterdir())) == 1


def test_forwarding_requires_destination_key(spark, tmp_path):
    with pytest.raises(ValueError, match="destination key"):
        Forwarder(FolderSender(spark, tmp_path)).forward(lines_of(spark, ["a"]))


def test_http_sender_posts_gzipped_json_lines():
    with patch("urllib.request.urlopen") as urlopen:
        HttpSender("https://telemetry.example/ingest")(['{"a":1}', '{"a":2}'])
    request = urlopen.call_args.args[0]
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://telemetry.example/ingest",
    )
    assert gzip.decompress(request.data) == b'{"a":1}\n{"a":2}\n'


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir", "/")
    )
    cluster_session = MagicMock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "x")
