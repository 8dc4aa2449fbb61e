import gzip
import os
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from logloom.jobs import store
from logloom.jobs.erasure import erase_clients
from logloom.jobs.handlers import AccessHandler, LineHandler, TraceHandler
from logloom.jobs.ingest import (
    ingest,
    ingest_fleet_requests,
    ingest_fleet_traces,
    ingest_folder,
)
from logloom.jobs.replay import replay_rejects
from logloom.operators.context import Context
from logloom.operators.fleet import parse_fleet_requests
from logloom.operators.requests import FLAT_COLUMNS, to_requests
from logloom.sinks.archive import read_text_archive
from logloom.sinks.forward import FolderSender, Forwarder, read_delivered
from logloom.sinks.output import REQUEST, TRACE, Output
from logloom.sinks.tables import DailyTable
from logloom.sources.files import LogFolder
from logloom.sources.tables import LINE_SCHEMA, SCHEMAS
from logloom.storage import Folder, materialize
from tests.support.compare import (
    make_access_line,
    assert_rows,
    timestamp_at,
    collect_column,
    read_files_recursively,
    lines_of,
    collect_rows,
)

CONTEXT = Context("key", "web", "web-1", ["env=test"])
SOURCE = {"kind": "access", "hostname": "h", "destination_key": "k"}
DAY = 86400


def test_ingest_writes_all_outputs_and_table_writes_are_idempotent(spark, tmp_path):
    texts = [make_access_line(5, "/a?x=1"), "garbage\r"]
    sender = FolderSender(spark, tmp_path / "sent")
    archive = str(tmp_path / "text")
    output = Output(
        spark, tmp_path / "out", forwarder=Forwarder(sender), text_archive=archive
    )
    for _ in range(2):
        ingest(
            lines_of(spark, texts), AccessHandler(), CONTEXT, output, load_id="night"
        )

    assert collect_column(output.raw(REQUEST).read(), "line") == texts
    assert_rows(
        read_text_archive(spark, archive).select("line"), [(text,) for text in texts]
    )
    assert collect_rows(output.quarantine().select("line", "reason")) == [
        ("garbage\r", "no_match")
    ]
    requests = output.requests().select(
        "day", "url", "role_instance", "properties", "measurements"
    )
    properties = {"http_user_agent": "agent", "env": "test"}
    assert collect_rows(requests) == [
        ("2024-02-26", "/a?x=1", "web-1", properties, {"body_bytes_sent": 5})
    ]
    delivered = read_delivered(
        spark, sender.folder, "record_id string, kind string, destination_key string"
    )
    assert set(collect_rows(delivered)) == {("web/access:0", "request", "key", 1)}


def test_different_record_kinds_can_share_output_and_load_id(spark, tmp_path):
    output = Output(spark, tmp_path)
    for handler in (AccessHandler(), TraceHandler()):
        ingest(
            lines_of(spark, [make_access_line()]),
            handler,
            CONTEXT,
            output,
            load_id="night",
        )
    assert_rows(output.telemetry.read().select("kind"), [("request",), ("trace",)])


def test_batching_quarantines_lines_without_timestamp(spark, tmp_path):
    rows = [
        ("s", 1, timestamp_at(0), "a"),
        ("s", 2, None, "b"),
        ("s", 3, None, "noise"),
    ]
    output = Output(spark, tmp_path)
    handler = TraceHandler(exclude=["noise"], batch_seconds=5)
    ingest(spark.createDataFrame(rows, LINE_SCHEMA), handler, CONTEXT, output)
    assert collect_column(output.traces(), "message") == ["a\n"]
    assert collect_rows(output.quarantine().select("line", "reason")) == [
        ("b", "untimed")
    ]


def test_validates_handler_before_reading_input(spark, tmp_path):
    with pytest.raises(ValueError, match="regular expression"):
        ingest_folder(
            LogFolder("/no/such/folder"),
            TraceHandler(["("]),
            CONTEXT,
            Output(spark, tmp_path),
        )
    assert not read_files_recursively(tmp_path)


def test_supports_custom_handler(spark, tmp_path):
    class WordHandler(LineHandler):
        kind = "word"

        def handle(self, lines):
            word = F.explode(F.split("line", " ")).alias("word")
            return lines.select("source", "seq", F.col("ts").alias("event_time"), word)

    output = Output(spark, tmp_path)
    ingest(lines_of(spark, ["a b"]), WordHandler(), CONTEXT, output)
    words = output.records("word", "word string").select("word", "properties")
    assert_rows(words, [("a", {"env": "test"}), ("b", {"env": "test"})])


@pytest.mark.parametrize(
    "job, kind", [(ingest_fleet_requests, "access"), (ingest_fleet_traces, "trace")]
)
def test_quarantines_lines_from_invalid_or_unlisted_sources(spark, tmp_path, job, kind):
    valid_config = {
        "kind": kind,
        "hostname": "h",
        "destination_key": "k",
        "custom_properties": ["a=1"],
    }
    sources = [
        {**valid_config, "source": "good"},
        {**valid_config, "source": "keyless", "destination_key": None},
        {
            **valid_config,
            "source": "broken",
            "log_format": "$a$b",
            "include_patterns": ["("],
        },
        {
            **valid_config,
            "source": "other",
            "kind": "trace" if kind == "access" else "access",
        },
    ]
    names = ["good", "keyless", "broken", "other", "unlisted"]
    lines = [
        (name, seq, timestamp_at(0), make_access_line())
        for seq, name in enumerate(names)
    ]
    settings = spark.createDataFrame(sources, SCHEMAS["log_sources"])
    output = Output(spark, tmp_path)
    job(spark.createDataFrame(lines, LINE_SCHEMA), settings, output)

    assert collect_rows(output.telemetry.read().select("source", "properties.a")) == [
        ("good", "1")
    ]
    broken_source_reason = "source_format" if kind == "access" else "source_pattern"
    reasons = ["source_key", broken_source_reason, "source_kind", "unlisted_source"]
    assert collect_column(output.quarantine(), "reason") == reasons
    assert output.raw(REQUEST if kind == "access" else TRACE).read().count() == len(
        lines
    )


def test_invalid_or_empty_sources_do_not_increase_fleet_plan_size(spark):
    def get_plan_size(*extra_sources):
        sources = spark.createDataFrame(
            [{**SOURCE, "source": "good"}, *extra_sources], SCHEMAS["log_sources"]
        )
        plan = parse_fleet_requests(lines, sources)._jdf.queryExecution().analyzed()
        return len(plan.treeString().splitlines())

    wide_config = {**SOURCE, "log_format": " ".join(f"$v{i}" for i in range(150))}
    lines = lines_of(spark, ["x"], "good").union(lines_of(spark, ["x"], "refused"))
    extra_sources = {**wide_config, "source": "refused", "destination_key": None}, {
        **wide_config,
        "source": "silent",
    }
    assert get_plan_size(*extra_sources) == get_plan_size()


def test_erasure_matches_exact_ips_deletes_all_versions_and_is_idempotent(
    spark, tmp_path
):
    requests = DailyTable(
        spark, tmp_path / "requests", "source string, seq bigint, client_ip string"
    )
    versions = "('s', 1L, '10.1.2.3', 'a'), ('s', 1L, NULL, 'b'), ('s', 2L, NULL, 'b'), ('s', 3L, 'x', 'c')"
    requests.replace_days(
        spark.sql(f"VALUES {versions} AS stored(source, seq, client_ip, day)")
    )
    raw = DailyTable(spark, tmp_path / "raw", LINE_SCHEMA)
    raw.replace_days(
        lines_of(spark, ["junk=10.1.2.3, x", "10.1.2.34 - -", ""]).withColumn(
            "day", F.lit("a")
        )
    )
    client_ips = spark.sql("VALUES ('10.1.2.3'), (NULL) AS listed(client_ip)")

    with patch.object(Folder, "move_to", side_effect=OSError), pytest.raises(OSError):
        erase_clients(requests, raw, client_ips)
    for expected_counts in ([2, 1], [0, 0]):
        report = erase_clients(requests, raw, client_ips)
        assert [erasure.rows for erasure in report.values()] == expected_counts
        assert [path[-5:] for path in report["requests"].to_remove] == [
            "day=a",
            "day=b",
        ]
        assert collect_column(requests.read(), "day") == ["b", "c"]
        assert collect_column(raw.read(), "line") == ["10.1.2.34 - -", ""]


def test_replay_recovers_each_line_exactly_once_after_failure(spark, tmp_path):
    texts = [
        make_access_line(),
        "1 GET /other 200",
        make_access_line(target="/%zz"),
        "garbage",
    ]
    lines = lines_of(spark, texts)
    output = Output(spark, tmp_path)
    ingest(
        lines.union(lines.filter("seq = 1")),
        AccessHandler(),
        CONTEXT,
        output,
        keep_raw=False,
    )
    handlers = {
        "short": AccessHandler("$msec $request_method $uri $status"),
        "lenient": AccessHandler(lenient=True),
    }
    with patch.object(Output, "write", side_effect=OSError), pytest.raises(OSError):
        replay_rejects(output, handlers, CONTEXT)

    assert collect_column(replay_rejects(output, handlers, CONTEXT), "outcome") == [
        "dead"
    ]
    assert collect_column(output.requests(), "url") == ["/", "/other", None]
    assert collect_column(output.quarantine(), "line") == ["garbage"]


def test_merge_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    def make_requests(*rows):
        lines = spark.createDataFrame(
            [("s", seq, None, line) for seq, line in rows], LINE_SCHEMA
        )
        return to_requests(lines, columns=FLAT_COLUMNS).drop("ts")

    target = DailyTable(spark, tmp_path, SCHEMAS["stored_requests"])
    store.merge_requests(
        target,
        make_requests((1, make_access_line(0)), (2, make_access_line(DAY))),
        timestamp_at(0),
    )
    updated_row = (2, make_access_line(2 * DAY, "/moved"))
    new_row = (3, make_access_line(2 * DAY, "/added"))
    with patch.object(Folder, "move_to", side_effect=OSError), pytest.raises(OSError):
        store.merge_requests(
            target, make_requests(updated_row, new_row), timestamp_at(1)
        )
    assert collect_column(target.read(), "url") == ["/", "/"]

    for expected_actions in (["updated", "inserted"], ["updated", "updated"]):
        result = store.merge_requests(
            target, make_requests(updated_row, new_row, new_row), timestamp_at(1)
        )
        assert collect_column(result, "action") == expected_actions
        merged = target.read().select("seq", "stored_at", "url")
        assert_rows(
            merged,
            [
                (1, timestamp_at(0), "/"),
                (2, timestamp_at(1), "/moved"),
                (3, timestamp_at(1), "/added"),
            ],
        )
    assert not any(path.endswith("2024-02-26") for path in target.superseded())


def test_large_merge_distributes_keys_across_tasks(spark, tmp_path, monkeypatch):
    def make_requests(start, stop):
        rows = [
            {"source": "s", "seq": seq, "stored_at": timestamp_at(0)}
            for seq in range(start, stop)
        ]
        return spark.createDataFrame(rows, SCHEMAS["stored_requests"])

    monkeypatch.setattr(store, "_ROWS_PER_MERGE_TASK", 100, raising=False)
    overlap = 50 * spark.sparkContext.defaultParallelism
    target = DailyTable(spark, tmp_path, SCHEMAS["stored_requests"])
    store.compact(make_requests(0, 2 * overlap), target)
    result = store.merge_requests(
        target, materialize(make_requests(overlap, 3 * overlap)), timestamp_at(1)
    )

    assert (
        collect_column(result, "action")
        == ["updated"] * overlap + ["inserted"] * overlap
    )
    assert (
        collect_column(target.read(), "stored_at")
        == [timestamp_at(0)] * overlap + [timestamp_at(1)] * 2 * overlap
    )
    actions_by_partition = result.groupBy(F.spark_partition_id()).agg(
        F.collect_list("action").alias("actions")
    )
    assert max(len(row.actions) for row in actions_by_partition.collect()) <= 100


def test_in_place_compaction_drops_expired_partitions(spark, tmp_path):
    rows = [
        {"source": "s", "seq": day, "stored_at": timestamp_at(day * DAY)}
        for day in range(3)
    ]
    target = DailyTable(spark, tmp_path, SCHEMAS["stored_requests"])
    store.compact(spark.createDataFrame(rows * 2, SCHEMAS["stored_requests"]), target)
    snapshot = target.read()
    store.compact(snapshot, target, keep_from=date(2024, 2, 27))
    assert (snapshot.count(), sorted(collect_rows(target.read().select("seq")))) == (
        3,
        [(1,), (2,)],
    )


def test_backfill_overwrites_only_partitions_in_range_and_clears_those_without_input(
    spark, tmp_path
):
    rows = [
        ("s", day, timestamp_at(day * DAY), make_access_line(0, "/a?x"))
        for day in range(3)
    ]
    lines = spark.createDataFrame(
        [*rows, ("s", 3, None, make_access_line())], LINE_SCHEMA
    )
    table = DailyTable(spark, tmp_path, store.LOADED_SCHEMA)
    store.load_requests(lines, table, AccessHandler())
    for _ in range(2):
        handler = AccessHandler(drop_query=True)
        date_range = (date(2024, 2, 27), date(2024, 2, 28))
        store.backfill(lines.filter("seq <> 2"), table, handler, *date_range)
        expected = [("2024-02-26", "/a?x"), ("2024-02-27", "/a"), ("undated", "/")]
        assert_rows(table.read().select("day", "url"), expected)
