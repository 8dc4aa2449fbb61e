import os
from functools import partial
from itertools import count
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logloom.analytics.ingest_health import reconcile_load_outputs
from logloom.jobs.handlers import AccessHandler, TraceHandler
from logloom.operators.context import Context
from logloom.operators.requests import parse_requests, rejected
from logloom.operators.rows import latest_versions
from logloom.session import clone_session
from logloom.sinks.archive import read_text_archive
from logloom.sinks.forward import FolderSender, Forwarder, read_delivered
from logloom.sinks.output import REQUEST, TRACE, Output
from logloom.sinks.tables import Table
from logloom.sources.files import LogFolder
from logloom.sources.tables import LINE_SCHEMA, SCHEMAS, stream_line_table
from logloom.storage import Folder, materialize
from logloom.streaming import batches, correlate, sessions, totals
from logloom.streaming.ingest import follow_folder, start_fleet_ingest, start_ingest
from logloom.streaming.runner import start_load_stream, stop_after_flush, stop_when
from logloom.streaming.timers import WallClockBatches
from tests.support.compare import (
    make_access_line,
    assert_rows,
    timestamp_at,
    collect_column,
    collect_rows,
)

CONTEXT = Context("key")
LINE_ARROW_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "seq": pa.int64(),
        "ts": pa.timestamp("us", "UTC"),
        "line": pa.string(),
    }
)


class LandingFolder:
    """A streaming source directory to which tests write lines as (seq, second, text) tuples."""

    def __init__(self, spark, folder, source="s"):
        folder.mkdir()
        self._files = (folder / f"{number}.parquet" for number in count())
        self._source = source
        session = clone_session(spark, {"spark.sql.shuffle.partitions": "2"})
        self.lines = stream_line_table(session, str(folder))

    def deliver(self, *lines):
        rows = [
            dict(
                zip(LINE_ARROW_SCHEMA.names, (self._source, seq, timestamp_at(t), text))
            )
            for seq, t, text in lines
        ]
        file = next(self._files)
        pq.write_table(
            pa.Table.from_pylist(rows, LINE_ARROW_SCHEMA), file.with_name("_unfinished")
        )
        file.with_name("_unfinished").rename(file)

    @property
    def requests(self):
        """Return stub parsed requests that use each line's text as the response code."""
        return self.lines.selectExpr(
            "source",
            "seq",
            "ts",
            "ts AS start_time",
            "line AS response_code",
            "'GET /' AS operation_name",
            "'h' AS host",
            "'c' AS client_ip",
            "10L AS duration_us",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "inbox")


def drain(start):
    start(until_drained=True).awaitTermination()


def delete_last_commit(checkpoint):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    last_commit = max((checkpoint / "commits").glob("[0-9]*"))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink()


def test_ingest_resumes_from_checkpoint_and_batch_replay_is_idempotent(
    spark, tmp_path, inbox
):
    output = Output(spark, tmp_path / "out")
    start = partial(start_ingest, inbox.lines, AccessHandler(), CONTEXT, output)
    inbox.deliver((1, 0, make_access_line(0, "/a")), (2, None, "garbage"))
    drain(start)
    delete_last_commit(tmp_path / "out/_checkpoints/request")
    inbox.deliver((3, 0, make_access_line(0, "/b")))
    drain(start)
    drain(start)
    reconciliation = reconcile_load_outputs(
        output.raw(REQUEST).read(), output.requests(), output.quarantine()
    )
    assert_rows(
        reconciliation.select("raw_copies", "requests", "rejects"),
        [(1, 1, 0), (1, 0, 1), (1, 1, 0)],
    )
    assert collect_column(output.requests(), "url") == ["/a", "/b"]
    assert collect_column(output.quarantine(), "line") == ["garbage"]


def test_ingest_stops_when_raw_write_fails(spark, tmp_path, inbox):
    (tmp_path / "raw").write_text("a file where the folder should be")
    output = Output(spark, tmp_path)
    inbox.deliver((1, 0, "a"))
    with pytest.raises(StreamingQueryException):
        drain(partial(start_ingest, inbox.lines, TraceHandler(), CONTEXT, output))
    assert output.traces().isEmpty()


def test_fleet_stream_reloads_source_config(spark, tmp_path, inbox):
    def read_sources():
        return spark.createDataFrame([source], SCHEMAS["log_sources"])

    source = {"source": "s", "kind": "access", "hostname": "h"}
    output = Output(spark, tmp_path / "out")
    inbox.deliver((1, 0, make_access_line()))
    query = start_fleet_ingest(inbox.lines, read_sources, output)
    query.processAllAvailable()
    source["destination_key"] = "k"
    inbox.deliver((2, 0, make_access_line()))
    assert stop_when(query, lambda: len(output.rejects.loads()) == 2, 120)
    assert collect_rows(output.quarantine().select("seq", "reason")) == [
        (1, "source_key")
    ]
    assert collect_rows(output.requests().select("seq", "destination_key")) == [
        (2, "k")
    ]


def test_graceful_stop_waits_for_flush_until_timeout(spark, tmp_path, inbox):
    output = Output(spark, tmp_path / "out")
    start = partial(start_ingest, inbox.lines, TraceHandler(), CONTEXT, output)
    inbox.deliver((1, 0, "a"))
    assert not stop_after_flush(start(), flush_seconds=0)
    assert stop_after_flush(start(), flush_seconds=120)
    assert collect_column(output.traces(), "message") == ["a"]


def test_rotated_files_are_ingested_once_and_start_time_persists_across_restarts(
    spark, tmp_path
):
    def write_rotated_file(name, day):
        (folder / name).write_text(f"{name}\n")
        os.utime(folder / name, (0, timestamp_at(day * 86400).timestamp()))

    folder = tmp_path / "logs"
    table = Table(spark, tmp_path / "lines", LINE_SCHEMA)
    folder.mkdir()
    for name, day in [("backlog.log", -1), ("new.log", 30), ("open.log.tmp", 30)]:
        write_rotated_file(name, day)
    drain(
        partial(
            follow_folder,
            LogFolder(folder, since=timestamp_at(0), files_per_trigger=1),
            table,
        )
    )
    for name, day in [("late backlog.log", -2), ("older.log", 0)]:
        write_rotated_file(name, day)
    for _ in range(2):
        drain(
            partial(follow_folder, LogFolder(folder, since=timestamp_at(10**8)), table)
        )
    assert_rows(table.read().select("line"), [("new.log",), ("older.log",)])


def test_late_line_revises_subsequent_batches_in_table_and_at_destination(
    spark, tmp_path, inbox
):
    sender = FolderSender(spark, tmp_path / "sent")
    output = Output(spark, tmp_path / "out", forwarder=Forwarder(sender))
    handler = TraceHandler(exclude=["noise"], batch_seconds=10)
    start = partial(
        batches.start_event_time_batches, inbox.lines, handler, CONTEXT, output
    )
    inbox.deliver((0, -50, "z"), (2, 8, "b"), (3, 15, "c"), (4, 20, "d"))
    drain(start)
    assert collect_column(output.traces(), "message") == ["z\n", "b\nc\n", "d\n"]
    inbox.deliver((1, 0, "a"), (5, 24, "e"), (6, -5, "noise"), (7, None, "untimed"))
    drain(start)
    delete_last_commit(tmp_path / "out/_checkpoints/trace")
    drain(start)
    assert collect_column(output.traces(), "message") == ["z\n", "a\nb\n", "c\nd\ne\n"]
    assert (
        output.raw(TRACE).read().count(),
        collect_column(output.quarantine(), "line"),
    ) == (8, ["untimed"])

    schema = "record_id string, seq bigint, revision string, withdrawn boolean, message string"
    sent = read_delivered(spark, sender.folder, schema).dropDuplicates(["record_id"])
    active_records = latest_versions(sent, ["seq"], "revision").filter("NOT withdrawn")
    assert collect_column(active_records, "message") == collect_column(
        output.traces(), "message"
    )


def test_timer_emits_one_ordered_trace_for_large_multi_file_input(
    spark, tmp_path, inbox
):
    output = Output(spark, tmp_path / "out", text_archive=str(tmp_path / "text"))
    for remainder in range(3):
        inbox.deliver(
            *((seq, None, str(seq)) for seq in reversed(range(remainder, 250_000, 3)))
        )
    inbox.deliver((-1, None, "noise"))
    timers = WallClockBatches(
        TraceHandler(exclude=["noise"], batch_seconds=1), CONTEXT, output
    )
    assert timers.stop_after_timers(timers.start(inbox.lines), 120)

    message = "".join(f"{seq}\n" for seq in range(250_000))
    assert collect_rows(
        output.traces().select("seq", "line_count", F.col("message") == message)
    ) == [(0, 250_000, True)]
    assert (
        output.raw(TRACE).read().count()
        == read_text_archive(spark, output.text_archive).count()
        == 250_001
    )


def test_timer_spans_micro_batches_and_fires_after_restart_without_new_input(
    spark, tmp_path, inbox
):
    def run_until_raw_count(expected_count):
        assert stop_when(
            timers.start(inbox.lines),
            lambda: output.raw(TRACE).read().count() == expected_count,
            120,
        )

    output = Output(spark, tmp_path / "out")
    first_seq = 2**62 + 1
    timers = WallClockBatches(TraceHandler(batch_seconds=3600), CONTEXT, output)
    with patch("logloom.streaming.timers._now_ms", return_value=0) as clock:
        inbox.deliver((first_seq + 1, None, "b"), (first_seq, None, "a"))
        run_until_raw_count(2)
        inbox.deliver((first_seq + 2, None, ""))
        query = timers.start(inbox.lines)
        assert stop_when(query, lambda: len(query.recentProgress) >= 3, 120)
        assert output.traces().isEmpty()

        clock.return_value = 3_600_000
        for _ in range(2):
            assert timers.stop_after_timers(timers.start(inbox.lines), 120)
            assert_rows(
                output.traces().select("seq", "message"), [(first_seq, "a\nb\n\n")]
            )
            delete_last_commit(tmp_path / "out/_checkpoints/trace")


def test_micro_batch_cleans_up_scratch_files(spark, tmp_path, inbox):
    def write_batch(batch_df, _):
        scratch_files.extend(materialize(batch_df).inputFiles())

    scratch_files = []
    inbox.deliver((1, 0, "a"))
    start_load_stream(
        inbox.lines,
        write_batch,
        Folder(spark, tmp_path / "checkpoint"),
        until_drained=True,
    ).awaitTermination()
    assert scratch_files and not any(
        Folder(spark, path).exists() for path in scratch_files
    )


def test_late_request_merges_two_sessions(spark, tmp_path, inbox):
    table = sessions.sessions_table(spark, tmp_path / "sessions")
    start = partial(sessions.start_sessions, inbox.requests, table)
    inbox.deliver((1, 0, "200"), (2, 3600, "500"), (3, 5401, "200"))
    drain(start)
    assert table.read().count() == 3
    inbox.deliver((4, 1800, "200"), (2, 3600, "500"))
    drain(start)
    delete_last_commit(tmp_path / "sessions/_checkpoint")
    drain(start)
    assert_rows(
        table.read(),
        [
            ("c", timestamp_at(0), timestamp_at(3600), 3, 1),
            ("c", timestamp_at(5401), timestamp_at(5401), 1, 0),
        ],
    )


def test_totals_ignore_duplicates_and_replayed_batches(spark, tmp_path, inbox):
    table = totals.operation_totals_table(spark, tmp_path / "totals")
    start = partial(totals.start_operation_totals, inbox.requests, table)
    inbox.deliver((1, 5, "200"), (2, 9, "503"))
    drain(start)
    delete_last_commit(tmp_path / "totals/_checkpoint")
    inbox.deliver((2, 9, "503"), (3, -(10**7), "404"))
    drain(start)
    drain(start)
    assert collect_rows(table.read()) == [
        ("GET /", 3, 1, 30, timestamp_at(-(10**7)), timestamp_at(9), "503")
    ]


def test_late_dropped_line_is_counted_in_its_event_time_minute(spark, tmp_path, inbox):
    table = totals.dropped_minutes_table(spark, tmp_path / "minutes")
    start = partial(
        totals.start_dropped_minutes,
        rejected(parse_requests(inbox.lines, columns=())),
        table,
    )
    inbox.deliver(
        (1, 59, "ü"), (2, 10**6, ""), (3, None, "untimed"), (4, 0, make_access_line())
    )
    drain(start)
    inbox.deliver((5, 0, "late"))
    drain(start)
    assert_rows(
        table.read(),
        [
            (timestamp_at(0), "no_match", 2, 8),
            (timestamp_at(999_960), "no_match", 1, 1),
        ],
    )


def test_alert_is_retracted_when_window_failure_rate_recovers(spark, tmp_path, inbox):
    table = totals.failure_alerts_table(spark, tmp_path / "alerts")
    start = partial(totals.start_failure_alerts, inbox.requests, table)
    inbox.deliver((1, 0, "500"), (2, 1, "500"))
    drain(start)
    assert table.read().count() == 3
    inbox.deliver(*((seq, 300, "200") for seq in range(3, 12)))
    drain(start)
    assert collect_rows(table.read()) == [("h", timestamp_at(-600), 2, 2, 1.0)]


def test_failure_pairs_join_regardless_of_arrival_order(spark, tmp_path, inbox):
    errors = LandingFolder(spark, tmp_path / "errors", source="e")
    sources = spark.createDataFrame(
        [("s", "m"), ("e", "m")], "source string, hostname string"
    )
    table = correlate.failure_pairs_table(spark, tmp_path / "pairs")
    start = partial(
        correlate.start_failure_pairs, inbox.requests, errors.lines, sources, table
    )
    inbox.deliver((1, 100, "500"), (2, 100, "200"))
    errors.deliver((1, 4, "before"))
    drain(start)
    inbox.deliver((3, 9, "500"), (1, 100, "500"))
    errors.deliver(
        (2, 105, "after"), (3, 105.000001, "too long after"), (1, 4, "before")
    )
    drain(start)
    pairs = table.read().select("seq", "message", "offset_us")
    assert_rows(pairs, [(1, "after", 5_000_000), (3, "before", -5_000_000)])
