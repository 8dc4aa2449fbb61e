import os
import signal
import threading
import time

import pytest

from logloom.cli import main
from logloom.jobs.store import LOADED_SCHEMA
from logloom.sinks.output import Output
from logloom.sinks.tables import DailyTable
from logloom.sources.tables import SCHEMAS
from tests.support.compare import (
    make_access_line,
    assert_rows,
    collect_column,
    lines_of,
    collect_rows,
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/access.log").write_text(
        f"{make_access_line(0, '/a?x')}\n{make_access_line(0, '%')}\n"
    )
    return tmp_path / "logs"


def test_ingest_replay_merge_and_compact_end_to_end(spark, run, logs, tmp_path):
    output_dir = tmp_path / "out"
    store_dir = tmp_path / "store"
    run(
        "access",
        "--files",
        logs,
        "--out",
        output_dir,
        "--key",
        "k",
        "--no-query",
        "--custom",
        "a=1",
    )
    assert collect_rows(
        Output(spark, output_dir).requests().select("url", "properties.a")
    ) == [("/a", "1")]

    run("replay", "combined", "--lenient", "--out", output_dir, "--key", "k")
    run("merge", "--output", output_dir, "--store", store_dir)
    target = DailyTable(spark, store_dir, SCHEMAS["stored_requests"])
    assert collect_column(target.read(), "url") == ["/a", None]
    run("compact", "--store", store_dir, "--keep-from", "2024-02-27")
    assert target.read().isEmpty()


def test_store_deduplicates_reloads_but_keeps_distinct_files_with_same_name(
    spark, run, logs, tmp_path
):
    output_dir = tmp_path / "out"
    store_dir = tmp_path / "store"
    for text in (None, None, make_access_line(86400, "/next-day")):
        if text:
            (logs / "access.log").write_text(text)
        run("access", "--files", logs, "--out", output_dir, "--key", "k")
    run("merge", "--output", output_dir, "--store", store_dir)
    run("compact", "--store", store_dir)
    stored_requests = DailyTable(spark, store_dir, SCHEMAS["stored_requests"]).read()
    assert_rows(stored_requests.select("url"), [("/a?x",), ("/next-day",)])


@pytest.mark.parametrize("mode", [[], ["--drain", "--event-time"]])
def test_trace_batches_lines_by_event_time(spark, run, logs, tmp_path, mode):
    (logs / "access.log").write_text(
        "".join(f"{make_access_line(second)}\n" for second in range(25))
    )
    time_args = (
        "--time-pattern",
        r"\[(.*?)\]",
        "--time-format",
        "dd/MMM/yyyy:HH:mm:ss Z",
        "--time-zone",
        "",
    )
    run(
        "trace",
        "--files",
        logs,
        "--out",
        tmp_path / "out",
        "--key",
        "k",
        "--batch",
        10,
        *time_args,
        *mode,
    )
    assert collect_column(Output(spark, tmp_path / "out").traces(), "line_count") == [
        10,
        10,
        5,
    ]


def test_rotated_web_servers_fleet_and_search_commands(spark, run, logs, tmp_path):
    settings = [
        {
            "source": source,
            "kind": kind,
            "hostname": "h",
            "destination_key": "k",
            "batch_seconds": 5,
        }
        for source, kind in (("logs", "access"), ("e", "trace"))
    ]
    spark.createDataFrame(settings, SCHEMAS["log_sources"]).write.parquet(
        str(tmp_path / "sources")
    )
    lines_of(spark, ["a", "b"], "e").write.parquet(str(tmp_path / "errors"))
    source_args = ("--sources", tmp_path / "sources")
    errors_path = tmp_path / "errors"

    run(
        "rotated",
        "access",
        "--files",
        logs,
        "--source-pattern",
        "(logs)/",
        *source_args,
        "--out",
        tmp_path / "r",
    )
    input_args = (
        "--access",
        tmp_path / "r/raw/request",
        "--errors",
        errors_path,
        "--format",
        "combined",
    )
    run(
        "web-servers",
        *input_args,
        *source_args,
        "--drain",
        "--key",
        "k",
        "--out",
        tmp_path / "w",
    )
    records = Output(spark, tmp_path / "w").all_records().select("url", "message")
    assert_rows(records, [("/a?x", None), (None, "a\nb\n")])

    run(
        "fleet",
        "trace",
        "--lines",
        errors_path,
        *source_args,
        "--drain",
        "--out",
        tmp_path / "f",
    )
    assert collect_column(Output(spark, tmp_path / "f").traces(), "message") == [
        "a\nb\n"
    ]
    run(
        "search",
        "(?i)B",
        "--lines",
        errors_path,
        "--around",
        1,
        "--out",
        tmp_path / "hits",
    )
    assert collect_column(spark.read.parquet(str(tmp_path / "hits")), "is_hit") == [
        False,
        True,
    ]


def test_drain_writes_time_based_batches(spark, run, logs, tmp_path):
    options = "--drain", "--batch", 1, "--severity", "warn", "--exclude", "%"
    run("trace", "--files", logs, "--out", tmp_path / "out", "--key", "k", *options)
    traces = Output(spark, tmp_path / "out").traces().select("message", "severity")
    assert collect_rows(traces) == [(make_access_line(0, "/a?x") + "\n", "Warning")]


def test_follow_streams_until_sigint(spark, run, logs, tmp_path):
    def send_sigint_after_first_write():
        deadline = time.monotonic() + 120
        while (
            not list(tmp_path.glob("out/telemetry/load=*"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGINT)

    threading.Thread(target=send_sigint_after_first_write, daemon=True).start()
    run("trace", "--files", logs, "--out", tmp_path / "out", "--key", "k", "--follow")
    assert Output(spark, tmp_path / "out").traces().count() == 2


def test_batch_jobs_read_line_tables(spark, run, data, tmp_path):
    access_path, traces_path, sources_path = (
        f"{data.path}/{name}.parquet"
        for name in ("access_lines", "trace_lines", "log_sources")
    )
    run(
        "fleet",
        "trace",
        "--lines",
        traces_path,
        "--sources",
        sources_path,
        "--out",
        tmp_path / "fleet",
    )
    assert Output(spark, tmp_path / "fleet").traces().count() == len(data.fleet_traces)

    input_args = (
        "--access",
        access_path,
        "--errors",
        traces_path,
        "--sources",
        sources_path,
    )
    run("web-servers", *input_args, "--out", tmp_path / "web", "--key", "k")
    output = Output(spark, tmp_path / "web")
    assert output.requests().count() == len(data.accepted)
    assert output.raw("trace").read().count() == len(data.table("trace_lines"))

    date_args = "--first-day", "2024-02-27", "--last-day", "2024-02-27"
    run(
        "backfill",
        "--lines",
        access_path,
        "--table",
        tmp_path / "days",
        "--format",
        "example",
        *date_args,
    )
    loaded_requests = DailyTable(spark, tmp_path / "days", LOADED_SCHEMA).read()
    assert_rows(loaded_requests.select("day").distinct(), [("2024-02-27",)])


def test_runs_predefined_query(spark, run, data, tmp_path):
    run(
        "query",
        "loading.checked_sources",
        "--data",
        data.path,
        "--out",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(data.settings)


@pytest.mark.parametrize(
    "words, complaint",
    [
        (["access", "--key", "k"], "--files"),
        (["access", "--files", "missing"], "--key"),
        (["access", "--files", "missing", "--key", ""], "destination key"),
        (
            ["access", "--files", "missing", "--key", "k", "--format", "$a$b"],
            "nothing between",
        ),
        (["access", "--files", "missing", "--key", "k", "--custom", "a"], "name=value"),
        (
            ["trace", "--files", "missing", "--key", "k", "--severity", "loud"],
            "unknown severity",
        ),
        (
            ["trace", "--files", "missing", "--key", "k", "--include", "("],
            "regular expression",
        ),
        (
            ["trace", "--files", "missing", "--key", "k", "--batch", "10"],
            "a line's time",
        ),
    ],
)
def test_rejects_invalid_arguments_before_reading_input(
    run, tmp_path, capsys, words, complaint
):
    with pytest.raises(SystemExit):
        run(*words, "--out", tmp_path / "out")
    assert complaint in capsys.readouterr().err.splitlines()[-1]
    assert not (tmp_path / "out").exists()
