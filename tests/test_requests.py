import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from logloom.operators.fleet import parse_by_source_template
from logloom.operators.requests import (
    FLAT_COLUMNS,
    REQUEST_COLUMNS,
    parse_requests,
    to_requests,
)
from logloom.operators.templates import EXAMPLE, PROXY_FORMAT
from logloom.session import clone_session
from logloom.sources.tables import LINE_SCHEMA, read_table
from tests.support.compare import timestamp_at, collect_column, lines_of, collect_rows

LOCAL_TIME = "10/Oct/2023:13:55:36 -0700"
GET = "GET /a?x=1 HTTP/1.1"


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


# Each case pairs a log line's variables with a subset of the columns expected from lenient parsing.
CASES = [
    (
        {"msec": "1700000000.500", "request_time": "0.250"},
        {"start_time": parse_utc("2023-11-14 22:13:20.250"), "duration_us": 250_000},
    ),
    (
        {"msec": "1700000000.123"},
        {"start_time": parse_utc("2023-11-14 22:13:20.123"), "duration_us": 0},
    ),
    (
        {"time_local": LOCAL_TIME, "request_time": "2.900"},
        {"start_time": parse_utc("2023-10-10 20:55:34")},
    ),
    (
        {"time_local": LOCAL_TIME, "request_time": "0.999"},
        {"start_time": parse_utc("2023-10-10 20:55:36")},
    ),
    (
        {"time_local": LOCAL_TIME, "request_time": "-1.9"},
        {"start_time": parse_utc("2023-10-10 20:55:37")},
    ),
    (
        {"time_local": LOCAL_TIME, "request_time": "-"},
        {"start_time": parse_utc("2023-10-10 20:55:36"), "duration_us": None},
    ),
    (
        {
            "msec": "-",
            "time_iso8601": "2023-10-10T13:55:36+02:00",
            "request_time": "1.5",
        },
        {"start_time": parse_utc("2023-10-10 11:55:35")},
    ),
    ({"time_iso8601": "2023-10-10T13:55:36"}, {"start_time": None}),
    ({"request": GET}, {"method": "GET", "url": "/a?x=1", "operation_name": "GET /a"}),
    ({"request": GET, "scheme": "https", "host": "h"}, {"url": "https://h/a?x=1"}),
    ({"request": GET, "host": "h"}, {"url": "//h/a?x=1"}),
    ({"request": GET, "scheme": "https"}, {"url": "https:///a?x=1"}),
    ({"request": GET, "uri": "/b"}, {"url": "/b"}),
    ({"request": GET, "uri": "/%zz", "request_method": ""}, {"operation_name": " /a"}),
    (
        {"request": "GET HTTP://p/a V", "scheme": "https", "host": "h"},
        {"url": "http://p/a"},
    ),
    ({"request": "CONNECT p:443 V", "scheme": "https", "host": "h"}, {"url": "p:443"}),
    (
        {"request": "OPTIONS * V", "scheme": "https", "host": "h"},
        {"url": "https://h/*"},
    ),
    ({"request_uri": "?x=1", "uri": "/b", "request_method": "PUT"}, {"url": "/b?x=1"}),
    ({"request": "GET /a?x=1#f V"}, {"url": "/a?x=1#f", "operation_name": "GET /a#f"}),
    ({"request": "GET /a? V"}, {"operation_name": "GET /a?"}),
    ({"request": "GET /a?x=%zz V"}, {"url": "/a?x=%zz"}),
    ({"request": "GET /%zz V"}, {"method": "GET", "url": None, "operation_name": None}),
    ({"request": "GET /a"}, {"method": None, "url": None}),
    ({"uri": "/b"}, {"method": None, "operation_name": "/b", "response_code": None}),
    (
        {"remote_addr": "-", "http_x_forwarded_for": "203.0.113.7"},
        {"client_ip": "-", "properties": {}},
    ),
    (
        {"http_x_forwarded_for": "203.0.113.7, 10.1.1.1"},
        {"client_ip": "203.0.113.7, 10.1.1.1"},
    ),
    ({"remote_user": "-", "status": "OK"}, {"auth_user": None, "response_code": "OK"}),
    (
        {
            "body_bytes_sent": "512",
            "bytes_sent": "-",
            "upstream_response_time": "0.1, 0.2",
        },
        {
            "measurements": {"body_bytes_sent": 512},
            "properties": {"upstream_response_time": "0.1, 0.2"},
        },
    ),
    (
        {"http_referer": "", "args": "-", "port": "80"},
        {"properties": {"http_referer": "", "port": "80"}},
    ),
]


def parse_cases(spark, cases, lenient):
    """Parse one line per case, using a template that contains only that case's variables."""
    lines = [
        (str(n), n, None, "|".join(variables.values()))
        for n, variables in enumerate(cases)
    ]
    sources = [
        (str(n), "access", "$" + "|$".join(variables))
        for n, variables in enumerate(cases)
    ]
    return parse_by_source_template(
        spark.createDataFrame(lines, LINE_SCHEMA),
        spark.createDataFrame(sources, "source string, kind string, log_format string"),
        lenient=lenient,
    )


def test_columns_are_derived_from_available_template_variables(spark):
    parsed = parse_cases(spark, [variables for variables, _ in CASES], lenient=True)
    rows = [dict(zip(parsed.columns, row)) for row in collect_rows(parsed)]
    assert len(rows) == len(CASES)
    for row in rows:
        variables, expected = CASES[row["seq"]]
        assert {name: row[name] for name in expected} == expected, variables


def test_reject_reason_is_first_failed_validation(spark):
    cases = {
        "name": {"request": "-", "msec": "-"},
        "timestamp": {"uri": "/", "msec": "-", "request_time": "-"},
        "duration": {"uri": "/", "msec": "1", "request_time": "-"},
        "status": {"uri": "/", "msec": "1"},
        "method": {"uri": "/", "msec": "1", "status": "-"},
        None: {"request": GET, "msec": "1", "status": "-"},
    }
    assert collect_column(
        parse_cases(spark, cases.values(), lenient=False), "reason"
    ) == list(cases)


def test_lenient_mode_rejects_unmatched_lines_and_drop_query_preserves_referer(spark):
    lines = lines_of(spark, [f'a - - [-] "{GET}" 200 1 "/r?secret=1" "-"', "garbage"])
    parsed = parse_requests(
        lines, lenient=True, drop_query=True, columns=("url", "http_referer")
    )
    assert collect_column(parsed, "reason") == [None, "no_match"]
    assert collect_rows(parsed.filter("seq = 0").select("url", "http_referer")) == [
        ("/a", "/r?secret=1")
    ]


def explain_plan(df, capsys, mode):
    df.explain(mode)
    return capsys.readouterr().out


def max_codegen_method_size(df, capsys):
    return max(
        map(
            int,
            re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, capsys, "codegen")),
        )
    )


def test_parsing_avoids_shuffles_and_python_udfs_and_allows_predicate_pushdown(
    spark, data, capsys
):
    requests = to_requests(read_table(spark, data.path, "access_lines"), EXAMPLE)
    filtered = requests.filter(
        (requests.ts > timestamp_at(0))
        & (requests.start_time > timestamp_at(0))
        & (requests.url != "")
    )
    plan = explain_plan(filtered, capsys, "formatted")
    assert not re.search("Exchange|Python|Arrow", plan)
    assert re.search(r"PushedFilters: .*GreaterThan\(ts", plan)
    assert plan.count("dd/MMM/yyyy") == 1


@pytest.mark.parametrize("template", [EXAMPLE, PROXY_FORMAT], ids=["example", "proxy"])
@pytest.mark.parametrize(
    "columns", [FLAT_COLUMNS, REQUEST_COLUMNS], ids=["flat", "whole"]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, data, capsys, template, columns
):
    requests = to_requests(
        read_table(spark, data.path, "access_lines"), template, columns=columns
    )
    assert max_codegen_method_size(requests, capsys) < 8000


def test_fleet_codegen_methods_stay_below_jit_size_limit(spark, data, capsys):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    lines, sources = (
        read_table(session, data.path, name) for name in ("fleet_lines", "log_sources")
    )
    long_template_sources = sources.withColumn("log_format", F.lit("$v " * 40))
    assert (
        max_codegen_method_size(
            parse_by_source_template(lines, long_template_sources), capsys
        )
        < 8000
    )
