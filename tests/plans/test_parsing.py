import re

import pytest

from logloom.operators.requests import FLAT_COLUMNS
from logloom.operators.templates import AUDIT_FORMAT
from logloom.plans import parsing
from tests.support import rules
from tests.support.compare import assert_rows
from tests.support.warehouse import deduplicate_lines, select_fields


def flatten_map_entries(rows, field_name):
    return [
        (row.source, row.seq, *entry)
        for row in rows
        for entry in getattr(row, field_name).items()
    ]


def test_trimmed_lines(result, data):
    expected = [
        (row.source, row.seq, rules.strip_line_ending(row.line))
        for row in data.table("trace_lines")
    ]
    assert_rows(result(parsing.trimmed_lines), expected)


@pytest.mark.parametrize(
    "query, table, escape",
    [
        (parsing.decoded_access_lines, "access_lines", rules.SERVER_ESCAPE),
        (parsing.decoded_audit_lines, "audit_lines", rules.C_ESCAPE),
    ],
    ids=["access", "audit"],
)
def test_decoded_lines(result, data, query, table, escape):
    expected = [
        (
            row.source,
            row.seq,
            rules.decode(row.line, escape),
            len(escape.findall(row.line)),
        )
        for row in data.table(table)
    ]
    assert_rows(result(query), expected)


def test_matching_access_lines(result, data):
    assert_rows(
        result(parsing.matching_access_lines), select_fields(data.lenient, "ts line")
    )


def test_access_fields(result, data):
    expected = [(row.source, row.seq, *row.fields.values()) for row in data.lenient]
    assert_rows(result(parsing.access_fields), expected)


def test_proxy_fields(result, data):
    expected = [(row.source, row.seq, *row.fields.values()) for row in data.proxy]
    assert_rows(result(parsing.proxy_fields), expected)


def test_audit_fields(result, data):
    expected = []
    for row in data.table("audit_lines"):
        fields = rules.cut(row.line, AUDIT_FORMAT, r"\$(\d)", rules.C_ESCAPE)
        values = fields.values() if fields else [None] * 5
        expected.append((row.source, row.seq, fields is not None, *values))
    assert_rows(result(parsing.audit_fields), expected)


def test_fleet_field_pairs(result, data):
    assert_rows(
        result(parsing.fleet_field_pairs),
        flatten_map_entries(data.fleet_matching, "fields"),
    )


def test_proxy_request_times(result, data):
    expected = select_fields(data.proxy, "time_variable start_time duration_us")
    assert_rows(result(parsing.proxy_request_times), expected)


def test_proxy_request_properties(result, data):
    assert_rows(
        result(parsing.proxy_request_properties),
        flatten_map_entries(data.proxy, "properties"),
    )


def test_proxy_dependency_calls(result, data):
    expected = []
    for row in deduplicate_lines(data.proxy):
        targets, codes, durations = (
            dict(enumerate(re.split(", | : ", row.fields[f"upstream_{name}"]), start=1))
            for name in ("addr", "status", "response_time")
        )
        if row.fields["upstream_addr"] in ("", "-"):
            continue
        for attempt, target in targets.items():
            code = None if codes.get(attempt) in ("", "-") else codes.get(attempt)
            call = (
                target,
                code,
                rules.parse_duration_us(durations.get(attempt)),
                attempt == len(targets),
            )
            expected.append(
                (row.source, row.seq, attempt, row.fields["request_id"], *call)
            )
    assert_rows(result(parsing.proxy_dependency_calls), expected)


@pytest.mark.parametrize(
    "query, columns",
    [
        (parsing.fleet_durations, "duration_us"),
        (parsing.fleet_response_codes, "response_code"),
        (parsing.fleet_methods, "method"),
        (parsing.fleet_urls, "url"),
        (parsing.fleet_operation_names, "method url_no_query operation_name"),
        (parsing.fleet_clients_and_users, "client_ip auth_user"),
        (parsing.lenient_fleet_requests, FLAT_COLUMNS),
    ],
)
def test_fleet_request_columns(result, data, query, columns):
    assert_rows(result(query), select_fields(data.fleet_matching, columns))


def test_fleet_measurements(result, data):
    expected = flatten_map_entries(data.fleet_matching, "measurements")
    assert_rows(result(parsing.fleet_measurements), expected)
