import re
import zlib
from datetime import UTC, date, datetime

from logloom.operators.requests import CORE_COLUMNS, FLAT_COLUMNS
from logloom.operators.templates import COMBINED, RECOMMENDED
from logloom.plans import loading
from tests.support import rules
from tests.support.compare import assert_rows, group_by_key
from tests.support.warehouse import deduplicate_lines, parse_row, select_fields


def read_day(row):
    return row.ts.date().isoformat() if row.ts else "undated"


def error_lines(data):
    return [row for row in data.table("trace_lines") if row.source.endswith("/error")]


def site_context(data, row):
    return "site-key", "nginx", data.hostname(row.source)


def test_checked_sources(result, data):
    expected = [
        (
            config.source,
            config.problem,
            config.role_name,
            config.role_instance,
            config.severity,
        )
        for config in data.settings.values()
    ]
    assert_rows(result(loading.checked_sources), expected)


def test_access_requests(result, data):
    assert_rows(
        result(loading.access_requests), select_fields(data.accepted, FLAT_COLUMNS)
    )


def test_lenient_access_requests(result, data):
    assert_rows(
        result(loading.lenient_access_requests),
        select_fields(data.lenient, FLAT_COLUMNS),
    )


def test_rejected_access_lines(result, data):
    expected = select_fields(
        [row for row in data.access if row.reason], "ts line reason"
    )
    assert_rows(result(loading.rejected_access_lines), expected)


def test_rejected_fleet_lines(result, data):
    expected = select_fields(
        [row for row in data.fleet if row.reason], "ts line reason"
    )
    assert_rows(result(loading.rejected_fleet_lines), expected)


def test_replayed_rejects(result, data):
    expected = []
    for row in deduplicate_lines(row for row in data.access if row.reason):
        strict_parses = {
            "recommended": parse_row(row, RECOMMENDED),
            "combined": parse_row(row, COMBINED),
        }
        valid_parses = [
            (name, parsed)
            for name, parsed in strict_parses.items()
            if parsed.reason is None
        ]
        valid_parses += [("lenient", row)] if row.fields else []
        results = [
            (name, parsed.start_time, parsed.operation_name, parsed.response_code)
            for name, parsed in valid_parses
        ]
        expected.append(
            (
                row.source,
                row.seq,
                row.reason,
                *[*results, ("dead", None, None, None)][0],
            )
        )
    assert_rows(result(loading.replayed_rejects), expected)


def test_fleet_requests(result, data):
    requests = data.fleet_requests
    expected = [
        (*fields, *row.setting.context)
        for fields, row in zip(select_fields(requests, CORE_COLUMNS), requests)
    ]
    assert_rows(result(loading.fleet_requests), expected)


def test_fleet_request_properties(result, data):
    expected = [
        (
            row.source,
            row.seq,
            name,
            value,
            "line" if name in row.properties else "custom",
        )
        for row in data.fleet_requests
        for name, value in (row.setting.custom | row.properties).items()
    ]
    assert_rows(result(loading.fleet_request_properties), expected)


def test_web_server_telemetry(result, data):
    requests = [
        (
            "request",
            r.start_time.date(),
            r.start_time,
            r.source,
            r.operation_name,
            r.response_code,
        )
        + (r.duration_us, None, None, *site_context(data, r))
        for r in data.accepted
    ]
    traces = [
        (
            "trace",
            b.start.date(),
            b.start,
            b.source,
            None,
            None,
            None,
            b.message,
            "Information",
        )
        + site_context(data, b)
        for b in rules.batches(error_lines(data), 10)
    ]
    assert_rows(result(loading.web_server_telemetry), requests + traces)


def test_web_server_timeline(result, data):
    requests = [
        (
            "request",
            r.source,
            r.seq,
            r.start_time,
            r.operation_name,
            r.response_code,
            None,
        )
        + site_context(data, r)
        for r in data.accepted
    ]
    traces = [
        (
            "trace",
            r.source,
            r.seq,
            r.ts,
            None,
            None,
            rules.strip_line_ending(r.line),
            *site_context(data, r),
        )
        for r in error_lines(data)
    ]
    assert_rows(result(loading.web_server_timeline), requests + traces)


def test_text_archive_totals(result, data):
    expected = []
    for log_type in ("access", "trace"):
        for day, rows in group_by_key(
            data.table(f"{log_type}_lines"), read_day
        ).items():
            lines = [row.line.encode() for row in rows]
            total_bytes = sum(len(line) + 1 for line in lines)
            expected.append(
                (log_type, day, len(lines), total_bytes, sum(map(zlib.crc32, lines)))
            )
    assert_rows(result(loading.text_archive_totals), expected)


def test_forwarded_requests(result, data):
    delivered = result(loading.forwarded_requests)
    values = select_fields(
        data.requests, "start_time url duration_us response_code http_user_agent"
    )
    expected = [(f"{source}:{seq}", "site-key", *rest) for source, seq, *rest in values]
    assert_rows(
        delivered.filter("batch_records BETWEEN 1 AND 500").drop("batch_records"),
        expected,
    )


def test_merged_requests(result, data):
    stored = {
        row[:2]: ("kept", *row[2:])
        for row in select_fields(data.records, ("stored_at", *FLAT_COLUMNS))
    }
    load_time = datetime(2024, 3, 4, tzinfo=UTC)
    incoming = {
        row[:2]: ("updated" if row[:2] in stored else "inserted", load_time, *row[2:])
        for row in select_fields(data.requests, FLAT_COLUMNS)
    }
    expected = [key + values for key, values in (stored | incoming).items()]
    assert_rows(result(loading.merged_requests), expected)


def test_merged_requests_avoids_broadcast_join(spark, data, capsys):
    loading.merged_requests(spark, data.path).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_backfilled_requests(result, data):
    backfill_days = ("2024-02-28", "2024-02-29")
    rows = [row for row in data.accepted if read_day(row) not in backfill_days]
    rows += [row for row in data.lenient if read_day(row) in backfill_days]
    values = select_fields(rows, "start_time url duration_us response_code")
    expected = [(read_day(row), *fields) for row, fields in zip(rows, values)]
    assert_rows(result(loading.backfilled_requests), expected)


def test_compacted_store(result, data):
    versions = group_by_key(
        data.table("stored_requests"), lambda row: (row.source, row.seq)
    )
    expected = []
    for day, records in group_by_key(
        data.records, lambda r: (r.start_time or r.stored_at).date()
    ).items():
        retained = records if day >= date(2024, 2, 15) else []
        version_count = sum(len(versions[row.source, row.seq]) for row in records)
        authenticated_count = sum(row.auth_user is not None for row in retained)
        expected.append(
            (day, version_count, len(records), len(retained), authenticated_count)
        )
    assert_rows(result(loading.compacted_store), expected)


def test_rows_after_erasure(result, data):
    def format_day(ts):
        return ts.date().isoformat() if ts else "undated"

    erased_ips = {
        row.client_ip for row in data.table("client_labels") if row.is_bot is None
    }
    stored = data.table("stored_requests")
    erased_keys = {
        (row.source, row.seq) for row in stored if row.client_ip in erased_ips
    }
    requests = [
        ("requests", format_day(row.stored_at), row.source, row.seq, row.url)
        for row in stored
        if (row.source, row.seq) not in erased_keys
    ]
    raw_lines = [
        ("raw", format_day(row.ts), row.source, row.seq, row.line)
        for row in data.table("access_lines")
        if erased_ips.isdisjoint(re.split("[^A-Za-z0-9.:]", row.line))
    ]
    assert_rows(result(loading.rows_after_erasure), requests + raw_lines)
