import re
from collections import Counter
from datetime import timedelta

from logloom.operators.templates import COMBINED, EXAMPLE, RECOMMENDED
from logloom.plans import monitoring
from logloom.sources.tables import LINE_TABLES
from tests.support import rules
from tests.support.compare import assert_rows, group_by_key
from tests.support.warehouse import deduplicate_lines


def test_dropped_per_minute(result, data):
    dropped_by_cause = {
        "rejected": [row for row in data.access if row.reason],
        "filtered": [
            r
            for r in data.table("trace_lines")
            if "health" in r.line or " DEBUG " in r.line
        ],
    }
    expected = []
    for cause, dropped in dropped_by_cause.items():
        by_source_minute = group_by_key(
            (r for r in dropped if r.ts),
            lambda r: (r.source, rules.floor_time(r.ts, 1)),
        )
        for key, rows in by_source_minute.items():
            expected.append(
                (cause, *key, len(rows), sum(len(r.line.encode()) + 1 for r in rows))
            )
    assert_rows(result(monitoring.dropped_per_minute), expected)


def test_ingest_reconciliation(result, data):
    expected = []
    for source, rows in group_by_key(data.access, lambda row: row.source).items():
        lines = sorted(deduplicate_lines(rows), key=lambda row: row.seq)
        reasons = Counter(row.reason for row in lines)
        counts = [
            reasons[reason]
            for reason in (None, "no_match", "name", "timestamp", "duration")
        ]
        times = [row.ts for row in lines if row.ts]
        out_of_order_count = sum(ts < max(times[: i + 1]) for i, ts in enumerate(times))
        quality_metrics = (
            1 - reasons[None] / len(lines),
            len(lines) - len(times),
            out_of_order_count,
        )
        expected.append(
            (source, len(rows), len(rows) - len(lines), *counts, *quality_metrics)
        )
    assert_rows(result(monitoring.ingest_reconciliation), expected)


def test_format_drift(result, data):
    def matches_format(row, template):
        request = rules.parse_request(row.line, template)
        return request.reason is None and bool(
            re.fullmatch("[0-9]{3}", request.response_code)
        )

    timestamped_rows = [row for row in deduplicate_lines(data.access) if row.ts]
    expected = []
    for key, rows in group_by_key(
        timestamped_rows, lambda row: (row.source, row.ts.date())
    ).items():
        counts = [
            sum(matches_format(row, t) for row in rows)
            for t in (EXAMPLE, RECOMMENDED, COMBINED)
        ]
        best_format = (
            ["EXAMPLE", "RECOMMENDED", "COMBINED"][counts.index(max(counts))]
            if any(counts)
            else None
        )
        expected.append(
            (
                *key,
                len(rows),
                *counts,
                best_format,
                best_format not in (None, "EXAMPLE"),
            )
        )
    assert_rows(result(monitoring.format_drift), expected)


def test_ingest_lag(result, data):
    timestamped_rows = [
        row for row in deduplicate_lines(data.lenient) if row.ts and row.logged_time
    ]
    expected = []
    for source, rows in group_by_key(timestamped_rows, lambda row: row.source).items():
        lags = [(row.ts - row.logged_time) // rules.MICROSECOND for row in rows]
        quantiles = (
            min(lags),
            rules.exact_quantile(lags, "0.5"),
            rules.exact_quantile(lags, "0.99"),
            max(lags),
        )
        late_count = sum(lag > 60_000_000 for lag in lags)
        early_count = sum(lag < 0 for lag in lags)
        expected.append((source, len(lags), *quantiles, late_count, early_count))
    assert_rows(result(monitoring.ingest_lag), expected)


def test_silent_sources(result, data):
    events = {
        (row.source, row.ts)
        for name in LINE_TABLES
        for row in data.table(name)
        if row.ts
    }
    events |= {(row.source, row.modified_at) for row in data.table("log_segments")}
    all_times = sorted(ts for _, ts in events)
    by_source = group_by_key(events, lambda event: event[0])
    inactive_periods = []
    for source in data.settings if events else ():
        times = sorted(ts for _, ts in by_source.get(source, []))
        if not times:
            inactive_periods.append((source, all_times[0], all_times[-1], "never"))
            continue
        gaps = [(start, end, "gap") for start, end in zip(times, times[1:])]
        gaps.append((times[-1], all_times[-1], "stopped"))
        inactive_periods += [
            (source, start, end, kind)
            for start, end, kind in gaps
            if end - start > timedelta(hours=1)
        ]
    expected = [
        (source, start, end, (end - start) // rules.MICROSECOND, kind)
        for source, start, end, kind in inactive_periods
    ]
    assert_rows(result(monitoring.silent_sources), expected)


def test_duplicate_segments(result, data):
    segments = [row for row in data.table("log_segments") if row.content]
    expected = []
    for row in segments:
        candidates = [
            s
            for s in segments
            if s.source == row.source and s.content.startswith(row.content)
        ]
        canonical = min(candidates, key=lambda s: (-len(s.content), s.segment_id))
        if canonical is not row:
            relation = "copy" if canonical.content == row.content else "prefix"
            expected.append(
                (
                    row.segment_id,
                    row.source,
                    canonical.segment_id,
                    relation,
                    len(row.content),
                )
            )
    assert_rows(result(monitoring.duplicate_segments), expected)


def test_filter_rule_hits(result, data):
    by_source = group_by_key(data.table("trace_lines"), lambda row: row.source)
    expected = []
    for config in data.settings.values():
        if config.kind != "trace" or config.problem:
            continue
        lines = [row.line for row in by_source.get(config.source, [])]
        for rule_type, patterns in (
            ("include", set(config.include)),
            ("exclude", set(config.exclude)),
        ):
            for pattern in patterns:
                hits = [line for line in lines if rules.keeps(line, [pattern])]
                exclusive_count = sum(
                    rules.keeps(line, exclude=patterns - {pattern}) for line in hits
                )
                retained_count = sum(
                    rules.keeps(line, config.include, config.exclude) for line in hits
                )
                expected.append(
                    (
                        config.source,
                        rule_type,
                        pattern,
                        len(lines),
                        len(hits),
                        exclusive_count,
                        retained_count,
                    )
                )
    assert_rows(result(monitoring.filter_rule_hits), expected)


def test_destination_volume(result, data):
    records = [
        ("request", r.source, 1, len((r.url or "").encode()))
        for r in data.fleet_requests
    ]
    records += [
        ("trace", t.source, t.count, len(t.message.encode())) for t in data.fleet_traces
    ]
    totals = Counter()
    for _, source, _, size in records:
        totals[data.settings[source].destination_key] += size
    expected = []
    for key, rows in group_by_key(
        records, lambda r: (*data.settings[r[1]].context[:2], r[0])
    ).items():
        _, sources, line_counts, sizes = zip(*rows)
        share = sum(sizes) / totals[key[0]] if totals[key[0]] else None
        expected.append(
            (*key, len(set(sources)), len(rows), sum(line_counts), sum(sizes), share)
        )
    assert_rows(result(monitoring.destination_volume), expected)


def test_property_profile(result, data):
    entries = [
        (row.setting.destination_key, name, value)
        for row in deduplicate_lines(data.fleet_requests)
        for name, value in (row.setting.custom | row.properties).items()
    ]
    expected = []
    for key, rows in group_by_key(entries, lambda entry: entry[:2]).items():
        value_counts = Counter(value for _, _, value in rows)
        most_common = min(value_counts.items(), key=lambda entry: (-entry[1], entry[0]))
        expected.append(
            (
                *key,
                len(rows),
                len(value_counts),
                max(len(v.encode()) for v in value_counts),
                *most_common,
            )
        )
    assert_rows(result(monitoring.property_profile), expected)


def test_measurement_summary(result, data):
    samples = [
        (row.setting.role_name, name, rules.floor_time(row.start_time, 60), value)
        for row in deduplicate_lines(data.fleet_requests)
        for name, value in row.measurements.items()
        if row.start_time
    ]
    expected = []
    for key, rows in group_by_key(samples, lambda sample: sample[:3]).items():
        values = [sample[3] for sample in rows]
        expected.append((*key, len(values), sum(values), min(values), max(values)))
    assert_rows(result(monitoring.measurement_summary), expected)


def test_query_leak_audit(result, data):
    query_params = [
        (field, *param.partition("=")[::2], row.source, row.seq)
        for row in data.requests
        for field, url in (("url", row.url), ("referer", row.http_referer or ""))
        for param in url.partition("#")[0].partition("?")[2].split("&")
    ]
    expected = [
        (
            *key,
            len({r[3:] for r in rows}),
            len({r[2] for r in rows}),
            len({r[3] for r in rows}),
        )
        for key, rows in group_by_key(query_params, lambda param: param[:2]).items()
        if key[1]
    ]
    assert_rows(result(monitoring.query_leak_audit), expected)
