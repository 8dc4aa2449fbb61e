import re
import string
from collections import Counter

import pytest

from logloom.plans import tracing
from tests.support import rules
from tests.support.compare import assert_rows, group_by_key, collect_rows
from tests.support.warehouse import deduplicate_lines, select_fields

PROBLEM_PATTERNS = ("ERROR|FATAL", "(?i)timeout", r"\[(error|crit)\]")
NOISE_PATTERNS = ("health", " DEBUG ")
ROUTES = {
    "Critical": r" FATAL |\[(crit|alert|emerg)\]",
    "Error": r" ERROR |\[error\]",
    "Warning": r" WARN |\[warn\]|timeout",
    "Information": r" INFO |\[(info|notice)\]",
    "Verbose": " DEBUG ",
}


@pytest.fixture
def lines(data):
    return data.table("trace_lines")


@pytest.mark.parametrize(
    "query, include, exclude",
    [
        (tracing.problem_lines, PROBLEM_PATTERNS, ()),
        (tracing.lines_without_noise, (), NOISE_PATTERNS),
        (tracing.problem_lines_without_noise, PROBLEM_PATTERNS, NOISE_PATTERNS),
    ],
)
def test_filters(result, data, lines, query, include, exclude):
    retained = [row for row in lines if rules.keeps(row.line, include, exclude)]
    assert_rows(result(query), select_fields(retained, "ts line"))


@pytest.mark.parametrize(
    "query, include, severity",
    [
        (tracing.line_traces, (), "Information"),
        (tracing.problem_traces, PROBLEM_PATTERNS, "Error"),
    ],
)
def test_one_trace_per_line(result, data, lines, query, include, severity):
    expected = [
        (row.source, row.seq, row.ts, rules.strip_line_ending(row.line), 1, severity)
        for row in lines
        if rules.keeps(row.line, include)
    ]
    assert_rows(result(query), expected)


def test_trace_roles(result, data, lines):
    expected = [
        (row.source, row.seq, "site-key", *[data.hostname(row.source)] * 2)
        for row in lines
    ]
    assert_rows(result(tracing.trace_roles), expected)


def test_batched_traces(result, data, lines):
    expected = [
        (b.source, b.start, b.message, b.count, "Information")
        for b in rules.batches(lines, 10)
    ]
    assert_rows(result(tracing.batched_traces), expected)


def test_routed_traces(result, data, lines):
    expected = [
        (row.source, row.seq, severity, row.ts, rules.strip_line_ending(row.line))
        for row in lines
        for severity, pattern in ROUTES.items()
        if rules.keeps(row.line, [pattern])
    ]
    assert_rows(result(tracing.routed_traces), expected)


def test_fleet_traces(result, data):
    expected = [
        (t.source, t.seq, t.start, t.message, t.count, config.severity, *config.context)
        for t in data.fleet_traces
        if (config := data.settings[t.source])
    ]
    assert_rows(result(tracing.fleet_traces), expected)


def test_stats_metrics(result, data, lines):
    expected = []
    for row in lines:
        tokens = [
            token
            for token in rules.strip_line_ending(row.line)
            .partition(" STATS ")[2]
            .split(" ")
            if token
        ]
        matches = [re.fullmatch("([a-z_]+)=(-?[0-9]{1,18})", token) for token in tokens]
        if all(matches):
            indexed_matches = enumerate(matches, start=1)
            expected += [
                (row.source, row.seq, position, m[1], int(m[2]), None)
                for position, m in indexed_matches
            ]
        else:
            expected.append((row.source, row.seq, None, None, None, "bad_token"))
    assert_rows(result(tracing.stats_metrics), expected)


def test_multiline_entries(result, data, lines):
    entries = []
    for row in sorted(deduplicate_lines(lines), key=lambda row: (row.source, row.seq)):
        is_continuation = rules.strip_line_ending(row.line)[:1] in ("", " ", "\t")
        if not (is_continuation and entries and entries[-1][0].source == row.source):
            entries.append([])
        entries[-1].append(row)
    expected = [
        (
            rows[0].source,
            rows[0].seq,
            rows[0].ts,
            len(rows),
            "\n".join(rules.strip_line_ending(r.line) for r in rows),
        )
        for rows in entries
    ]
    assert_rows(result(tracing.multiline_entries), expected)


def test_message_patterns(result, data, lines):
    expected = []
    for pattern, rows in group_by_key(
        deduplicate_lines(lines), lambda row: rules.pattern(row.line)
    ).items():
        times = [row.ts for row in rows if row.ts]
        time_range = min(times, default=None), max(times, default=None)
        example = min(rules.strip_line_ending(row.line) for row in rows)
        expected.append(
            (
                pattern,
                len(rows),
                len({row.source for row in rows}),
                *time_range,
                example,
            )
        )
    assert_rows(result(tracing.message_patterns), expected)


def test_pattern_spikes(result, data, lines):
    counts = Counter(
        (rules.pattern(row.line), row.ts.date())
        for row in deduplicate_lines(lines)
        if row.ts
    )
    first_day = min((day for _, day in counts), default=None)
    expected = []
    for (pattern, day), count in counts.items():
        elapsed_days = (day - first_day).days
        if count < 5 or not elapsed_days:
            continue
        prior_count = sum(
            n
            for (other_pattern, other_day), n in counts.items()
            if other_pattern == pattern and other_day < day
        )
        if count * elapsed_days >= 3 * prior_count:
            expected.append(
                (pattern, day, count, prior_count / elapsed_days, prior_count == 0)
            )
    assert_rows(result(tracing.pattern_spikes), expected)


def test_mined_templates_and_parameters_reconstruct_every_line(result, data, lines):
    reconstructed = []
    for source, seq, _, template, parameters in collect_rows(
        result(tracing.mined_templates)
    ):
        values = iter(parameters.split(" "))
        tokens = [
            next(values) if token == "<*>" else token
            for token in template.split(" ")
            if token
        ]
        reconstructed.append((source, seq, tokens))
    expected = [
        (r.source, r.seq, re.findall(r"\S+", r.line, re.ASCII))
        for r in deduplicate_lines(lines)
    ]
    assert sorted(reconstructed) == sorted(expected)


def test_mined_templates_preserve_constant_tokens(spark, sample_root):
    templates_df = tracing.mined_templates(spark, str(sample_root / "sf0.1"))
    stats_count_expr = "count_if(array_contains(split({}, ' '), 'STATS'))".format
    agg_exprs = (
        stats_count_expr("template"),
        stats_count_expr("parameters"),
        "count(DISTINCT template) / count(*)",
    )
    constant_count, parameter_count, templates_per_line = templates_df.selectExpr(
        *agg_exprs
    ).first()
    assert parameter_count <= 0.01 * constant_count and templates_per_line < 0.05


def test_search_hits(result, data):
    search_pattern = re.compile(
        f"(?i:überschritten|jünkes|naïve)|depth[{re.escape(string.punctuation)}]{{2}}| rt=[^0-9]"
    )
    expected = []
    for log_type in ("access", "proxy", "fleet", "trace", "audit"):
        for source, rows in group_by_key(
            deduplicate_lines(data.table(f"{log_type}_lines")), lambda row: row.source
        ).items():
            rows.sort(key=lambda row: row.seq)
            hits = [
                bool(search_pattern.search(rules.strip_line_ending(row.line)))
                for row in rows
            ]
            expected += [
                (log_type, source, row.seq, hits[i], row.line)
                for i, row in enumerate(rows)
                if any(hits[max(i - 2, 0) : i + 3])
            ]
    assert expected
    assert_rows(result(tracing.search_hits), expected)
