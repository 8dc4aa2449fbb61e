import re
import socket
import string
from random import Random

import pytest
from pyspark.sql import functions as F

from logloom.functions.patterns import java_pattern
from logloom.operators.context import Context, with_context
from logloom.operators.multiline import join_multiline_entries
from logloom.operators.traces import LineFilter, filter_lines, severity_level
from logloom.session import clone_session
from logloom.sources.tables import LINE_SCHEMA
from tests.support.compare import (
    assert_rows,
    timestamp_at,
    collect_column,
    lines_of,
    collect_rows,
    collect_shuffle_metrics,
)

LINES = ["error: disk 7", "error: healthcheck", "info: ok\r", "", "a\rB"]


@pytest.mark.parametrize(
    "include, exclude, kept",
    [
        ([], [], [0, 1, 2, 3, 4]),
        (["^error", "ok$"], [], [0, 1, 2]),
        ([], ["health"], [0, 2, 3, 4]),
        (["^error"], ["health"], [0]),
        (["disk|ok"], [], [0, 2]),
        (["a.B", "^$"], [], [3, 4]),
        (["(?i)DISK", "b"], [], [0]),
        (["[[:digit:][:upper:]]$"], [], [0, 4]),
        (["^[^[:space:]]*$"], [], [3]),
        (["(?P<level_name>info):"], [], [2]),
    ],
)
def test_include_and_exclude_filters(spark, include, exclude, kept):
    filtered = filter_lines(lines_of(spark, LINES), include, exclude)
    assert collect_column(filtered, "line") == [LINES[index] for index in kept]


def test_posix_classes_match_only_their_ascii_characters(spark):
    classes = {
        "alnum": string.ascii_letters + string.digits,
        "alpha": string.ascii_letters,
        "ascii": map(chr, range(128)),
        "blank": " \t",
        "cntrl": map(chr, [*range(32), 127]),
        "digit": string.digits,
        "graph": map(chr, range(33, 127)),
        "lower": string.ascii_lowercase,
        "print": map(chr, range(32, 127)),
        "punct": string.punctuation,
        "space": string.whitespace,
        "upper": string.ascii_uppercase,
        "word": string.ascii_letters + string.digits + "_",
        "xdigit": string.hexdigits,
    }
    characters = {*map(chr, range(256)), "٣"}
    expected = {f"[[:{name}:]]": set(members) for name, members in classes.items()}
    expected |= {
        pattern.replace("[:", "[:^"): characters - members
        for pattern, members in expected.items()
    }
    text = F.lit("".join(characters))
    matches = spark.range(1).select(
        *(F.regexp_extract_all(text, java_pattern(F.lit(p)), 0) for p in expected)
    )
    assert dict(zip(expected, map(set, matches.first()))) == expected


def test_case_insensitive_matching_is_unicode_aware_and_opt_in(spark):
    filtered = filter_lines(
        lines_of(spark, ["ÉCHEC", "STRASSE", "ΟΔΟΣ"]), ["(?i)échec|straße", "οδος"]
    )
    assert collect_column(filtered, "line") == ["ÉCHEC"]


@pytest.mark.parametrize("pattern", ["[[:letters:]]", "[a[:digit:][:^letters:]]"])
def test_unknown_posix_class_is_rejected(spark, pattern):
    with pytest.raises(ValueError, match="not a valid regular expression"):
        LineFilter([pattern]).check(spark)


def test_invalid_pattern_fails_fast(spark):
    with pytest.raises(ValueError, match="not a valid regular expression"):
        filter_lines(lines_of(spark, []), exclude=["ok", "[a-"])
    with pytest.raises(TypeError):
        LineFilter(include="error")


def test_severity_names():
    assert [severity_level(name) for name in ("WARN", "crit", "Info")] == [
        "Warning",
        "Critical",
        "Information",
    ]
    for name in ("debug", "", " warn"):
        with pytest.raises(ValueError, match="unknown severity"):
            severity_level(name)


@pytest.mark.parametrize("blocks", [1, 7, 60])
def test_multiline_entry_can_span_any_number_of_blocks(spark, blocks):
    entries = [
        [" stray"] * 20,
        ["alone"],
        ["failure", *["\tat x", ""] * 25],
        ["last", "  end"],
    ]
    lines = lines_of(spark, [line + "\r" for entry in entries for line in entry])
    joined = join_multiline_entries(lines.union(lines), blocks=blocks)
    expected = [
        (seq, timestamp_at(seq), len(e), "\n".join(e))
        for seq, e in zip([0, 20, 21, 72], entries)
    ]
    assert_rows(joined.drop("source"), expected)


def test_multiline_join_deduplicates_above_sort_aggregation_fallback_threshold(spark):
    lines = lines_of(spark, ["failure", " at x"] * 300)
    joined = join_multiline_entries(lines.union(lines), blocks=1)
    assert_rows(joined.select("line_count", "message"), [(2, "failure\n at x")] * 300)


def test_multiline_join_shuffles_start_lines_once_and_continuations_twice_without_broadcast(
    spark,
):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries = join_multiline_entries(
        lines_of(session, ["ok", "ok", "failure", "\tat x"] * 25), blocks=7
    )
    assert (
        sum(
            row_count
            for columns, row_count in collect_shuffle_metrics(entries)
            if "text" in columns
        )
        == 75 + 2 * 25
    )


@pytest.mark.parametrize("blocks", [1, 5])
def test_multiline_join_handles_null_keys_null_text_and_duplicate_keys(spark, blocks):
    rows = [
        (None, 0, timestamp_at(0), "no source"),
        (None, 1, timestamp_at(1), " no source"),
        ("a", None, timestamp_at(0), "no seq"),
        ("a", None, timestamp_at(0), " no seq"),
        ("a", 0, timestamp_at(0), None),
        ("a", 2, None, "failure"),
        ("a", 3, timestamp_at(3), None),
        ("a", 4, timestamp_at(4), " at x\r\n"),
        ("a", 4, timestamp_at(4), " at x"),
        ("a", 5, timestamp_at(5), " at y"),
        ("a", 5, timestamp_at(6), " at y"),
        ("b", 1, timestamp_at(1), "one"),
        ("b", 1, timestamp_at(1), " other"),
        ("b", 2, timestamp_at(2), ""),
    ]
    lines = spark.createDataFrame(rows * 2, LINE_SCHEMA)
    expected = [
        ("a", 0, timestamp_at(0), 1, ""),
        ("a", 2, None, 5, "failure\n at x\n at y\n at y"),
        ("b", 1, timestamp_at(1), 3, " other\none\n"),
    ]
    assert_rows(join_multiline_entries(lines, blocks=blocks), expected)
    assert_rows(join_multiline_entries(lines.limit(0), blocks=blocks), [])


def test_context_requires_destination_key_and_well_formed_properties():
    with pytest.raises(ValueError, match="destination key"):
        Context("")
    with pytest.raises(ValueError, match="name=value"):
        Context("key", custom_properties=["a"])


def test_context_defaults_to_hostname_and_record_properties_take_precedence(spark):
    records = spark.createDataFrame([({"own": ""},)], "properties map<string, string>")
    context = Context(
        "key", "web", custom_properties=["a=1", "a=b=c", "=x", "empty=", "own=custom"]
    )
    properties = {"own": "", "a": "b=c", "": "x", "empty": ""}
    assert collect_rows(with_context(records, context)) == [
        (properties, "key", "web", socket.gethostname())
    ]
