"""Helpers for building small test DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logloom.sources.tables import LINE_SCHEMA

START = datetime(2024, 2, 26, tzinfo=UTC)


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after the start of the test week."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def lines_of(
    spark: SparkSession, texts: Iterable[str], source: str = "web/access"
) -> DataFrame:
    """Build a line DataFrame, using each text's 0-based index as ``seq`` and as the ``ts`` offset in seconds."""
    rows = [(source, seq, timestamp_at(seq), text) for seq, text in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def make_access_line(
    second: float = 0, target: str = "/", status: int = 200, client: str = "c"
) -> str:
    """Build a synthetic access log line in the default format."""
    time_local = f"{timestamp_at(second):%d/%b/%Y:%H:%M:%S %z}"
    return f'{client} - - [{time_local}] "GET {target} HTTP/1.1" {status} 5 "-" "agent"'


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC and maps as dicts."""
    columns = [
        column.to_pylist(maps_as_pydicts="strict") for column in df.toArrow().columns
    ]
    return [tuple(map(_to_utc, row)) for row in zip(*columns)]


def collect_column(df: DataFrame, name: str) -> list:
    """Collect one column's values, ordered by ``seq``."""
    return [
        value
        for _, value in sorted(
            collect_rows(df.select("seq", name)), key=lambda row: row[0]
        )
    ]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match ``expected``, including duplicates, ignoring order and float rounding."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(
        (tuple(map(_to_utc, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        )
        assert rows_match, f"got    {actual_row!r:.900}\nwanted {expected_row!r:.900}"
    assert len(actual_rows) == len(expected_rows)


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute the DataFrame and return the column names and row count written by each shuffle."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((list(node.schema().fieldNames()), records_written))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return shuffles


def read_files_recursively(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def group_by_key(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | dict)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
