"""Column expressions that split a line into fields, using its template's literals as delimiters.

Trailing CRs and LFs are trimmed first. A field ends at the first occurrence of the next literal that
does not overlap an escape sequence; later occurrences are never tried. A leading literal is located
in the same way. A trailing variable consumes the rest of the line, and text after a trailing literal
is ignored. A line does not match if any literal is missing.

Parsing is a chain of plain substring searches that runs in generated code and never backtracks.
Literals are passed as columns, so they can vary by row. Search ``n`` looks for literal ``n`` in the
binary column ``_rest_<n>``; ``_field_<n>`` holds the bytes before the match, or all of them if not found.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import trim_eol
from logloom.operators.rows import Step
from logloom.operators.templates import Dialect

# Column holding the array of decoded fields, or null if the line doesn't match.
VALUES_COLUMN = "_values"

# Sentinel bytes that never occur in valid UTF-8, so no literal can match them: one masks escape
# sequences during the search, the other marks the end of the line.
_HIDDEN, _END = b"\xff", b"\xfe"

# Each search references the previous one twice, so limit nesting per projection to keep expressions small.
_SEARCHES_PER_STEP = 2

# Maximum number of fields that keeps a generated method within the JVM's size limit for compilation.
_FIELDS_PER_STAGE = 20


def end_of_line_marker() -> Column:
    """Return the sentinel literal that terminates a trailing variable."""
    return _raw_bytes(_END)


def build_parsing_stages(
    literals: Sequence[Column], dialect: Dialect
) -> list[list[Step]]:
    """Build the ``compute_once`` stages that parse ``line`` into :data:`VALUES_COLUMN`.

    :param literals: the leading literal, then the literal after each field. An empty literal matches
        immediately.
    """
    *leading_chunks, last_chunk = _chunk_range(
        range(1, len(literals)), _FIELDS_PER_STAGE
    ) or [range(0)]
    stages, array_columns = [], []
    for indices in leading_chunks:
        array_columns.append(f"_values_from_{indices[0]}")
        passthrough = {
            name: F.col(name)
            for name in ("_decoded", f"_rest_{indices[-1]}", f"_field_{indices[-1]}")
        }
        stages.append(
            [
                *_search_steps(literals, indices),
                {array_columns[-1]: _field_values(indices), **passthrough},
            ]
        )

    last_index = len(literals) - 1
    is_match = F.isnotnull("line") & (
        F.octet_length(f"_field_{last_index}") < F.length(f"_rest_{last_index}")
    )
    values = reduce(F.concat, [*array_columns, _field_values(last_chunk)])
    stages.append(
        [
            *_search_steps(literals, last_chunk),
            {VALUES_COLUMN: F.when(is_match, values)},
        ]
    )
    return [[*_initial_steps(literals[0], dialect), *stages[0]], *stages[1:]]


def _initial_steps(leading_literal: Column, dialect: Dialect) -> list[Step]:
    """Build the steps that decode the line and search for the leading literal.

    Two end markers are appended: one terminates a trailing variable, and the other is consumed only
    when a search fails.
    """
    line = trim_eol("line")
    end_markers = _raw_bytes(_END * 2)
    decoded = F.concat("_escaped.decoded", end_markers).cast("binary")
    rest = F.concat(F.coalesce("_escaped.masked", line, F.lit("")), end_markers).cast(
        "binary"
    )
    return [
        {"_escaped": _decode_and_mask(line, dialect)},
        {
            "_decoded": decoded,
            "_rest_0": rest,
            "_field_0": _substring_before(rest, leading_literal),
        },
    ]


def _search_steps(literals: Sequence[Column], indices: range) -> list[Step]:
    steps = []
    for chunk in _chunk_range(indices, _SEARCHES_PER_STEP):
        rest = F.col(f"_rest_{chunk[0] - 1}")
        field = F.col(f"_field_{chunk[0] - 1}")
        step = {}
        for index in chunk:
            rest = F.substr(
                rest, F.octet_length(field) + (F.octet_length(literals[index - 1]) + 1)
            )
            field = _substring_before(rest, literals[index])
            step |= {f"_rest_{index}": rest, f"_field_{index}": field}
        steps.append(step)
    return steps


def _substring_before(rest: Column, literal: Column) -> Column:
    return F.call_function("substring_index", rest.cast("string"), literal, F.lit(1))


def _field_values(indices: range) -> Column:
    """Return the fields as an array. For lines with escapes, read the same byte ranges from the decoded text."""

    def extract_value(index: int) -> Column:
        field_column = f"_field_{index}"
        offset_from_end = F.length(f"_rest_{index}")
        return F.coalesce(
            F.substr("_decoded", -offset_from_end, F.octet_length(field_column)).cast(
                "string"
            ),
            field_column,
        )

    return F.array(*map(extract_value, indices)).cast("array<string>")


def _decode_and_mask(line: Column, dialect: Dialect) -> Column:
    """Return a struct of the ``decoded`` line and a ``masked`` copy with the decoded escapes masked out.

    Both have the same byte length: literals are located in ``masked`` and fields are extracted from
    ``decoded``. The result is null for lines without escapes, which is the common case.
    """
    escape_pattern = f"(?:{dialect.escape})++"
    decoded_runs = F.transform(
        F.regexp_extract_all(line, F.lit(escape_pattern), 0),
        lambda text: dialect.decode(text),
    )
    segments = F.arrays_zip(
        F.split(line, escape_pattern).alias("plain"), decoded_runs.alias("run")
    )

    def join_segments(segments: Column) -> Column:
        def render_decoded(segment: Column) -> Column:
            return F.concat_ws("", segment["plain"], segment["run"])

        def render_masked(segment: Column) -> Column:
            mask = F.repeat(_raw_bytes(_HIDDEN), F.octet_length(segment["run"]))
            return F.concat_ws("", segment["plain"], mask)

        return F.struct(
            F.array_join(F.transform(segments, render_decoded), "").alias("decoded"),
            F.array_join(F.transform(segments, render_masked), "").alias("masked"),
        )

    # Transform a single-element array so that the segments are decoded once and reused for both strings.
    decoded_and_masked = F.transform(F.array(segments), join_segments)[0]
    return F.when(F.col("line").contains(dialect.escape_mark), decoded_and_masked)


def _raw_bytes(data: bytes) -> Column:
    return F.lit(data).cast("string")


def _chunk_range(indices: range, size: int) -> list[range]:
    return [indices[start : start + size] for start in range(0, len(indices), size)]
