"""Text cleaning helpers shared by all log formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that web servers log for a missing value.
NO_VALUE = "-"

_WORD_WITH_DIGIT = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def as_column(column: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(column) if isinstance(column, str) else column


def trim_eol(text: Column | str) -> Column:
    """Strip all trailing CR and LF characters, preserving spaces and embedded CRs."""
    text = as_column(text)
    # Trimming by a set of characters scans the whole string, so skip it unless needed.
    has_eol = text.endswith("\r") | text.endswith("\n")
    return F.when(has_eol, F.rtrim(text, F.lit("\r\n"))).otherwise(text)


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subpart with one U+FFFD."""
    return F.make_valid_utf8(as_column(data).cast("string"))


def line_bytes(line: Column | str) -> Column:
    """Return the size of a log line in bytes, including its trailing LF."""
    return F.octet_length(line).cast("long") + 1


def null_if_missing(value: Column | str) -> Column:
    """Return the logged value, or null if it is empty or ``-``."""
    value = as_column(value)
    return F.when(~value.isin("", NO_VALUE), value)


def mask_ids(text: Column | str) -> Column:
    """Replace each ASCII alphanumeric token that contains a digit with ``#``."""
    return F.regexp_replace(text, _WORD_WITH_DIGIT, "#")
