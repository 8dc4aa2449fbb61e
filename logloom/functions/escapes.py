"""Decoding of backslash escapes, in built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import as_column, decode_utf8

# The escapes that a web server writes: backslash, quote, one byte and one code point.
SERVER_ESCAPES = r'\\(?:[\\"]|x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4})'

# C-style escapes add control characters, octal bytes and long code points.
C_ESCAPES = (
    r'\\(?:[\\"bfnrtv]|[0-7]{1,3}|x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8})'
)

_CONTROL_LETTERS = "bfnrtv"
_CONTROL_CHARACTERS = "\b\f\n\r\t\v"
_REPLACEMENT_HEX = "\N{REPLACEMENT CHARACTER}".encode().hex()
_UTF32_BYTE_ORDER_MARK = "0000FEFF"


def unescape(text: Column | str, escapes: str = SERVER_ESCAPES) -> Column:
    """Replace the escapes in one pass from left to right; other backslashes stay.

    Byte escapes may together spell one character, so the text is rebuilt as bytes and then read as
    UTF-8. Whatever is not valid there becomes U+FFFD.
    """
    text = as_column(text)
    pieces = F.regexp_extract_all(text, F.lit(rf"{escapes}|[^\\]++|\\"), 0)
    decoded = decode_utf8(F.unhex(F.array_join(F.transform(pieces, _token_to_hex), "")))
    return F.when(text.contains("\\"), decoded).otherwise(text)


def decode_run(run: Column, escapes: str = SERVER_ESCAPES) -> Column:
    """:func:`unescape` for text made of escapes only. Most such runs are plain bytes."""
    digits = F.replace(run, F.lit("\\x"))
    only_bytes = ~digits.contains("\\")
    return F.when(only_bytes, decode_utf8(F.unhex(digits))).otherwise(
        unescape(run, escapes)
    )


def count_escapes(text: Column | str, escapes: str = SERVER_ESCAPES) -> Column:
    """The number of escapes that :func:`unescape` replaces."""
    return F.regexp_count(text, F.lit(escapes)).cast("long")


def _token_to_hex(piece: Column) -> Column:
    """The bytes, in hex, of one escape or one stretch of plain text."""
    kind = F.substring(piece, 2, 1)
    digits = F.substring(piece, 3, 8)
    return (
        F.when(~piece.startswith("\\") | (piece == "\\"), F.hex(piece))
        .when(kind == "x", digits)
        .when(kind.isin("u", "U"), _code_point_to_hex(digits))
        .when(kind.between("0", "7"), _octal_to_hex(F.substring(piece, 2, 3)))
        .otherwise(F.hex(F.translate(kind, _CONTROL_LETTERS, _CONTROL_CHARACTERS)))
    )


def _octal_to_hex(digits: Column) -> Column:
    value = F.conv(digits, 8, 16)
    return F.when(F.length(value) <= 2, F.lpad(value, 2, "0")).otherwise(
        _REPLACEMENT_HEX
    )


def _code_point_to_hex(digits: Column) -> Column:
    padded = F.upper(F.lpad(digits, 8, "0"))
    invalid = padded.between("0000D800", "0000DFFF") | (padded > "0010FFFF")
    # The mark in front keeps the decoder from swallowing an escaped U+FEFF.
    character = F.decode(
        F.unhex(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), padded)), "UTF-32"
    )
    return F.when(invalid, _REPLACEMENT_HEX).otherwise(F.hex(character))
