"""Parse and reconstruct logged URLs.

``parse_url`` rejects request targets that are common in logs, such as ``/a?x={1}``, so URLs are split
using the generic syntax of RFC 3986. Nothing is decoded or re-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import as_column

_SCHEME, _AUTHORITY, _PATH, _QUERY, _FRAGMENT = range(5)

_CONTROL = r"\x00-\x1F\x7F"


def _percent_encoded_pattern(delimiters: str) -> str:
    return rf"((?:[^{delimiters}%{_CONTROL}]++|%[0-9A-Fa-f]{{2}})*+)"


_PLAIN_TARGET = rf"\A/(?!/)[^%#{_CONTROL}]*\z"
_BAD_PORT = r"[^/?#]*:[0-9]*+[^/?#:@\]]++(?:[/?#]|\z)"
_VALID_URL = (
    r"\A(?:([A-Za-z][A-Za-z0-9+.-]*+):|(?![^/?#:]*+:))"
    + rf"(?://(?!{_BAD_PORT}){_percent_encoded_pattern('/?#')}|(?!//))"
    + _percent_encoded_pattern("?#")
    + rf"(\?[^#{_CONTROL}]*+)?+"
    + rf"(?:#{_percent_encoded_pattern('')})?+\z"
)


def split_url(text: Column | str) -> Column:
    """Split a URL into an array of scheme, authority, path, ``?query`` and fragment; null if invalid.

    A URL is invalid if it has a control character, malformed percent-encoding outside the query, a
    non-numeric port, or a colon in the first segment of a relative path.
    """
    text = as_column(text)
    # Valid URLs never contain LF, so use it as a delimiter to extract all five components in one match.
    delimited = F.regexp_replace(text, _VALID_URL, "$1\n$2\n$3\n$4\n$5")
    generic_parts = F.split(F.when(text.rlike(_VALID_URL), delimited), "\n")

    # Fast path: most request targets are just a path with an optional query string.
    empty = F.lit("")
    path = F.substring_index(text, "?", 1)
    query = F.substr(text.cast("binary"), F.octet_length(path) + 1).cast("string")
    plain_parts = F.array(empty, empty, path, query, empty)
    return F.when(text.rlike(_PLAIN_TARGET), plain_parts).otherwise(generic_parts)


def merge_urls(candidates: Sequence[Column], scheme: Column, host: Column) -> Column:
    """Merge results of :func:`split_url` into one struct of components.

    The first valid candidate supplies the query and fragment. Other components, if empty, fall back to
    later candidates and then to ``scheme`` and ``host``. ``query`` is null if no candidate is valid.
    """
    base = F.coalesce(*candidates, F.lit(None).cast("array<string>"))
    schemes = [F.lower(parts[_SCHEME]) for parts in candidates]
    return F.struct(
        _first_non_empty(*schemes, scheme).alias("scheme"),
        _first_non_empty(*(parts[_AUTHORITY] for parts in candidates), host).alias(
            "authority"
        ),
        _first_non_empty(*(parts[_PATH] for parts in candidates)).alias("path"),
        base[_QUERY].alias("query"),
        base[_FRAGMENT].alias("fragment"),
        ((base[_SCHEME] != "") & _is_rootless(base[_PATH])).alias("opaque"),
    )


def render_url(url: Column, drop_query: bool = False) -> Column:
    """Format a :func:`merge_urls` struct as a string. A bare ``?`` is preserved even with ``drop_query``."""
    scheme = url["scheme"]
    authority = url["authority"]
    path = url["path"]
    query = url["query"]
    authority_part = F.concat(
        F.lit("//"),
        authority,
        F.when((authority != "") & _is_rootless(path), "/").otherwise(""),
    )
    return F.concat(
        F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(""),
        F.when(
            ~url["opaque"] & ((scheme != "") | (authority != "")), authority_part
        ).otherwise(""),
        path,
        F.when(F.octet_length(query) > 1, "").otherwise(query) if drop_query else query,
        F.when(url["fragment"] != "", F.concat(F.lit("#"), url["fragment"])).otherwise(
            ""
        ),
    )


def strip_query_and_fragment(url: Column | str) -> Column:
    """Return the part of the URL before the first ``?`` or ``#``."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def extract_query(url: Column | str) -> Column:
    """Return the query string without its leading ``?``, or an empty string if there is none."""
    return F.regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)


def normalize_route(operation_name: Column | str) -> Column:
    """Replace each all-digit path segment in the operation name with ``{id}``."""
    return F.regexp_replace(operation_name, r"(\A|/)[0-9]++(?![^/])", "$1{id}")


def _first_non_empty(*values: Column) -> Column:
    return F.coalesce(*(F.when(value != "", value) for value in values), F.lit(""))


def _is_rootless(path: Column) -> Column:
    return (path != "") & ~path.startswith("/")
