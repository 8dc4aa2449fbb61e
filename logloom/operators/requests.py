"""Parse access-log lines into typed request records."""

from __future__ import annotations

from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import times, urls
from logloom.functions.numbers import to_double
from logloom.functions.text import NO_VALUE, null_if_missing
from logloom.operators.fields import (
    Fields,
    PerRowFields,
    VariableSet,
    fields_of,
    per_row_fields,
)
from logloom.operators.rows import Step, quoted_columns, compute_once
from logloom.operators.templates import Template

# Variables that populate dedicated request columns and are therefore excluded from properties.
COLUMN_VARIABLES = frozenset("""
    host http_x_forwarded_for msec remote_addr remote_user request request_method request_path
    request_time request_uri scheme status time_iso8601 time_local uri
    """.split())

# Variables that are byte counts, connection counts, ratios or upstream timings.
MEASUREMENT_VARIABLES = frozenset("""
    body_bytes_sent bytes_sent connection_requests content_length connections_active
    connections_reading connections_writing connections_waiting gzip_ratio request_length
    upstream_bytes_received upstream_bytes_sent upstream_connect_time upstream_first_byte_time
    upstream_header_time upstream_response_length upstream_response_time
    """.split())

# Variables that may hold the URL, in priority order. The middle token of `request` is the fallback.
URL_VARIABLES = ("request_uri", "request_path", "uri")

# Variables that may hold the response timestamp, in priority order.
TIME_VARIABLES = {
    "msec": times.parse_epoch_time,
    "time_local": times.parse_local_time,
    "time_iso8601": times.parse_iso_time,
}

CORE_COLUMNS = (
    "start_time",
    "method",
    "url",
    "operation_name",
    "duration_us",
    "response_code",
    "auth_user",
    "client_ip",
)

# Columns of a full request record, as stored and sent.
REQUEST_COLUMNS = (*CORE_COLUMNS, "properties", "measurements")

# The flat schema has no maps: the three entries that most logs have become top-level columns.
_FLATTENED_MAP_KEYS = ("body_bytes_sent", "http_referer", "http_user_agent")
FLAT_COLUMNS = (*CORE_COLUMNS, *_FLATTENED_MAP_KEYS)

_MEASUREMENT_FIELDS = VariableSet(MEASUREMENT_VARIABLES)
_PROPERTY_FIELDS = VariableSet(COLUMN_VARIABLES | MEASUREMENT_VARIABLES, others=True)

_URL_COLUMNS = frozenset({"method", "target", "url", "url_no_query", "operation_name"})
_TIME_COLUMNS = frozenset({"start_time", "logged_time", "time_variable", "duration_us"})


def parse_requests(
    lines_df: DataFrame,
    template: Fields | Template | str | None = None,
    *,
    lenient: Column | bool = False,
    drop_query: Column | bool = False,
    columns: tuple[str, ...] = REQUEST_COLUMNS,
) -> DataFrame:
    """Add request columns to every line, plus a rejection ``reason`` that is null for accepted lines.

    The reason is the first failed check among ``no_match``, ``name`` (no usable URL), ``timestamp``,
    ``duration``, ``status`` and ``method``. Supports batch and streaming input, and never shuffles.

    :param lenient: accept every line that matches its template; unparseable values become null
    :param drop_query: strip the query string from ``url``; referers and other properties are unaffected
    :param columns: the columns to compute. Supports those in :data:`REQUEST_COLUMNS` and
        :data:`FLAT_COLUMNS`, plus ``host``, ``target`` (the middle token of the request line),
        ``url_no_query``, ``logged_time`` and ``time_variable``.
    """
    fields = template if isinstance(template, Fields) else fields_of(template)
    needs_validation = lenient is not True
    parsed_df = fields.cut(lines_df)
    if needs_validation or _URL_COLUMNS.intersection(columns):
        parsed_df = reduce(compute_once, _url_stages(fields), parsed_df)
    if needs_validation or _TIME_COLUMNS.intersection(columns):
        parsed_df = reduce(compute_once, _time_stages(fields), parsed_df)

    reason = F.when(~fields.matched, "no_match")
    if needs_validation:
        reason = reason.when(~F.lit(lenient), _reject_reason(fields))
    request_cols = {name: _request_column(fields, name) for name in columns}
    if "url" in request_cols and drop_query is not False:
        url_no_query = _request_column(fields, "url_no_query")
        request_cols["url"] = (
            F.when(F.lit(drop_query), url_no_query)
            .otherwise(request_cols["url"])
            .alias("url")
        )
    return parsed_df.select(
        *quoted_columns(lines_df), *request_cols.values(), reason.alias("reason")
    )


def to_requests(
    lines_df: DataFrame,
    template: Fields | Template | str | None = None,
    *,
    lenient: Column | bool = False,
    drop_query: Column | bool = False,
    columns: tuple[str, ...] = REQUEST_COLUMNS,
) -> DataFrame:
    """Return one request per accepted line. See :func:`parse_requests` for the arguments."""
    parsed_df = parse_requests(
        lines_df, template, lenient=lenient, drop_query=drop_query, columns=columns
    )
    return accepted(parsed_df)


def request_fields_for(field_count: int) -> PerRowFields:
    """Return the per-row fields :func:`parse_requests` needs for templates with up to ``field_count`` fields."""
    return per_row_fields(
        field_count,
        COLUMN_VARIABLES.union(_FLATTENED_MAP_KEYS),
        (_MEASUREMENT_FIELDS, _PROPERTY_FIELDS),
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping the ``line`` and ``reason`` columns."""
    return parsed_df.filter("reason IS NULL").drop("line", "reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return parsed_df.filter("reason IS NOT NULL")


def flatten_requests(requests_df: DataFrame) -> DataFrame:
    """Extract the map entries listed in :data:`FLAT_COLUMNS` from stored requests into top-level columns."""
    return requests_df.withColumns(
        {
            "body_bytes_sent": F.col("measurements")["body_bytes_sent"],
            "http_referer": F.col("properties")["http_referer"],
            "http_user_agent": F.col("properties")["http_user_agent"],
        }
    )


# In the expressions below, a variable missing from the line's template is null; logged values are
# never null. For a single template, Spark eliminates those branches by constant folding.


@lru_cache(maxsize=64)
def _url_stages(fields: Fields) -> list[list[Step]]:
    """Build the stages that split the request line, parse each URL candidate and merge the candidates."""
    tokens = F.split(fields["request"], " ", 4)
    is_request_line = F.array_size(tokens) == 3
    raw_cols = {f"_{name}": fields[name] for name in URL_VARIABLES if name in fields}
    raw_cols["_target"] = F.when(is_request_line, tokens[1])
    method = F.coalesce(fields["request_method"], F.when(is_request_line, tokens[0]))
    passthrough_cols = {name: F.col(name) for name in ("_method", "_target")}
    candidates = {f"{name}_parts": urls.split_url(name) for name in raw_cols}
    merge_step = {
        "_url": urls.merge_urls(
            [*map(F.col, candidates)], fields["scheme"], fields["host"]
        )
    }
    if len(candidates) == 1:
        return [
            [{**raw_cols, "_method": method}, candidates, merge_step | passthrough_cols]
        ]
    # Parsing and merging several candidates in one stage would make the generated method too large.
    return [
        [{**raw_cols, "_method": method}, candidates | passthrough_cols],
        [merge_step],
    ]


@lru_cache(maxsize=64)
def _time_stages(fields: Fields) -> list[list[Step]]:
    raw_cols = {
        f"_{name}_text": fields[name] for name in (*TIME_VARIABLES, "request_time")
    }
    timestamp_cols = {
        f"_{name}": (
            parse(f"_{name}_text") if name in fields else F.lit(None).cast("timestamp")
        )
        for name, parse in TIME_VARIABLES.items()
    }
    raw_duration = F.col("_request_time_text")
    duration_us = F.when(raw_duration.isNull(), 0).otherwise(
        times.parse_duration(raw_duration)
    )
    if not all(name in fields for name in TIME_VARIABLES):
        return [[raw_cols, {"_duration_us": duration_us, **timestamp_cols}]]
    # Parsing every timestamp format and the duration in one stage would make the generated method too large.
    return [
        [raw_cols, timestamp_cols | {"_request_time_text": raw_duration}],
        [{"_duration_us": duration_us}],
    ]


@lru_cache(maxsize=1024)
def _request_column(fields: Fields, name: str) -> Column:
    builders = {
        "start_time": _start_time,
        "logged_time": _logged_time,
        "time_variable": _time_variable,
        "duration_us": lambda: F.col("_duration_us"),
        "method": lambda: F.col("_method"),
        "target": lambda: F.col("_target"),
        "url": lambda: urls.render_url(F.col("_url")),
        "url_no_query": lambda: urls.render_url(F.col("_url"), drop_query=True),
        "operation_name": lambda: _operation_name(
            _request_column(fields, "url_no_query")
        ),
        "host": lambda: fields["host"],
        "response_code": lambda: fields["status"],
        "auth_user": lambda: null_if_missing(fields["remote_user"]),
        "client_ip": lambda: F.coalesce(
            fields["remote_addr"], fields["http_x_forwarded_for"]
        ),
        "body_bytes_sent": lambda: to_double(fields["body_bytes_sent"]),
        "http_referer": lambda: _null_if_missing(fields["http_referer"]),
        "http_user_agent": lambda: _null_if_missing(fields["http_user_agent"]),
        "measurements": lambda: fields.map_of(_MEASUREMENT_FIELDS, to_double),
        "properties": lambda: _properties(fields),
    }
    if name not in builders:
        raise ValueError(
            f"unknown request column {name!r}; there are {', '.join(builders)}"
        )
    return builders[name]().alias(name)


@lru_cache(maxsize=64)
def _reject_reason(fields: Fields) -> Column:
    return (
        F.when(F.isnull("_url.query"), "name")
        .when(_logged_time().isNull(), "timestamp")
        .when(F.isnull("_duration_us"), "duration")
        .when(fields["status"].isNull(), "status")
        .when(F.isnull("_method"), "method")
    )


def _logged_time() -> Column:
    return F.coalesce(*(f"_{name}" for name in TIME_VARIABLES))


def _time_variable() -> Column:
    return F.coalesce(
        *(F.when(F.isnotnull(f"_{name}"), name) for name in TIME_VARIABLES)
    )


def _start_time() -> Column:
    """Compute the start time as the logged response end time minus the duration.

    Only ``msec`` is precise enough to subtract the full duration. Subtracting fractional seconds from
    a timestamp already truncated to seconds would shift fast requests into the previous second, so
    only whole seconds are subtracted from the other variables.
    """
    duration_us = F.zeroifnull("_duration_us")
    subsecond_us = F.when(
        F.isnull("_msec"), duration_us % times.MICROS_PER_SECOND
    ).otherwise(0)
    return F.timestamp_micros(
        F.unix_micros(_logged_time()) - duration_us + subsecond_us
    )


def _operation_name(url_no_query: Column) -> Column:
    method_prefix = F.coalesce(F.concat("_method", F.lit(" ")), F.lit(""))
    return F.concat(method_prefix, url_no_query)


def _properties(fields: Fields) -> Column:
    """Build a map of all values not stored elsewhere, including measurements that aren't a single number."""

    def keep_non_numeric(value: Column) -> Column:
        return F.when(to_double(value).isNull(), _null_if_missing(value))

    return F.map_concat(
        fields.map_of(_PROPERTY_FIELDS, _null_if_missing),
        fields.map_of(_MEASUREMENT_FIELDS, keep_non_numeric),
    )


def _null_if_missing(value: Column) -> Column:
    return F.when(value != NO_VALUE, value)
