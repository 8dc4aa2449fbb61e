"""Pure-Python reference implementation of the parsing rules, used to verify the Spark expressions."""

from __future__ import annotations

import math
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from types import SimpleNamespace

# Log format variables that map to dedicated request columns, and those parsed as numeric measurements.
COLUMN_VARIABLES = {
    *("host", "scheme", "uri", "status", "msec", "time_iso8601", "time_local"),
    *("remote_addr", "remote_user", "http_x_forwarded_for"),
    *("request", "request_method", "request_path", "request_time", "request_uri"),
}
MEASUREMENT_VARIABLES = {
    *(
        "body_bytes_sent",
        "bytes_sent",
        "content_length",
        "gzip_ratio",
        "request_length",
    ),
    *("connection_requests", "connections_active", "connections_reading"),
    *("connections_waiting", "connections_writing"),
    *("upstream_bytes_received", "upstream_bytes_sent", "upstream_response_length"),
    *(
        "upstream_connect_time",
        "upstream_first_byte_time",
        "upstream_header_time",
        "upstream_response_time",
    ),
}

# Maps severity names and aliases to their canonical level.
SEVERITIES = {
    **{
        level.lower(): level
        for level in ("Verbose", "Information", "Warning", "Error", "Critical")
    },
    **{"info": "Information", "warn": "Warning", "err": "Error", "crit": "Critical"},
}

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

SERVER_ESCAPE = re.compile(r'\\\\|\\"|\\x[\dA-Fa-f]{2}|\\u[\dA-Fa-f]{4}', re.ASCII)
C_ESCAPE = re.compile(
    SERVER_ESCAPE.pattern + r"|\\[ntrfbv]|\\[0-7]{1,3}|\\U[\dA-Fa-f]{8}", re.ASCII
)

_ESCAPE_CHARS = {
    "n": "\n",
    "t": "\t",
    "r": "\r",
    "f": "\f",
    "b": "\b",
    "v": "\v",
    '"': '"',
    "\\": "\\",
}
_REPLACEMENT = "\ufffd".encode()


def strip_line_ending(line: str) -> str:
    return line.rstrip("\r\n")


def decode(text: str, escape: re.Pattern = SERVER_ESCAPE) -> str:
    def decode_escape(sequence: str) -> bytes:
        if sequence[1] in _ESCAPE_CHARS:
            return _ESCAPE_CHARS[sequence[1]].encode()
        if sequence[1] in "uU":
            code_point = int(sequence[2:], 16)
            return (
                _REPLACEMENT
                if 0xD800 <= code_point <= 0xDFFF or code_point > 0x10FFFF
                else chr(code_point).encode()
            )
        value = int(sequence[2:], 16) if sequence[1] == "x" else int(sequence[1:], 8)
        return bytes([value]) if value < 256 else _REPLACEMENT

    tokens = re.split(f"({escape.pattern})", text, flags=re.ASCII)
    data = b"".join(
        decode_escape(token) if i % 2 else token.encode()
        for i, token in enumerate(tokens)
    )
    return data.decode(errors="replace")


def cut(
    line: str,
    template: str,
    variable_pattern: str = r"\$(\w+)",
    escape: re.Pattern = SERVER_ESCAPE,
) -> dict[str, str] | None:
    text = strip_line_ending(line)
    escaped_offsets = {
        offset for match in escape.finditer(text) for offset in range(*match.span())
    }
    tokens = re.split(variable_pattern, template, flags=re.ASCII)
    fields, start = {}, 0
    for name, literal in zip([None, *tokens[1::2]], tokens[0::2]):
        end = text.find(literal, start) if literal or name is None else len(text)
        while end >= 0 and escaped_offsets.intersection(range(end, end + len(literal))):
            end = text.find(literal, end + 1)
        if end < 0:
            return None
        fields[name] = decode(text[start:end], escape)
        start = end + len(literal)
    del fields[None]
    return fields


def parse_number(text: str | None) -> float | None:
    well_formed = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.ASCII
    )
    return float(text) if well_formed and math.isfinite(float(text)) else None


def parse_scaled_int(text: str | None, limit: int, factor: int) -> int | None:
    if parse_number(text) is None:
        return None
    exact_value = Fraction(Decimal(text)) if parse_number(text) else 0
    return int(exact_value * factor) if abs(exact_value) < limit else None


def parse_duration_us(text: str | None) -> int | None:
    return parse_scaled_int(text, 10**9, 10**6)


def logged_time(name: str, text: str) -> datetime | None:
    if name == "msec":
        millis = parse_scaled_int(text, 10**10, 1000)
        return None if millis is None else EPOCH + timedelta(milliseconds=millis)
    try:
        if name == "time_local":
            time_pattern = r"\d\d/[A-Za-z]{3}/\d{4}(:\d\d){3} [+-]\d{4}"
            parsed = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z")
        else:
            time_pattern = (
                r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
            )
            parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        parsed.astimezone(UTC) if re.fullmatch(time_pattern, text, re.ASCII) else None
    )


def parse_url(text: str) -> dict[str, str] | None:
    uri_pattern = (
        r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(\?[^#]*)?(?:#(.*))?"
    )
    names = ("scheme", "authority", "path", "query", "fragment")
    parts = dict(zip(names, re.fullmatch(uri_pattern, text, re.DOTALL).groups("")))
    _, colon, port = re.split(r"[@\]]", parts["authority"])[-1].rpartition(":")
    violations = [
        re.search(r"[\x00-\x1f\x7f]", text),
        any(
            re.search("%(?![0-9A-Fa-f]{2})", part)
            for name, part in parts.items()
            if name != "query"
        ),
        colon and not re.fullmatch("[0-9]*", port),
        not parts["scheme"] and re.match("[^/?#]*:", text),
    ]
    return None if any(violations) else {**parts, "scheme": parts["scheme"].lower()}


def url(fields: dict[str, str], target: str | None, drop_query: bool) -> str | None:
    candidates = [
        *(fields.get(name) for name in ("request_uri", "request_path", "uri")),
        target,
    ]
    valid_urls = [
        parts for text in candidates if text is not None and (parts := parse_url(text))
    ]
    if not valid_urls:
        return None
    base = valid_urls[0]
    fallbacks = [
        *valid_urls,
        {"scheme": fields.get("scheme"), "authority": fields.get("host"), "path": ""},
    ]
    scheme, authority, path = (
        next((parts[name] for parts in fallbacks if parts[name]), "")
        for name in ("scheme", "authority", "path")
    )
    text = f"{scheme}:" if scheme else ""
    if (scheme or authority) and not (
        base["scheme"] and base["path"][:1] not in ("", "/")
    ):
        text += f"//{authority}" + (
            "/" if authority and path[:1] not in ("", "/") else ""
        )
    query = "" if drop_query and base["query"] != "?" else base["query"]
    return text + path + query + (f"#{base['fragment']}" if base["fragment"] else "")


def parse_request(
    line: str, template: str, drop_query: bool = False
) -> SimpleNamespace:
    """Parse a line into all request attributes. ``reason`` is the reject reason under strict validation."""
    fields = cut(line, template)
    if fields is None:
        return SimpleNamespace(fields=None, reason="no_match")
    request = SimpleNamespace(
        fields=fields, host=fields.get("host"), response_code=fields.get("status")
    )

    tokens = fields.get("request", "").split(" ")
    first_token, request.target = tokens[:2] if len(tokens) == 3 else (None, None)
    request.method = fields.get("request_method", first_token)
    request.url, request.url_no_query = url(fields, request.target, drop_query), url(
        fields, request.target, True
    )
    prefix = "" if request.method is None else f"{request.method} "
    request.operation_name = (
        None if request.url is None else prefix + request.url_no_query
    )

    request.duration_us = parse_duration_us(fields.get("request_time", "0"))
    times = [
        (n, logged_time(n, fields[n]))
        for n in ("msec", "time_local", "time_iso8601")
        if n in fields
    ]
    request.time_variable, request.logged_time = next(
        (pair for pair in times if pair[1]), (None, None)
    )
    resolution_us = 1 if request.time_variable == "msec" else 10**6
    elapsed_us = int(Fraction(request.duration_us or 0, resolution_us)) * resolution_us
    request.start_time = (
        request.logged_time and request.logged_time - elapsed_us * MICROSECOND
    )

    request.client_ip = fields.get("remote_addr", fields.get("http_x_forwarded_for"))
    request.auth_user = (
        None if fields.get("remote_user") in ("", "-") else fields.get("remote_user")
    )
    numbers = {name: parse_number(fields.get(name)) for name in MEASUREMENT_VARIABLES}
    request.measurements = {
        name: value for name, value in numbers.items() if value is not None
    }
    mapped_names = COLUMN_VARIABLES | set(request.measurements)
    request.properties = {
        name: text
        for name, text in fields.items()
        if name not in mapped_names and text != "-"
    }
    request.body_bytes_sent = numbers["body_bytes_sent"]
    request.http_referer = request.properties.get("http_referer")
    request.http_user_agent = request.properties.get("http_user_agent")
    request.failed = bool(re.fullmatch("5[0-9][0-9]", request.response_code or ""))

    required_values = {
        "name": request.url,
        "timestamp": request.logged_time,
        "duration": request.duration_us,
        "status": request.response_code,
        "method": request.method,
    }
    request.reason = next(
        (reason for reason, value in required_values.items() if value is None), None
    )
    return request


def keeps(line: str, include=(), exclude=()) -> bool:
    def matches_any(patterns) -> bool:
        return any(
            re.search(pattern, strip_line_ending(line), re.ASCII)
            for pattern in patterns
        )

    return (not include or matches_any(include)) and not matches_any(exclude)


def batches(lines, batch_seconds: int) -> list[SimpleNamespace]:
    """Batch each source's lines in a single pass in time order, skipping lines without a timestamp."""
    result = []
    for row in sorted(
        (row for row in lines if row.ts), key=lambda row: (row.source, row.ts, row.seq)
    ):
        batch = result[-1] if result and result[-1].source == row.source else None
        if batch is None or row.ts >= batch.start + timedelta(seconds=batch_seconds):
            batch = SimpleNamespace(
                source=row.source, seq=row.seq, start=row.ts, message="", count=0
            )
            batch.lines = []
            result.append(batch)
        batch.lines.append(row)
        batch.message += row.line + "\n"
        batch.count += 1
    return result


def sessionize(requests) -> list[list]:
    sessions = []
    for row in sorted(
        requests, key=lambda r: (r.client_ip, r.start_time, r.source, r.seq)
    ):
        previous = (
            sessions[-1][-1]
            if sessions and sessions[-1][-1].client_ip == row.client_ip
            else None
        )
        if previous is None or row.start_time - previous.start_time > timedelta(
            minutes=30
        ):
            sessions.append([])
        sessions[-1].append(row)
    return sessions


def split_file_lines(content: bytes) -> list[str]:
    lines = content.split(b"\n")
    return [
        line.decode(errors="replace") for line in (lines if lines[-1] else lines[:-1])
    ]


def normalize_route(operation_name: str) -> str:
    segments = operation_name.split("/")
    return "/".join(
        "{id}" if segment.isascii() and segment.isdigit() else segment
        for segment in segments
    )


def pattern(line: str) -> str:
    return re.sub(
        "[A-Za-z0-9]+",
        lambda match: match[0] if match[0].isalpha() else "#",
        strip_line_ending(line),
    )


def exact_quantile(values, quantile: str):
    return sorted(values)[math.ceil(Fraction(quantile) * len(values)) - 1]


def floor_time(time: datetime, minutes: int) -> datetime:
    return time - (time - EPOCH) % timedelta(minutes=minutes)
