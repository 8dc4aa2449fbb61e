"""Edge-case rows for the test tables. All rows, including the corrupt ones, are synthetic.

Rows are concentrated in a few sources, clients and minutes so that they tie, overlap and cross time
bucket boundaries. Each log format variable is sampled from a mix of typical and edge-case values.
"""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from logloom.operators.templates import EXAMPLE, PROXY_FORMAT
from logloom.sources.tables import SCHEMAS
from tests.support.compare import timestamp_at

TARGETS = (
    "",
    "*",
    "?a=1",
    "/p?",
    "/p?a=1#f",
    "/p#",
    "/p#a?b=1",
    "//h/p",
    "///p",
    "rel/p",
    "name:443",
    "10.0.0.1:443",
    "HTTP://H:80/P?x&=1&y=%zz&x=2=3",
    "http://h:x/",
    "http://u:p@h/",
    "http://[::1]/",
    "http://[::1]:x/",
    "http:",
    "http:/p",
    "/%zz",
    "/100%",
    "/%41",
    "/p#%",
    r"/p\x0A",
    r"/\xC3\xBC",
    "/a/12/34/5x/",
    "/é/😀",
)
NUMBERS = (
    "-",
    "",
    "0",
    "+7",
    ".5",
    "5.",
    "2.5e3",
    "1e-7",
    "-1.500",
    "-0.0000001",
    "1.9999999",
    "1e999",
    "0e999",
    "NaN",
    "12f",
    " 40",
    "0,250",
    "0.1, 0.2",
    "999999999.999",
    "1000000000.000",
    ".",
    "1e",
    "0.00000099999999999999999999999999999999999999",
    "1" + "0" * 45 + "e-45",
)
TEXTS = (
    "-",
    "",
    " ",
    r"a\"b",
    r"\\",
    r"\\x41",
    r"\xE2\x82",
    r"\u00e9\uD83D\uDE00",
    r"a\nb\101",
    "1+1 %41",
    r"\xED\xA0\x80",
    r"\uFEFF",
    r"\x22 \x22",
    "😀",
    "\uffee",
    "a\rb",
    "a\u2028",
)
LOCAL_TIMES = (
    "-",
    "30/Feb/2024:10:00:00 +0000",
    "29/Feb/2024:24:00:00 +0000",
    "28/fEB/2024:23:59:60 +0000",
    "28/FEB/2024:10:00:00 -0330",
    " 8/Feb/2024:10:00:00 +0000",
    "28/Feb/2024:10:00:00",
    "31/Dec/1969:23:59:59 +0000",
)
ISO_TIMES = (
    "-",
    "2024-02-28T10:00:00",
    "2024-02-28T10:00:00Z",
    "2024-02-28T10:00:00.1234567891+05:30",
    "2024-02-30T10:00:00Z",
    "2024-02-28 10:00:00Z",
    "2024-02-28T24:00:00Z",
)
MESSAGES = (
    "",
    "\r",
    "  ",
    "\tin a.b (c:1)",
    "    in d.e (f:22)",
    "x ERROR job 4f2a failed on attempt 2\r\r",
    "x ERROR job 77 failed on attempt 2\u2028",
    "x FATAL health",
    "x DEBUG 😀",
    "x DEBUG \uffee",
    "copying 1%\rcopying done",
    "[error] Timeout",
    "x STATS ",
    "x STATS a=1  b=-2 a=007 ",
    "x STATS a=1 B=2",
    "x STATS a=1234567890123456789",
    "x STATS a=1 STATS b=2",
    "é1 a-1b ٣",
)

_FORMATS = {
    "odd/plain": 'v2 $msec|$request_method|$uri|"$request"|$status|$Host|$host|$bytes_sent|$host',
    "odd/bare": "no variables",
    "odd/slash": r"$time_iso8601\ $request_uri $request_path $scheme $status $request_method $note",
}
_BUSY_SECOND = 2 * 86400 - 900


def write_warehouse_with_edge_cases(sample_dir: Path, output_dir: Path) -> None:
    """Copy the sample tables to ``output_dir``, appending the edge-case rows."""
    edge_case_rows = _make_edge_case_rows(Random(7))
    for name in SCHEMAS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), schema=table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )


def _make_edge_case_rows(rng: Random) -> dict[str, list[dict]]:
    def make_rows(sources: list[str], count: int, line_factory) -> list[dict]:
        rows = []
        for i in range(count):
            source = rng.choice(sources)
            offset_seconds = (
                _BUSY_SECOND
                + rng.choice([0, 540, 840, 2700, 4560])
                + rng.randrange(0, 121, 5)
            )
            ts = (
                None
                if rng.random() < 0.03
                else timestamp_at(offset_seconds + rng.choice([0, 0, 0.5, -3, 90]))
            )
            seq = (i - 20) * rng.choice([1, 2**40]) * 2 + 1
            rows.append(
                {
                    "source": source,
                    "seq": seq,
                    "ts": ts,
                    "line": line_factory(source, offset_seconds),
                }
            )
        return rows + rng.choices(rows, k=count // 10)

    def make_line_factory(template):
        return lambda source, offset_seconds: _make_line(
            rng, _FORMATS.get(source, template), offset_seconds
        )

    def make_audit_line(source, offset_seconds) -> str:
        pool = (*TEXTS, r"\303\274\777\0", r"\U0001F600\U00110000", r"\t\b\v\q\8")
        return 'x audit {} - "{}" "{}" "{}" - {}'.format(*rng.choices(pool, k=5))

    access_rows = make_rows(
        ["odd/access", "odd/access", "odd/😀", "odd/\uffee"],
        700,
        make_line_factory(EXAMPLE),
    )
    trace_sources = [
        "odd/error",
        "odd/error",
        "odd/worker",
        "odd/refused",
        "odd/unlisted",
    ]
    return {
        "access_lines": access_rows,
        "proxy_lines": make_rows(
            ["odd/proxy", "odd/proxy-2"], 300, make_line_factory(PROXY_FORMAT)
        ),
        "fleet_lines": make_rows(
            [*_FORMATS, "odd/access", "odd/error", "odd/kind"],
            500,
            make_line_factory(EXAMPLE),
        ),
        "trace_lines": make_rows(trace_sources, 600, lambda *_: rng.choice(MESSAGES)),
        "audit_lines": make_rows(["odd/audit"], 60, make_audit_line),
        "log_sources": _make_sources(),
        "log_segments": _make_segments(rng),
        "stored_requests": _make_stored_requests(rng, access_rows),
    }


def _make_line(rng: Random, template: str, offset_seconds: int) -> str:
    ts = timestamp_at(offset_seconds)
    page = rng.choice(
        ["/item/1", "/item/22?a=1&b", "/cart", "/cart#x", "/checkout?", "/", "/Cart"]
    )
    choices = {
        "remote_addr": (
            rng.choice(["10.0.0.1"] * 4 + [f"10.1.0.{rng.randrange(40)}"] * 3),
            TEXTS,
        ),
        "remote_user": (
            rng.choice(["-"] * 8 + [f"user{rng.randrange(60)}"]),
            (*TEXTS, "10.1.0.1"),
        ),
        "time_local": (f"{ts:%d/%b/%Y:%H:%M:%S} +0000", LOCAL_TIMES),
        "time_iso8601": (ts.isoformat(), ISO_TIMES),
        "msec": (f"{ts.timestamp():.3f}", (*NUMBERS[:8], "1709078400.12399", "1e10")),
        "request": (
            f"GET {page} HTTP/1.1",
            [*(f"M {t} V" for t in TARGETS), "-", "  ", "a b c d"],
        ),
        "request_method": ("GET", ("-", "")),
        "scheme": ("https", ("-", "", "HTTP")),
        "host": (rng.choice(["a.example", "b.example"]), ("-", "", "A.example")),
        "status": (
            rng.choice(["200", "200", "200", "404", "500", "503"]),
            ("-", "", "5000", "5xx"),
        ),
        "request_time": (
            rng.choice(["0.001", "0.250", "0.250", "5.000", "61.500"]),
            NUMBERS,
        ),
        "http_referer": (
            f"https://a.example{rng.choice(['/', '/cart?r=1', '/item/1'])}",
            TEXTS,
        ),
        "request_id": (f"c{rng.randrange(250)}", ("-", "")),
        "http_x_parent_id": (f"c{rng.randrange(280)}", ("-", "")),
        "upstream_addr": ("a:1, b:2 : c:3", ("-", "", "a, ", "a, a")),
        "upstream_status": ("502, - : 200", ("-", "", "1, 2, 3, 4")),
    }
    choices |= dict.fromkeys(["request_uri", "request_path", "uri"], (page, TARGETS))
    choices |= dict.fromkeys(
        ["body_bytes_sent", "bytes_sent", "upstream_response_time"], ("512", NUMBERS)
    )

    def sample_value(match: re.Match) -> str:
        typical_value, edge_cases = choices.get(match[1], ("text", TEXTS))
        edge_case_rate = 0.5 if edge_cases is TARGETS else 0.12
        return (
            rng.choice(edge_cases) if rng.random() < edge_case_rate else typical_value
        )

    line = re.sub(r"\$(\w+)", sample_value, template)
    corrupt_lines = [
        line[: len(line) // 2],
        f"junk {line} junk",
        line + "\r\r",
        line + line,
        "",
    ]
    return rng.choice(corrupt_lines) if rng.random() < 0.08 else line


def _make_sources() -> list[dict]:
    def make_source(name: str, kind: str, **settings) -> dict:
        return {
            "source": name,
            "kind": kind,
            "hostname": "odd",
            "destination_key": "k",
            **settings,
        }

    properties = [None, "a=1", "note=custom", "a=2=3", "=", "Host=-"]
    return [
        make_source(
            "odd/access", "access", log_format=EXAMPLE, no_query=True, role_name=""
        ),
        make_source(
            "odd/plain",
            "access",
            log_format=_FORMATS["odd/plain"],
            custom_properties=properties,
        ),
        make_source(
            "odd/bare",
            "access",
            log_format=_FORMATS["odd/bare"],
            no_reject=True,
            destination_key="z",
        ),
        make_source(
            "odd/slash",
            "access",
            log_format=_FORMATS["odd/slash"],
            custom_properties=properties,
        ),
        make_source("odd/kind", "Access", custom_properties=["bad"]),
        make_source(
            "odd/error",
            "trace",
            batch_seconds=7,
            exclude_patterns=[None, "^$", "^$", r"^\s"],
        ),
        make_source(
            "odd/worker",
            "trace",
            include_patterns=["copying.*done", "2$", ""],
            severity="eRR",
        ),
        make_source(
            "odd/refused", "trace", include_patterns=["(", None], destination_key=""
        ),
        make_source(
            "odd/silent", "trace", include_patterns=[None], exclude_patterns=["x"]
        ),
    ]


def _make_segments(rng: Random) -> list[dict]:
    long_content = b"".join(b"line %d of a long file\r\n" % i for i in range(60))
    contents = [
        b"",
        b"\n",
        b"\n\nx",
        b"\xef\xbb\xbfa\rb\n",
        b"\xed\xa0\x80\xe2\x82\n\xff",
        long_content + b"a",
    ]
    contents += [
        long_content + b"b",
        *(long_content[:size] for size in (1, 255, 256, 257, 512, 700)),
        long_content[:300] + b"x",
    ]
    file_names = [
        "access.log",
        "error é.log",
        "Error.log",
        "_error.log",
        "error.gz",
        "access.log.tmp",
    ]
    return [
        {
            "segment_id": i - 5,
            "source": rng.choice(["odd/files", "odd/files", "odd/other"]),
            "file_name": rng.choice(file_names),
            "modified_at": timestamp_at(3 * 86400)
            + rng.choice([-1, 0, 1, -(10**13)]) * timedelta.resolution,
            "content": content,
        }
        for i, content in enumerate(contents * 3)
    ]


def _make_stored_requests(rng: Random, access_rows: list[dict]) -> list[dict]:
    rows = {}
    for line in rng.choices(access_rows[:150], k=200):
        stored_at = timestamp_at(rng.choice([-12, -3, 30]) * 86400)
        rows[line["source"], line["seq"], stored_at] = {
            "source": line["source"],
            "seq": line["seq"],
            "stored_at": stored_at,
            "start_time": rng.choice(
                [
                    None,
                    timestamp_at(0),
                    timestamp_at(-11 * 86400),
                    timestamp_at(-11 * 86400 - 1),
                    timestamp_at(-5),
                ]
            ),
            "operation_name": rng.choice(
                [None, "GET https://a.example/item/7", "GET https://b.example/"]
            ),
            "duration_us": rng.choice([None, -5, 1000, 250_000, 251_000]),
            "auth_user": rng.choice([None, "user1", "User1"]),
        }
    return [*rows.values(), *rng.choices(list(rows.values()), k=20)]
