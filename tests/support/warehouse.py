"""In-memory copy of the standard tables in a folder, parsed with the pure-Python reference rules."""

from __future__ import annotations

import re
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

from logloom.operators.templates import COMBINED, EXAMPLE, PROXY_FORMAT
from tests.support import rules
from tests.support.compare import group_by_key


def deduplicate_lines(rows) -> list:
    """Deduplicate rows by ``(source, seq)``, keeping the last occurrence."""
    return list({(row.source, row.seq): row for row in rows}.values())


def select_fields(rows, names: str | tuple[str, ...]) -> list[tuple]:
    """Project each row to a tuple of ``source``, ``seq`` and the named attributes."""
    names = names.split() if isinstance(names, str) else names
    return [
        (row.source, row.seq, *(getattr(row, name) for name in names)) for row in rows
    ]


def parse_row(row, template: str, drop_query: bool = False) -> SimpleNamespace:
    return SimpleNamespace(
        **vars(row) | vars(rules.parse_request(row.line, template, drop_query))
    )


def sent_requests(rows) -> list:
    """Apply each source's settings to the parsed rows and return the requests the fleet would send."""
    return [
        SimpleNamespace(
            **vars(row) | {"url": row.url_no_query if row.setting.no_query else row.url}
        )
        for row in rows
        if row.fields is not None
        if row.setting.problem is None and (row.setting.no_reject or row.reason is None)
    ]


class Warehouse:
    def __init__(self, folder: Path) -> None:
        self.path = str(folder)
        self._tables: dict[str, list[SimpleNamespace]] = {}

    def table(self, name: str) -> list[SimpleNamespace]:
        if name not in self._tables:
            rows = pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
            self._tables[name] = [SimpleNamespace(**row) for row in rows]
        return self._tables[name]

    @cached_property
    def access(self) -> list:
        return [parse_row(row, EXAMPLE) for row in self.table("access_lines")]

    @cached_property
    def accepted(self) -> list:
        return [row for row in self.access if row.reason is None]

    @cached_property
    def requests(self) -> list:
        return deduplicate_lines(self.accepted)

    @cached_property
    def lenient(self) -> list:
        return [
            parse_row(row, EXAMPLE, drop_query=True)
            for row in self.access
            if row.fields
        ]

    @cached_property
    def proxy(self) -> list:
        return [
            row
            for line in self.table("proxy_lines")
            if (row := parse_row(line, PROXY_FORMAT)).fields
        ]

    @cached_property
    def records(self) -> list:
        return deduplicate_lines(
            sorted(self.table("stored_requests"), key=lambda row: row.stored_at)
        )

    @cached_property
    def settings(self) -> dict[str, SimpleNamespace]:
        return {row.source: _validate_source(row) for row in self.table("log_sources")}

    def hostname(self, source: str) -> str | None:
        return self.settings[source].hostname if source in self.settings else None

    @cached_property
    def fleet(self) -> list:
        return self.by_own_template(self.table("fleet_lines"))

    @cached_property
    def fleet_matching(self) -> list:
        return [row for row in self.fleet if row.fields is not None]

    @cached_property
    def fleet_requests(self) -> list:
        return sent_requests(self.fleet)

    @cached_property
    def fleet_traces(self) -> list:
        return self.traces_of(self.table("trace_lines"))

    def by_own_template(self, lines) -> list:
        """Parse lines from access sources that have a valid template, keeping unmatched lines."""
        return [
            parse_row(SimpleNamespace(**vars(row), setting=config), config.template)
            for row in lines
            if (config := self.settings.get(row.source))
            and config.kind == "access"
            and not config.has_adjacent_variables
        ]

    def traces_of(self, all_lines) -> list:
        traces = []
        for source, lines in group_by_key(all_lines, lambda row: row.source).items():
            config = self.settings.get(source)
            if config is None or config.kind != "trace" or config.problem:
                continue
            filtered_lines = [
                row
                for row in lines
                if rules.keeps(row.line, config.include, config.exclude)
            ]
            if (config.batch_seconds or 0) > 0:
                traces += rules.batches(filtered_lines, config.batch_seconds)
                continue
            for row in filtered_lines:
                trace_fields = {
                    "message": rules.strip_line_ending(row.line),
                    "count": 1,
                    "lines": [row],
                }
                traces.append(
                    SimpleNamespace(
                        source=source, seq=row.seq, start=row.ts, **trace_fields
                    )
                )
        return traces


def _validate_source(row: SimpleNamespace) -> SimpleNamespace:
    config = SimpleNamespace(**vars(row))
    config.include, config.exclude, entries = (
        [entry for entry in values or [] if entry is not None]
        for values in (
            row.include_patterns,
            row.exclude_patterns,
            row.custom_properties,
        )
    )
    config.custom = dict(entry.split("=", 1) for entry in entries if "=" in entry)
    config.role_name, config.role_instance = (
        row.role_name or row.hostname,
        row.role_instance or row.hostname,
    )
    config.context = (row.destination_key, config.role_name, config.role_instance)
    config.template = row.log_format or COMBINED
    config.has_adjacent_variables = bool(
        re.search(r"\$\w+\$\w", config.template, re.ASCII)
    )
    is_trace = row.kind == "trace"
    severity_name = "info" if row.severity is None else row.severity.lower()
    config.severity = rules.SEVERITIES.get(severity_name) if is_trace else None
    violations = {
        "kind": row.kind not in ("access", "trace"),
        "custom": any("=" not in entry for entry in entries),
        "pattern": is_trace
        and not all(map(_is_valid_regex, config.include + config.exclude)),
        "key": not row.destination_key,
        "format": not is_trace and config.has_adjacent_variables,
        "severity": is_trace and config.severity is None,
    }
    config.problem = next(
        (check for check, failed in violations.items() if failed), None
    )
    return config


def _is_valid_regex(pattern: str) -> bool:
    try:
        re.compile(pattern)
    except re.error:
        return False
    return True
