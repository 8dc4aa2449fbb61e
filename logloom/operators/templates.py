"""Log format templates: literal text and ``$variables`` that describe the layout of a log line."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column

from logloom.functions.escapes import C_ESCAPES, SERVER_ESCAPES, decode_run

# The web server's default format.
COMBINED = (
    '$remote_addr - $remote_user [$time_local] "$request" $status $body_bytes_sent '
    '"$http_referer" "$http_user_agent"'
)

# The recommended format, which adds the fields needed for full URLs and response times.
RECOMMENDED = (
    '$remote_addr - $remote_user [$time_local] $scheme $host "$request" $request_time $status '
    '"$http_referer" "$http_x_forwarded_for" "$http_user_agent"'
)

# The standard deployment's format: RECOMMENDED plus the response size.
EXAMPLE = (
    '$remote_addr - $remote_user [$time_local] $scheme $host "$request" $request_time $status '
    '$body_bytes_sent "$http_referer" "$http_x_forwarded_for" "$http_user_agent"'
)

# The proxy format, which includes request IDs and upstream attempts.
PROXY_FORMAT = (
    "at=$msec iso=$time_iso8601 id=$request_id parent=$http_x_parent_id "
    'for="$http_x_forwarded_for" $request_method $scheme $host "$request_uri" "$uri" $status '
    "rt=$request_time in=$request_length out=$bytes_sent gz=$gzip_ratio "
    'up="$upstream_addr" us="$upstream_status" urt="$upstream_response_time" '
    "cache=$upstream_cache_status"
)

# The admin tool's audit format, in POSITIONAL_DIALECT: time, actor, action, object and note.
AUDIT_FORMAT = 'audit $0 - "$1" "$2" "$3" - $4'


@dataclass(frozen=True)
class Dialect:
    """The template variable syntax and escaping rules for a family of logs.

    :param variable: regex matching a variable, with a single capture group for its name
    :param escape: regex matching one escape sequence
    :param decode: function that decodes a run of consecutive escape sequences
    :param escape_mark: substring present in every escape sequence; lines without it skip the search
    """

    variable: str
    escape: str
    decode: Callable[[Column], Column]
    escape_mark: str = "\\"

    def __post_init__(self) -> None:
        if re.compile(self.variable).groups != 1:
            raise ValueError(
                "the variable pattern needs exactly one group, for the name"
            )


SERVER_DIALECT = Dialect(r"\$([A-Za-z0-9_]+)", SERVER_ESCAPES, decode_run)
POSITIONAL_DIALECT = Dialect(
    r"\$([0-9])", C_ESCAPES, partial(decode_run, escapes=C_ESCAPES)
)


@dataclass(frozen=True)
class Template:
    """A template that lines can be cut by. Two variables with nothing between them are refused."""

    text: str
    dialect: Dialect = SERVER_DIALECT

    def __post_init__(self) -> None:
        if "" in self.literals[1:-1]:
            raise ValueError(
                f"template has two variables with nothing between: {self.text!r}"
            )

    @cached_property
    def literals(self) -> list[str]:
        """The literal text before the first variable and after each one. The first and last may be empty."""
        return re.split(self.dialect.variable, self.text)[0::2]

    @cached_property
    def places(self) -> dict[str, int]:
        """The zero-based field index of each variable. Repeated variables use their last occurrence."""
        names = re.findall(self.dialect.variable, self.text)
        return {name: index for index, name in enumerate(names)}


def as_template(template: Template | str | None) -> Template:
    """Coerce to a validated :class:`Template`, using :data:`COMBINED` for None or an empty string."""
    return (
        template if isinstance(template, Template) else Template(template or COMBINED)
    )
