"""Users' regular expressions, as they are written in filter settings."""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex rewrite rules. Java treats symbols such as = and + as punctuation only in the Punct class.
# Any remaining POSIX class inside brackets is unknown and is rewritten so that compilation fails.
_TRANSLATIONS = {
    r"\[:(\^?)(alnum|alpha|blank|cntrl|digit|graph|lower|print|space|upper|word|xdigit):\]": (
        r"[$1\\p{Is$2}&&\\p{ASCII}]"
    ),
    r"\[:(\^?)punct:\]": r"[$1\\p{Punct}]",
    r"\[:(\^?)ascii:\]": r"[$1\\p{ASCII}]",
    r"(?<!\\)\[(?:[^\[\]]|\[\^?\\p[^\]]*\])*\[:\^?\w+:\]": r"[\\p{UnknownClass}",
    r"(?<!\\)\(\?P<\w+>": "(",
}


def java_pattern(pattern: Column) -> Column:
    """Translate a pattern to a Java regex with the same semantics as in common command-line tools.

    LF is the only line terminator, so ``.`` matches CR, and ``(?i)`` is Unicode-aware. POSIX classes such
    as ``[[:digit:]]``, which Java would silently misinterpret, and ``(?P<name>...)`` groups are translated.
    """
    for syntax_regex, replacement in _TRANSLATIONS.items():
        pattern = F.regexp_replace(pattern, syntax_regex, replacement)
    return F.concat(F.lit("(?du)"), pattern)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches anywhere. Alternations of literal words bypass the regex engine."""
    if re.fullmatch(r"[\w |]+", pattern):
        return reduce(operator.or_, map(text.contains, pattern.split("|")))
    return F.regexp_like(text, java_pattern(F.lit(pattern)))


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether the pattern compiles. Invalid patterns return false instead of failing the job."""
    reflect_args = (
        F.lit("java.util.regex.Pattern"),
        F.lit("compile"),
        java_pattern(pattern),
    )
    return F.try_reflect(*reflect_args).isNotNull()
