"""Strict parsing of numeric log fields.

Spark's casts also accept padded text, ``NaN`` and suffixes such as ``12f``. Servers never log numbers
in those forms, so every cast here is guarded by a regex check.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import as_column

_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def to_double(text: Column | str) -> Column:
    """Parse to the nearest double, returning null unless the entire text is a finite decimal number."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(value) <= sys.float_info.max), value)


def to_fixed_point(text: Column | str, whole_digits: int, scale: int) -> Column:
    """Parse a number and multiply it exactly by ``10 ** scale``, truncating toward zero.

    Returns null unless the text is a number of magnitude below ``10 ** whole_digits``. Double and decimal
    casts both round, so the digits are shifted with string operations. ``scale`` must be at least 3.
    """
    text = as_column(text)
    precision = whole_digits + scale

    significant_digits = F.ltrim(
        F.regexp_replace(text, "[eE].*|[^0-9]", ""), F.lit("0")
    )
    decimal_places = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.zeroifnull(F.regexp_extract(text, "[eE](.*)", 1).try_cast("double"))
    digit_count = F.length(significant_digits) - decimal_places + exponent + scale
    digit_count = F.least(F.greatest(digit_count, F.lit(0)), F.lit(precision + 1)).cast(
        "int"
    )
    sign = F.when(text.startswith("-"), "-0").otherwise("0")
    scaled = F.concat(sign, F.rpad(significant_digits, digit_count, "0")).try_cast(
        f"decimal({precision}, 0)"
    )

    # Fast path: servers log three decimal places, which avoids the general parsing above.
    is_standard_format = text.rlike(rf"\A[0-9]{{1,{whole_digits}}}\.[0-9]{{3}}\z")
    thousandths = F.replace(text, F.lit(".")).try_cast("long")
    return F.when(
        is_standard_format, F.try_multiply(thousandths, F.lit(10 ** (scale - 3)))
    ).when(text.rlike(_NUMBER), scaled.cast("long"))
