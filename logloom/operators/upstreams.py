"""Extract dependency calls from the upstream fields of proxy logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import null_if_missing
from logloom.functions.times import parse_duration

# Commas separate backends within an upstream group; colons separate groups on an internal redirect.
_ENTRY_SEPARATOR = ", | : "

UPSTREAM_FIELDS = (
    "request_id",
    "upstream_addr",
    "upstream_status",
    "upstream_response_time",
)


def extract_dependency_calls(fields: DataFrame) -> DataFrame:
    """Explode rows with a line key and :data:`UPSTREAM_FIELDS` into one row per upstream attempt.

    The three upstream fields are delimited lists aligned by position. The address list determines
    the number of calls.
    """
    upstream_arrays = fields.select(
        "source",
        "seq",
        "request_id",
        F.split(null_if_missing("upstream_addr"), _ENTRY_SEPARATOR).alias("targets"),
        F.split("upstream_status", _ENTRY_SEPARATOR).alias("codes"),
        F.split("upstream_response_time", _ENTRY_SEPARATOR).alias("times"),
    )
    position = F.col("place")
    return upstream_arrays.select(
        "*", F.posexplode("targets").alias("place", "target")
    ).select(
        "source",
        "seq",
        (position + 1).alias("attempt"),
        "request_id",
        "target",
        null_if_missing(F.get("codes", position)).alias("result_code"),
        parse_duration(F.get("times", position)).alias("duration_us"),
        (position + 1 == F.size("targets")).alias("is_last"),
    )
