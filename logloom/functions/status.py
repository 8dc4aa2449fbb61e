"""Predicates for HTTP status codes, which are logged as strings and may be non-numeric."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import as_column


def is_status_code(code: Column | str) -> Column:
    """Check whether the code is exactly three ASCII digits."""
    return as_column(code).rlike(r"\A[0-9]{3}\z")


def is_failure(code: Column | str) -> Column:
    """Check whether the code is a server error (5xx)."""
    return as_column(code).rlike(r"\A5[0-9]{2}\z")


def is_client_error(code: Column | str) -> Column:
    """Check whether the code is a client error (4xx)."""
    return as_column(code).rlike(r"\A4[0-9]{2}\z")


def request_counts() -> tuple[Column, Column]:
    """Return aggregate expressions for the ``requests`` and ``failures`` counts."""
    return F.count("*").alias("requests"), F.count_if(
        is_failure("response_code")
    ).alias("failures")
