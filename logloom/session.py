"""SparkSession helpers with defaults for log processing."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in the UTC time zone. ``master`` defaults to the one set by ``spark-submit``.

    This is only a convenience for applications; the library works with any session.
    """
    builder = SparkSession.builder.appName("logloom")
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **(conf or {}),
    }
    return builder.config(map=settings).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with SQL config overrides, leaving the caller's session unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@contextmanager
def temporarily(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override SQL configs and restore them on exit. A streaming query keeps the configs it started with."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
