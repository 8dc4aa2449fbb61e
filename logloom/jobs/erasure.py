"""Erase client data from the request store and raw log table by IP address."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.rows import LINE_KEY
from logloom.sinks.tables import DailyTable
from logloom.storage import materialize

# Match addresses as whole tokens, so 10.1.2.3 does not match 10.1.2.34.
_ADDRESS_RUN = "[A-Za-z0-9.:]+"


@dataclass(frozen=True)
class ErasureResult:
    """The number of ``rows`` erased from a table, and the superseded folders that may still contain them.

    The library never deletes files, so erasure is complete only after the caller deletes ``to_remove``.
    """

    rows: int
    to_remove: list[str]


def erase_clients(
    requests: DailyTable, raw: DailyTable, addresses: DataFrame
) -> dict[str, ErasureResult]:
    """Erase data for each ``client_ip`` in ``addresses``, returning results for ``requests`` and ``raw``.

    All versions of a record are deleted if any version has a listed address. Raw lines containing one are
    deleted even if they cannot be parsed. Only affected day partitions are rewritten, atomically per table,
    so an interrupted erasure is safe to retry.
    """
    target_ips = materialize(addresses.select("client_ip").distinct(), "addresses")
    tokens = F.array_distinct(F.regexp_extract_all("line", F.lit(_ADDRESS_RUN), 0))
    return {
        "requests": _erase(requests, requests.read(), target_ips),
        "raw": _erase(
            raw,
            raw.read().select(*LINE_KEY, F.explode_outer(tokens).alias("client_ip")),
            target_ips,
        ),
    }


def _erase(
    table: DailyTable, record_ips: DataFrame, target_ips: DataFrame
) -> ErasureResult:
    key_cols, rows = list(LINE_KEY), table.read()
    keys_to_erase = materialize(
        record_ips.join(target_ips, "client_ip", "semi").select(key_cols).distinct(),
        "erased",
    )
    counts_by_day = dict(
        rows.join(keys_to_erase, key_cols, "semi").groupBy("day").count().collect()
    )
    if counts_by_day:
        table.replace_days(
            rows.filter(F.col("day").isin(*counts_by_day)).join(
                keys_to_erase, key_cols, "anti"
            ),
            counts_by_day,
        )
    return ErasureResult(sum(counts_by_day.values()), table.superseded())
