"""Reprocess quarantined access log lines with alternative templates or options."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.jobs.handlers import AccessHandler
from logloom.operators.context import Context, with_context
from logloom.operators.rows import deduplicate_lines
from logloom.sinks.output import DEAD_LETTER, REQUEST, Output


def parse_with_fallbacks(
    lines: DataFrame, handlers: Mapping[str, AccessHandler]
) -> DataFrame:
    """Add request columns from the first handler that parses each line, with its name as ``outcome``."""
    if not handlers or DEAD_LETTER in handlers:
        raise ValueError(f"give at least one attempt, and name none {DEAD_LETTER!r}")
    df = lines.withColumn("recovered", F.lit(None))
    for name, handler in handlers.items():
        parsed = handler.handle(df)
        request_columns = [
            column for column in parsed.columns if column not in (*df.columns, "reason")
        ]
        request = F.when(
            F.isnull("reason"), F.struct(F.lit(name).alias("outcome"), *request_columns)
        )
        df = parsed.select(
            *lines.columns, F.coalesce("recovered", request).alias("recovered")
        )
    return df.select(*lines.columns, "recovered.*").fillna({"outcome": DEAD_LETTER})


def replay_rejects(
    output: Output, handlers: Mapping[str, AccessHandler], context: Context
) -> DataFrame:
    """Retry each quarantined access log line once and write the recovered lines as requests.

    Returns one row per retried line. Outcomes are written to the replay table first, which releases
    recovered lines from quarantine. The requests are then copied from that table to telemetry. If the
    run is interrupted, the next run completes the copy.
    """
    quarantined = output.quarantine().filter(F.col("kind") == REQUEST)
    lines = deduplicate_lines(
        quarantined, "line", F.col("reason").alias("first_reason")
    )
    load_id = output.replays.append(
        with_context(parse_with_fallbacks(lines, handlers).drop("line"), context)
    )

    for replay_id in sorted(
        set(output.replays.loads()) - set(output.telemetry.loads())
    ):
        recovered = output.replays.read_load(replay_id).filter(
            F.col("outcome") != DEAD_LETTER
        )
        requests = recovered.drop("first_reason", "outcome").withColumn(
            "kind", F.lit(REQUEST)
        )
        output.write(requests, replay_id)
    return output.replays.read_load(load_id)
