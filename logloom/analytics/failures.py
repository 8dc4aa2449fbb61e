"""Reports on failed (5xx) requests. Each report expects deduplicated requests."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.status import is_failure, request_counts
from logloom.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, slot_number
from logloom.storage import materialize, materialize_with_metrics

MIN_OUTAGE_FAILURES = 2


def is_outage(
    min_failures: int = MIN_OUTAGE_FAILURES, max_requests_per_failure: int = 5
) -> Column:
    """Check whether a period's ``failures`` and ``requests`` meet the failure count and rate thresholds."""
    failures = F.col("failures")
    return (failures >= min_failures) & (
        failures * max_requests_per_failure >= F.col("requests")
    )


def failure_episodes(requests: DataFrame, slot_seconds: int = 10 * MINUTE) -> DataFrame:
    """Merge each host's consecutive outage slots into episodes and count the affected clients."""
    affected_client = F.when(is_failure("response_code"), F.col("client_ip")).alias(
        "victim"
    )
    slot = slot_number("start_time", slot_seconds).alias("slot")
    counts = materialize(
        requests.groupBy("host", slot, affected_client).agg(*request_counts()),
        "victims",
    )
    sum_exprs = F.sum("requests").alias("requests"), F.sum("failures").alias("failures")

    # Gaps and islands: slot number minus row number is constant across consecutive slots.
    episode_id = F.col("slot") - F.row_number().over(
        Window.partitionBy("host").orderBy("slot")
    )
    outage_slots = counts.groupBy("host", "slot").agg(*sum_exprs).filter(is_outage())
    return (
        counts.join(
            outage_slots.select("host", "slot", episode_id.alias("run")),
            ["host", "slot"],
        )
        .groupBy("host", "run")
        .agg(
            F.timestamp_seconds(F.min("slot") * slot_seconds).alias("episode_start"),
            F.timestamp_seconds((F.max("slot") + 1) * slot_seconds).alias(
                "episode_end"
            ),
            *sum_exprs,
            F.count_distinct("victim").alias("clients_hit"),
        )
        .drop("run")
    )


def error_budget_burn(
    requests: DataFrame,
    allowed_error_rate: float = 0.01,
    window_hours: Sequence[int] = (1, 6, 24),
) -> DataFrame:
    """Compute error budget burn rates (actual / allowed failures) per host and hour.

    :param window_hours: lengths, in clock hours, of the trailing windows to compute burn rates for
    """
    by_host_hour = requests.groupBy(
        "host", slot_number("start_time", HOUR).alias("hour")
    )
    host_window = Window.partitionBy("host")

    def compute_burn_rate(hours: int) -> Column:
        trailing_window = host_window.orderBy("hour").rangeBetween(1 - hours, 0)
        allowed_failures = F.sum("requests").over(trailing_window) * allowed_error_rate
        return (F.sum("failures").over(trailing_window) / allowed_failures).alias(
            f"burn_{hours}h"
        )

    error_budget = F.sum("requests").over(host_window) * allowed_error_rate
    return by_host_hour.agg(*request_counts()).select(
        "host",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "requests",
        "failures",
        *map(compute_burn_rate, window_hours),
        (F.sum("failures").over(host_window.orderBy("hour")) / error_budget).alias(
            "budget_used"
        ),
    )


def failure_signatures(
    requests: DataFrame,
    attributes: Sequence[str],
    max_size: int = 3,
    min_support: Fraction = Fraction(1, 100),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find attribute value combinations that are frequent among failures and have a high failure rate.

    A signature must cover at least two failures and ``min_support`` of all failures, and so must each of
    its values. At most ``1 / min_support`` values per attribute can qualify. The rest are set to null
    before combinations are counted, which keeps cardinality low regardless of the number of requests.
    """
    sum_exprs = F.sum("requests").alias("requests"), F.sum("failures").alias("failures")
    counts, totals = materialize_with_metrics(
        requests.groupBy(*attributes).agg(*request_counts()),
        "attributes",
        requests=F.zeroifnull(F.sum("requests")),
        failures=F.zeroifnull(F.sum("failures")),
    )
    has_support = F.col("failures") >= max(
        2, math.ceil(min_support * totals["failures"])
    )

    values = counts.filter("failures > 0").unpivot(
        "failures", list(attributes), "attribute", "value"
    )
    frequent_rows = (
        values.groupBy("attribute", "value")
        .agg(sum_exprs[1])
        .filter(has_support)
        .collect()
    )

    def null_if_infrequent(name: str) -> Column:
        frequent_values = [row.value for row in frequent_rows if row.attribute == name]
        return F.when(F.col(name).isin(frequent_values), F.col(name)).alias(name)

    pruned_counts = counts.groupBy(*map(null_if_infrequent, attributes)).agg(*sum_exprs)
    grouping_sets = [
        list(c)
        for size in range(1, max_size + 1)
        for c in combinations(attributes, size)
    ]
    signatures = pruned_counts.groupingSets(grouping_sets, *attributes).agg(
        (len(attributes) - F.bit_count(F.grouping_id())).alias("attribute_count"),
        *sum_exprs,
    )

    non_null_count = sum(F.isnotnull(name).cast("int") for name in attributes)
    observed = F.col("failures").cast("decimal(19)") * totals["requests"]
    expected = F.col("requests").cast("decimal(19)") * totals["failures"]
    has_lift = observed * min_lift.denominator >= expected * min_lift.numerator
    return signatures.filter(
        has_support & has_lift & (non_null_count == F.col("attribute_count"))
    ).withColumn("lift", F.try_divide(observed.cast("double"), expected.cast("double")))


def with_nearest_trace(
    failures: DataFrame, traces: DataFrame, tolerance_seconds: int = 5
) -> DataFrame:
    """Add the count of trace lines near each request's logged second, and the nearest such line.

    Both inputs need a ``hostname`` column; duplicate lines count once. A range join would explode during
    an error storm, so lines are aggregated per tick instead. A tick is either an exact second or the
    interval between two. Requests and ticks are then unioned and sorted per host and time slot, and the
    result is derived from running counts and the preceding and following ticks.
    """
    radius = 2 * tolerance_seconds
    ticks_per_slot = 40 * max(tolerance_seconds, 1)
    tick, ts_us = F.col("tick"), F.unix_micros("ts")
    failures = materialize(
        failures.withColumn("tick", 2 * F.unix_seconds("logged_time")), "failed"
    )
    failure_ticks = failures.select(
        "hostname", "tick", F.floor(tick / ticks_per_slot).alias("slot")
    ).distinct()

    # Replicate each line to every slot within the tolerance, keeping only slots that contain a failure.
    slots = F.sequence(
        F.floor((tick - radius) / ticks_per_slot),
        F.floor((tick + radius) / ticks_per_slot),
    )
    trace_line = F.struct("source", "seq", "line").alias("found")
    trace_ticks = (
        traces.withColumn(
            "tick",
            2 * F.unix_seconds("ts") + (ts_us % MICROS_PER_SECOND != 0).cast("int"),
        )
        .withColumn("slot", F.explode(slots))
        .join(failure_ticks, ["hostname", "slot"], "semi")
        .distinct()
        .groupBy("hostname", "slot", "tick")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct(ts_us.alias("signed_time"), trace_line)).alias("first"),
            F.min(F.struct((-ts_us).alias("signed_time"), trace_line)).alias("last"),
        )
    )

    slot_window = Window.partitionBy("hostname", "slot")

    def count_lines_up_to(offset: int) -> Column:
        frame = slot_window.orderBy(tick).rangeBetween(
            Window.unboundedPreceding, offset
        )
        return F.zeroifnull(F.sum("n").over(frame))

    def find_neighbour(boundary_col: str, direction: int) -> Column:
        closest = F.last(boundary_col, ignorenulls=True).over(
            slot_window.orderBy(-direction * tick)
        )
        distance = closest["signed_time"] - direction * tick * (MICROS_PER_SECOND // 2)
        candidate = F.struct(
            distance.alias("distance"), closest["found"].alias("found")
        )
        return F.when(distance <= tolerance_seconds * MICROS_PER_SECOND, candidate)

    nearest = F.least(find_neighbour("last", -1), find_neighbour("first", 1))["found"]
    matches = trace_ticks.unionByName(failure_ticks, allowMissingColumns=True).select(
        "hostname",
        "tick",
        "n",
        (count_lines_up_to(radius) - count_lines_up_to(-radius - 1)).alias(
            "trace_count"
        ),
        *(nearest[name].alias(f"nearest_{name}") for name in ("source", "seq", "line")),
    )
    joined = failures.join(matches.filter("n IS NULL"), ["hostname", "tick"], "left")
    return joined.fillna({"trace_count": 0}).drop("tick", "n")
