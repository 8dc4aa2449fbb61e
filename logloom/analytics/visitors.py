"""Client and user analytics. Input requests must be deduplicated unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.status import request_counts
from logloom.functions.text import null_if_missing
from logloom.functions.times import MICROS_PER_SECOND, MINUTE, slot_number, utc_date
from logloom.functions.urls import strip_query_and_fragment
from logloom.operators.graphs import connected_components, page_rank
from logloom.operators.rows import aggregate_by_key
from logloom.operators.sessions import (
    SESSION_GAP,
    build_activity_spans,
    merge_spans,
    with_session_start,
)
from logloom.storage import materialize

_REQUEST_ORDER = ("start_time", "source", "seq")


def client_sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Sessionize requests per client, splitting on inactivity gaps longer than ``gap_seconds``."""
    sortable_request = F.struct(*_REQUEST_ORDER, "operation_name")
    spans = build_activity_spans(
        requests,
        gap_seconds,
        *request_counts(),
        F.min(sortable_request).alias("first"),
        F.max(sortable_request).alias("last"),
    )
    return merge_spans(
        spans,
        gap_seconds,
        F.min("first")["operation_name"].alias("entry_operation"),
        F.max("last")["operation_name"].alias("exit_operation"),
    )


def client_bursts(
    requests: DataFrame, limit: int = 10, seconds: int = MINUTE
) -> DataFrame:
    """Find clients that made more than ``limit`` requests in any sliding window of ``seconds``.

    Requests are partitioned by client and time slot. The last ``seconds`` of each slot are replicated
    into the next, so each partition can compute its rolling counts independently.
    """
    window_micros = seconds * MICROS_PER_SECOND
    time = F.col("time")
    slot_micros = 10 * window_micros
    event_slot = F.floor(time / slot_micros)
    counts_by_time = (
        requests.withColumn("time", F.unix_micros("start_time"))
        .withColumn(
            "slot",
            F.explode(
                F.sequence(event_slot, F.floor((time + window_micros) / slot_micros))
            ),
        )
        .groupBy("client_ip", "slot", "time")
        .agg(F.count("*").alias("n"))
    )

    def cumulative_count(offset: int) -> Column:
        slot_window = Window.partitionBy("client_ip", "slot").orderBy(time)
        return F.zeroifnull(
            F.sum("n").over(slot_window.rangeBetween(Window.unboundedPreceding, offset))
        )

    load = F.col("load")
    return (
        counts_by_time.withColumn(
            "load", cumulative_count(0) - cumulative_count(-window_micros)
        )
        .filter(F.col("slot") == event_slot)
        .groupBy("client_ip")
        .agg(
            F.sum("n").alias("requests"),
            F.max(load).alias("peak_load"),
            F.timestamp_micros(F.min(F.struct(-load, time))["time"]).alias("peak_at"),
            F.sum(F.when(load > limit, F.col("n"))).alias("over_limit"),
        )
        .filter("over_limit IS NOT NULL")
    )


def session_funnel(
    requests: DataFrame, steps: dict[str, Column], gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Count the sessions started each day and how many of them reach each funnel step in order.

    A session reaches a step at its first request that matches the step's condition and follows the
    request that reached the previous step. Duplicate requests do not affect the result.
    """
    slot = slot_number("start_time", gap_seconds).alias("slot")
    step_flags = (condition.alias(name) for name, condition in steps.items())
    events = materialize(
        requests.select("client_ip", slot, *_REQUEST_ORDER, *step_flags), "steps"
    )
    session_key = ["client_ip", "session_start"]
    slots = with_session_start(build_activity_spans(events, gap_seconds), gap_seconds)
    slots = materialize(slots.select(*session_key, "slot"), "slots")

    # Join requests to time slots rather than sessions, because session length is unbounded.
    sort_key = F.struct(*_REQUEST_ORDER)
    progress = (
        slots.select(*session_key)
        .distinct()
        .select("session_start", F.lit(0).alias("step"))
    )
    eligible_slots = slots
    is_after_previous_step = F.lit(True)
    for step_index, name in enumerate(steps, start=1):
        candidates = (
            events.filter(name)
            .join(eligible_slots, ["client_ip", "slot"])
            .filter(is_after_previous_step)
        )
        reached = candidates.groupBy(*session_key).agg(
            F.min(sort_key).alias("reached_at")
        )
        progress = progress.union(reached.select("session_start", F.lit(step_index)))
        eligible_slots = slots.join(reached, session_key)
        is_after_previous_step = sort_key > F.col("reached_at")
    indexed_steps = enumerate(["sessions", *steps])
    return progress.groupBy(utc_date("session_start").alias("day")).agg(
        *(
            F.count_if(F.col("step") == step_index).alias(name)
            for step_index, name in indexed_steps
        )
    )


def user_retention(requests: DataFrame) -> DataFrame:
    """Compute daily retention by cohort (first active day). Duplicates do not affect the result."""
    authenticated = requests.filter("auth_user IS NOT NULL AND start_time IS NOT NULL")
    user_days = authenticated.select(
        "auth_user", utc_date("start_time").alias("day")
    ).distinct()
    cohorts = (
        user_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("auth_user"))
        )
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    # Every user in a cohort is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return cohorts.withColumns(
        {"cohort_users": cohort_size, "retention": F.col("active_users") / cohort_size}
    )


def linked_accounts(requests: DataFrame) -> DataFrame:
    """Group users transitively linked by shared client IPs. Duplicates do not affect the result.

    Each user of an IP is linked only to that IP's minimum ``auth_user``, which keeps the edge count
    linear rather than quadratic when many users share a gateway.
    """
    valid_requests = requests.filter(
        F.isnotnull("auth_user") & null_if_missing("client_ip").isNotNull()
    )
    user_ips = materialize(
        valid_requests.select("auth_user", "client_ip").distinct(), "links"
    )
    ip_owners = aggregate_by_key(
        user_ips, "client_ip", F.min("auth_user").alias("owner")
    )
    edges = user_ips.join(ip_owners, "client_ip").selectExpr(
        "auth_user AS a", "owner AS b"
    )
    components = connected_components(edges).toDF("auth_user", "component")

    ownership_flags = user_ips.selectExpr("auth_user", "0 AS n").union(
        ip_owners.selectExpr("owner", "1")
    )
    users = (
        ownership_flags.groupBy("auth_user")
        .agg(F.sum("n").alias("addresses"))
        .join(components, "auth_user", "left")
        .withColumn("group_id", F.coalesce("component", "auth_user"))
    )
    group_sizes = aggregate_by_key(
        users,
        "group_id",
        F.count("*").alias("group_users"),
        F.sum("addresses").alias("group_addresses"),
    )
    return users.join(group_sizes, "group_id").select(
        "auth_user", "group_id", "group_users", "group_addresses"
    )


def page_importance(requests: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over observed page transitions from ``http_referer`` to ``url``."""
    transitions = requests.filter("http_referer <> ''").select(
        strip_query_and_fragment("http_referer").alias("origin"),
        strip_query_and_fragment("url").alias("target"),
    )
    return page_rank(
        transitions.filter("origin <> target"), iterations
    ).withColumnRenamed("node", "page")
