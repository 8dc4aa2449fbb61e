"""Traffic reports. Each expects deduplicated requests unless stated otherwise."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.status import is_client_error, is_failure
from logloom.functions.times import HOUR, MINUTE, slot_number, slot_start, utc_date
from logloom.functions.urls import normalize_route
from logloom.operators.ordered import BLOCK, with_running_sums
from logloom.storage import materialize_with_metrics

SKETCH_SCHEMA = "host string, day date, requests bigint, clients binary"

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def route_health(requests: DataFrame) -> DataFrame:
    """Aggregate traffic, errors, response time and distinct clients per route and UTC hour."""
    by_route_hour = requests.groupBy(
        normalize_route("operation_name").alias("route"),
        slot_start("start_time", HOUR).alias("hour_start"),
    )
    return by_route_hour.agg(
        F.count("*").alias("requests"),
        F.count_if(is_failure("response_code")).alias("failures"),
        F.count_if(is_client_error("response_code")).alias("client_errors"),
        F.avg("duration_us").alias("mean_duration_us"),
        F.max("duration_us").alias("max_duration_us"),
        F.count_distinct("client_ip").alias("client_count"),
    )


def traffic_rollup(requests: DataFrame) -> DataFrame:
    """Roll up requests, bytes and distinct clients by day, host and response code, with subtotals.

    ``level`` is the number of those columns that a row is grouped by.
    """
    group_cols = ("day", "host", "response_code")
    client_totals = (
        requests.withColumn("day", utc_date("start_time"))
        .groupBy(*group_cols, "client_ip")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.zeroifnull("body_bytes_sent")).alias("bytes"),
        )
    )
    totals = client_totals.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("n").alias("requests"),
        F.sum("bytes").alias("body_bytes"),
        F.count_distinct("client_ip").alias("client_count"),
    )
    return totals.select("level", *group_cols, "requests", "body_bytes", "client_count")


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Compute each source's peak request concurrency, when it was first reached, and total busy time.

    Runs a sweep line over request start and end events, in parallel across ten-minute blocks.
    """
    end_time_sql = "timestamp_micros(unix_micros(start_time) + duration_us)"
    deltas = (
        requests.filter("start_time IS NOT NULL AND duration_us > 0")
        .selectExpr(
            "source", f"stack(2, start_time, 1, {end_time_sql}, -1) AS (instant, step)"
        )
        .groupBy("source", slot_number("instant", 10 * MINUTE).alias(BLOCK), "instant")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") == 1).alias("starts"),
        )
    )
    concurrency = F.col("change_running")
    # Busy time is the sum of busy-to-idle timestamps minus the sum of idle-to-busy timestamps.
    transition = (concurrency == 0).cast("int") - (concurrency == F.col("change")).cast(
        "int"
    )
    return (
        with_running_sums(deltas, ["source"], "instant", ["change", "starts"])
        .groupBy("source")
        .agg(
            F.max("starts_running").alias("requests"),
            F.max(concurrency).alias("peak"),
            F.min(F.struct(-concurrency, "instant"))["instant"].alias("peak_at"),
            F.sum((transition * F.unix_micros("instant")).cast("decimal(28)"))
            .cast("long")
            .alias("busy_us"),
        )
    )


def daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Compute the request count and a mergeable HyperLogLog sketch of clients per host and UTC day."""
    # Hash the address first because HLL sketches ignore empty strings.
    client_sketch = F.hll_sketch_agg(F.xxhash64("client_ip"), _SKETCH_BITS)
    by_host_day = requests.groupBy("host", utc_date("start_time").alias("day"))
    return by_host_day.agg(
        F.count("*").alias("requests"), client_sketch.alias("clients")
    )


def trailing_clients(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct clients from sketches, per day and over a trailing window of ``days`` days.

    A day may have several sketches, one for each load that contained some of its requests.
    """
    sketches = sketches.groupBy("host", "day").agg(
        F.sum("requests").alias("requests"), F.hll_union_agg("clients").alias("clients")
    )
    host_window = Window.partitionBy("host").orderBy(F.unix_date("day"))
    trailing_sketch = F.hll_union_agg("clients").over(
        host_window.rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "host",
        "day",
        "requests",
        F.hll_sketch_estimate("clients").alias("clients_1d"),
        F.hll_sketch_estimate(trailing_sketch).alias(f"clients_{days}d"),
    )


def heavy_hitter_urls(
    requests: DataFrame, support: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return all URLs whose share of requests is at least ``support``, and none below ``support - error``.

    Each task keeps a Misra-Gries summary of ``1 / error`` counters, so the long tail of rare URLs is never
    shuffled. Estimates undercount by at most ``error`` times the number of requests.
    """
    capacity = math.ceil(1 / error)
    summaries = requests.select("url").mapInArrow(
        lambda batches: _count_frequent_urls(batches, capacity), "url string, n long"
    )
    request_count = F.sum(F.when(F.isnull("url"), F.col("n")))
    summaries, totals = materialize_with_metrics(
        summaries, "urls", requests=F.zeroifnull(request_count)
    )
    return (
        summaries.filter("url IS NOT NULL")
        .groupBy("url")
        .agg(F.sum("n").alias("estimate"))
        .filter(F.col("estimate") >= (support - error) * totals["requests"])
        .withColumn("total_requests", F.lit(totals["requests"]).cast("long"))
    )


def sample_by_client(requests: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Keep all failures and all requests from about one in ``num_buckets`` clients, adding a ``weight``.

    Clients are sampled by IP address hash, so sessions stay intact across servers and runs.
    """
    is_failed = is_failure("response_code")
    is_sampled = F.pmod(F.xxhash64("client_ip"), F.lit(num_buckets)) == 0
    return requests.filter(is_failed | is_sampled).withColumn(
        "weight", F.when(is_failed, 1).otherwise(num_buckets)
    )


def _count_frequent_urls(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries counters, then a null-URL row with its total request count."""
    schema = pa.schema([("url", pa.string()), ("n", pa.int64())])
    counters, request_count = schema.empty_table(), 0
    for batch in batches:
        request_count += len(batch)
        batch_counts = pa.table(
            pc.value_counts(batch["url"].drop_null()).flatten(), schema=schema
        )
        merged = pa.concat_tables([counters, batch_counts]).group_by(
            "url", use_threads=False
        )
        urls, totals = merged.aggregate([("n", "sum")]).columns
        if len(totals) > capacity:
            totals = pc.subtract(totals, np.sort(totals.to_numpy())[-capacity - 1])
        counters = pa.table([urls, totals], schema=schema).filter(pc.greater(totals, 0))
    yield from counters.to_batches()
    yield pa.record_batch([[None], [request_count]], schema=schema)
