"""Latency reports. Each expects deduplicated requests unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import utc_date
from logloom.functions.urls import normalize_route
from logloom.operators.quantiles import (
    cumulative_histogram,
    exact_quantiles,
    value_at_quantile,
)
from logloom.storage import materialize


def operation_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact percentiles of ``duration_us`` per operation."""
    probabilities = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99, "max_us": 1}
    quantiles = exact_quantiles(
        requests, ["operation_name"], "duration_us", probabilities
    )
    return quantiles.withColumnRenamed("n", "requests")


def daily_quantile_estimates(
    requests: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of ``duration_us`` per host and UTC day using mergeable summaries."""
    estimates = F.percentile_approx(
        "duration_us", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return requests.groupBy("host", utc_date("start_time").alias("day")).agg(
        F.count("*").alias("requests"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(["p50_us", "p90_us", "p99_us"])
        ),
    )


def slowest_requests(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest requests per host and UTC ``day``, with their rank in ``place``.

    Each partition is first reduced to its local top N, which keeps the shuffle small even for skewed
    hosts. The input may contain duplicates: they share a rank and are removed from the candidates.
    """

    def select_slowest(df: DataFrame, *group_cols: str) -> DataFrame:
        rank_window = Window.partitionBy(*group_cols).orderBy(
            F.desc("duration_us"), "source", "seq"
        )
        return df.withColumn("place", F.dense_rank().over(rank_window)).filter(
            F.col("place") <= top_n
        )

    keyed_requests = requests.withColumns(
        {"day": utc_date("start_time"), "task": F.spark_partition_id()}
    )
    candidates = (
        select_slowest(keyed_requests, "host", "day", "task")
        .drop("task", "place")
        .distinct()
    )
    return select_slowest(candidates, "host", "day")


def latency_shift(old_requests: DataFrame, new_requests: DataFrame) -> DataFrame:
    """Compare request counts and latency for each route present in both inputs.

    ``slower_share`` is the normalised Mann-Whitney statistic: the fraction of (old, new) request pairs in
    which the new request is slower, with ties counting half. It is computed from the two cumulative
    histograms, which avoids a cross join.
    """
    combined = old_requests.selectExpr(
        "operation_name", "duration_us", "true AS is_old"
    ).union(new_requests.selectExpr("operation_name", "duration_us", "false"))
    histogram = cumulative_histogram(
        combined.withColumn("route", normalize_route("operation_name")),
        ["route"],
        "duration_us",
        old=F.count_if("is_old"),
        new=F.count_if(~F.col("is_old")),
    )
    u_statistic = F.sum(F.col("new") * (F.col("old_running") - F.col("old") / 2))
    return (
        histogram.filter("old_total > 0 AND new_total > 0")
        .groupBy("route")
        .agg(
            F.sum("old").alias("old_count"),
            F.sum("new").alias("new_count"),
            value_at_quantile("duration_us", "old", 0.5).alias("old_median_us"),
            value_at_quantile("duration_us", "new", 0.5).alias("new_median_us"),
            (u_statistic / (F.sum("old").cast("double") * F.sum("new"))).alias(
                "slower_share"
            ),
        )
    )


def route_baselines(
    history: DataFrame, min_records: int = 5, min_spread_us: int = 1000
) -> DataFrame:
    """Compute each route's median duration (``usual_us``) and median absolute deviation (``spread_us``).

    Medians are used because outliers in the history would inflate the mean and standard deviation.
    """
    by_route_duration = history.groupBy(
        normalize_route("operation_name").alias("route"), "duration_us"
    )
    counts = materialize(
        by_route_duration.agg(F.count("*").alias("records")), "durations"
    )
    weight = F.col("records")
    medians = exact_quantiles(
        counts, ["route"], "duration_us", {"usual_us": 0.5}, weight
    )
    medians = materialize(medians.filter(F.col("n") >= min_records), "medians")
    deviations = counts.join(medians, "route").withColumn(
        "distance", F.abs(F.col("duration_us") - F.col("usual_us"))
    )
    spreads = exact_quantiles(
        deviations, ["route", "usual_us"], "distance", {"spread": 0.5}, weight
    )
    clamped_spread = F.greatest("spread", F.lit(min_spread_us)).alias("spread_us")
    return materialize(spreads.select("route", "usual_us", clamped_spread), "baselines")


def latency_anomalies(
    requests: DataFrame, baselines: DataFrame, threshold: int = 6
) -> DataFrame:
    """Return requests slower than their route's median by more than ``threshold`` times ``spread_us``."""
    excess_us = F.col("duration_us") - F.col("usual_us")
    return (
        requests.withColumn("route", normalize_route("operation_name"))
        .join(baselines, "route")
        .filter(excess_us > threshold * F.col("spread_us"))
        .withColumn("score", excess_us / F.col("spread_us"))
    )
