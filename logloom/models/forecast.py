"""Hourly traffic forecasts based on each source's daily seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import HOUR, slot_number
from logloom.storage import materialize

_HOURS_PER_DAY = 24


def forecast_traffic(
    records: DataFrame,
    train_from: datetime,
    train_days: int,
    horizon_hours: int = 48,
    prior_records: int = 1000,
) -> DataFrame:
    """Return each source's hourly ``forecast`` and ``actual`` counts after the training window.

    The forecast distributes the source's mean daily volume according to its hour-of-day profile.
    Low-volume sources have too little data for a reliable profile, so each profile is smoothed towards
    the global one, using a prior weight of ``prior_records`` records. ``baseline`` is the source's mean
    hourly count, for comparison.

    :param train_from: start of the training window, aligned to an hour boundary
    """
    first_hour = int(train_from.timestamp()) // HOUR
    train_hours = train_days * _HOURS_PER_DAY
    hour = F.col("hour")
    record_hours = (
        records.select(
            "source", (slot_number("start_time", HOUR) - first_hour).alias("hour")
        )
        .filter(hour.between(0, train_hours + horizon_hours - 1))
        .withColumn(
            "hour", F.when(hour < train_hours, hour % _HOURS_PER_DAY).otherwise(hour)
        )
    )
    hourly_counts = materialize(
        record_hours.groupBy("source", "hour").agg(F.count("*").alias("n")), "hours"
    )
    train_counts = hourly_counts.filter(hour < train_hours)

    global_counts = dict(train_counts.groupBy("hour").agg(F.sum("n")).collect())
    global_total = sum(global_counts.values()) or 1
    prior = F.lit(
        [
            prior_records * global_counts.get(h, 0) / global_total
            for h in range(_HOURS_PER_DAY)
        ]
    )

    source_profiles = train_counts.groupBy("source").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("own"),
    )
    horizon = F.sequence(F.lit(train_hours), F.lit(train_hours + horizon_hours - 1))
    hour_of_day = hour % _HOURS_PER_DAY
    total = F.col("total")
    smoothed_share = (F.zeroifnull(F.col("own")[hour_of_day]) + prior[hour_of_day]) / (
        total + prior_records
    )
    return (
        source_profiles.withColumn("hour", F.explode(horizon))
        .join(hourly_counts, ["source", "hour"], "left")
        .select(
            "source",
            F.timestamp_seconds((hour.cast("long") + first_hour) * HOUR).alias(
                "hour_start"
            ),
            F.zeroifnull("n").alias("actual"),
            (total / train_hours).alias("baseline"),
            (smoothed_share * total / train_days).alias("forecast"),
        )
    )
