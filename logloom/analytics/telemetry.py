"""Reports on what is sent as telemetry: its volume, its open maps, and what it gives away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import HOUR, slot_start
from logloom.functions.urls import extract_query
from logloom.operators.rows import deduplicate_lines, explode_map


def destination_volume(requests: DataFrame, traces: DataFrame) -> DataFrame:
    """Records, lines and text bytes per destination, role and kind, with each one's share."""
    sender = ("destination_key", "role_name", "source")
    records = requests.selectExpr(
        *sender, "'request' AS kind", "1L AS line_count", "url AS text"
    ).union(traces.selectExpr(*sender, "'trace'", "line_count", "message"))
    volumes = records.groupBy("destination_key", "role_name", "kind").agg(
        # Grouped by the join's own key, a busy source could not be split.
        F.count_distinct(F.struct("source")).alias("sources"),
        F.count("*").alias("records"),
        F.sum("line_count").alias("line_count"),
        F.sum(F.zeroifnull(F.octet_length("text"))).alias("text_bytes"),
    )
    of_destination = F.sum("text_bytes").over(Window.partitionBy("destination_key"))
    return volumes.withColumn("byte_share", F.try_divide("text_bytes", of_destination))


def property_profile(requests: DataFrame) -> DataFrame:
    """Per destination and property name: how many values, how long, and the most frequent one."""
    entries = deduplicate_lines(
        explode_map(requests, "properties"), "destination_key", "name", "value"
    )
    values = entries.groupBy("destination_key", "name", "value").agg(
        F.count("*").alias("n")
    )
    return values.groupBy("destination_key", "name").agg(
        F.sum("n").alias("records"),
        F.count("*").alias("distinct_values"),
        F.max(F.octet_length("value")).cast("long").alias("max_bytes"),
        F.min(F.struct(-F.col("n"), "value"))["value"].alias("top_value"),
        F.max("n").alias("top_count"),
    )


def measurement_summary(requests: DataFrame) -> DataFrame:
    """Hourly count, sum, minimum and maximum of each measurement, per role."""
    entries = explode_map(requests.filter("start_time IS NOT NULL"), "measurements")
    hour = slot_start("start_time", HOUR).alias("hour_start")
    samples = deduplicate_lines(entries, "role_name", "name", hour, "value")
    return samples.groupBy("role_name", "name", "hour_start").agg(
        F.count("*").alias("samples"),
        F.sum("value").alias("total"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )


def query_parameters(requests: DataFrame) -> DataFrame:
    """The query parameters in ``url`` and in ``http_referer``, which dropping queries leaves alone.

    All counts are of distinct things, so repeated requests need not be removed first.
    """
    places = requests.selectExpr(
        "source",
        "seq",
        "stack(2, 'url', url, 'referer', http_referer) AS (place, text)",
    )
    piece = F.explode(F.split(extract_query("text"), "&")).alias("piece")
    parts = F.split("piece", "=", 2)
    parameters = (
        places.filter(F.col("text").contains("?"))
        .select("source", "seq", "place", piece)
        .withColumns(
            {"parameter": parts[0], "value": F.coalesce(F.get(parts, 1), F.lit(""))}
        )
    )
    return (
        parameters.filter("parameter <> ''")
        .groupBy("place", "parameter")
        .agg(
            F.count_distinct("source", "seq").alias("requests"),
            F.count_distinct("value").alias("distinct_values"),
            F.count_distinct("source").alias("sources"),
        )
    )
