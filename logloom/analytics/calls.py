"""Service dependencies and call trees, built from the request and parent ids in proxy logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.status import is_failure
from logloom.functions.text import null_if_missing
from logloom.functions.times import parse_duration
from logloom.operators.graphs import find_forest_roots
from logloom.operators.rows import deduplicate_lines, aggregate_by_key
from logloom.storage import materialize

UNKNOWN_CALLER = "(unknown)"


def service_map(fields: DataFrame) -> DataFrame:
    """Aggregate calls, failures and response times by caller and callee host from proxy log fields.

    If a request id is reused, its minimum host is the caller. Calls are pre-aggregated before the
    join to their parent, so a parent with many children does not skew the join.
    """
    lines = deduplicate_lines(
        fields,
        "request_id",
        "host",
        null_if_missing("http_x_parent_id").alias("parent_id"),
        is_failure("status").alias("failed"),
        parse_duration("request_time").alias("duration_us"),
    )
    lines = materialize(lines, "calls")
    callers = lines.groupBy(F.col("request_id").alias("parent_id")).agg(
        F.min("host").alias("caller")
    )
    child_stats = (
        lines.filter("parent_id IS NOT NULL")
        .groupBy("parent_id", F.col("host").alias("callee"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if("failed").alias("failures"),
            F.count("duration_us").alias("timed"),
            F.sum(F.col("duration_us").cast("double")).alias("total_us"),
            F.max("duration_us").alias("max_us"),
        )
    )
    return (
        child_stats.join(callers, "parent_id", "left")
        .fillna({"caller": UNKNOWN_CALLER})
        .groupBy("caller", "callee")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("failures").alias("failures"),
            F.try_divide(F.sum("total_us"), F.sum("timed")).alias("mean_duration_us"),
            F.max("max_us").alias("max_duration_us"),
        )
    )


def call_chains(fields: DataFrame) -> DataFrame:
    """Return the root request, depth and call tree size for each request id.

    If a request has several known parents, the smallest id is used. Calls leading into a cycle get nulls.
    """
    edges = fields.select(
        null_if_missing("request_id").alias("node"),
        null_if_missing("http_x_parent_id").alias("parent"),
    )
    edges = materialize(edges.filter("node IS NOT NULL").distinct(), "claims")
    nodes = materialize(edges.select("node").distinct(), "calls")
    valid_edges = edges.join(nodes.toDF("parent"), "parent", "semi")
    parents_by_node = nodes.unionByName(valid_edges, allowMissingColumns=True).groupBy(
        "node"
    )
    node_roots = find_forest_roots(parents_by_node.agg(F.min("parent").alias("parent")))
    tree_sizes = aggregate_by_key(node_roots, "root", F.count("*").alias("tree_size"))
    return nodes.join(node_roots.join(tree_sizes, "root"), "node", "left").selectExpr(
        "node AS request_id", "root AS root_id", "depth", "tree_size"
    )
