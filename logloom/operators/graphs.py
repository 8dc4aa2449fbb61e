"""Graph algorithms implemented as iterative joins.

Every iteration is materialized to shared scratch storage, so losing an executor costs at most one
iteration. Neighbours are aggregated, never collected, and Spark splits joins skewed by high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.rows import create_empty_df
from logloom.storage import LoopScratch, materialize, materialize_with_metrics

_JUMPS_PER_ITERATION = 3


def find_forest_roots(parents_df: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following its ``parent`` chain.

    A root's parent is null, and every other parent must be a node. Nodes that lead into a cycle
    are omitted. Pointer jumping multiplies the distance covered with every iteration.
    """
    pointers_df = parents_df.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS arrived",
    )
    resolved_df = None
    while True:
        pointers_df, metrics = materialize_with_metrics(
            pointers_df, "pointers", arrived=F.count_if("arrived"), nodes=F.count("*")
        )
        all_pointers_df = (
            pointers_df if resolved_df is None else resolved_df.unionByName(pointers_df)
        )
        resolved_df = all_pointers_df.filter("arrived")
        # Each iteration resolves at least one node as long as any unresolved node can reach a root.
        if metrics["arrived"] in (0, metrics["nodes"]):
            return resolved_df.drop("arrived")
        next_hop_df = all_pointers_df.toDF(
            "root", "next_root", "further", "next_arrived"
        )
        pointers_df = pointers_df.filter("NOT arrived")
        for _ in range(_JUMPS_PER_ITERATION):
            pointers_df = pointers_df.join(next_hop_df, "root").selectExpr(
                "node",
                "next_root AS root",
                "depth + further AS depth",
                "next_arrived AS arrived",
            )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component, given edges from ``a`` to ``b``.

    Self-loops are ignored. Each node points to its smallest neighbour if that is smaller than itself,
    the resulting trees are contracted to their roots, and the edges between trees form the next graph.
    The node count at least halves every two iterations.
    """
    labels_df = None
    while True:
        edges_df = edges_df.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges_df, metrics = materialize_with_metrics(
            edges_df.distinct(), "edges", edges=F.count("*")
        )
        if labels_df is not None and not metrics["edges"]:
            return labels_df

        endpoints_df = edges_df.selectExpr("stack(2, b, a, a, NULL) AS (node, parent)")
        roots_df = find_forest_roots(
            endpoints_df.groupBy("node").agg(F.min("parent").alias("parent"))
        ).drop("depth")
        if labels_df is None:
            labels_df = roots_df.toDF("node", "component")
        else:
            relabelled_df = labels_df.join(
                roots_df.toDF("component", "root"), "component", "left"
            )
            labels_df = materialize(
                relabelled_df.selectExpr(
                    "node", "coalesce(root, component) AS component"
                ),
                "labels",
            )
        edges_df = (
            edges_df.join(roots_df.toDF("a", "root_a"), "a")
            .join(roots_df.toDF("b", "root_b"), "b")
            .selectExpr("root_a AS a", "root_b AS b")
        )


def page_rank(
    links_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank from ``origin`` and ``target`` pairs, one row per link.

    The result has ``node``, ``links_in``, ``links_out`` and ``score``. Dangling nodes (those without
    outgoing links) distribute their score evenly across all nodes.
    """
    edges_df = materialize(
        links_df.groupBy("origin", "target").agg(F.count("*").alias("n")), "edges"
    )
    endpoints_df = edges_df.selectExpr(
        "stack(2, origin, 0L, n, target, n, 0L) AS (node, n_in, n_out)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("n_in").alias("links_in"), F.sum("n_out").alias("links_out")
    )
    nodes_df, node_counts = materialize_with_metrics(
        degrees_df.withColumn("id", F.monotonically_increasing_id()),
        "nodes",
        all=F.count("*"),
        linking=F.count_if(F.col("links_out") > 0),
    )
    if not node_counts["all"]:
        return degrees_df.withColumn("score", F.lit(0.0))
    transitions_df = materialize(
        edges_df.join(
            nodes_df.selectExpr("node AS origin", "id", "links_out"), "origin"
        )
        .join(
            nodes_df.selectExpr(
                "node AS target", "id AS to", "links_out > 0 AS flows_on"
            ),
            "target",
        )
        .selectExpr("id", "to", "flows_on", "n / links_out AS share"),
        "shares",
    )

    def compute_inflows(
        weighted_edges_df: DataFrame, inflows_df: DataFrame, base_score: float
    ) -> DataFrame:
        damped_inflow = (
            F.sum(F.col("share") * (F.zeroifnull("inflow") + base_score)) * damping
        )
        return (
            weighted_edges_df.join(inflows_df, "id", "left")
            .groupBy("to")
            .agg(damped_inflow)
            .toDF("id", "inflow")
        )

    # A node's score is its inflow from incoming links plus a uniform base score that makes the scores
    # sum to 1. Dangling nodes propagate nothing along links, so links to them matter only in the last iteration.
    inflows_df = create_empty_df(links_df.sparkSession, "id long, inflow double")
    inflow_total, base_score, scratch = (
        0.0,
        1 / node_counts["all"],
        LoopScratch("inflows"),
    )
    for remaining_iterations in reversed(range(iterations)):
        propagated_score = damping * (
            inflow_total + base_score * node_counts["linking"]
        )
        if remaining_iterations:
            inflows_df, metrics = scratch.replace(
                compute_inflows(
                    transitions_df.filter("flows_on"), inflows_df, base_score
                ),
                sum=F.sum("inflow"),
            )
            inflow_total = metrics["sum"] or 0.0
        else:
            inflows_df = compute_inflows(transitions_df, inflows_df, base_score)
        base_score = (1 - propagated_score) / node_counts["all"]
    score = (F.zeroifnull("inflow") + base_score).alias("score")
    return nodes_df.join(inflows_df, "id", "left").select(
        "node", "links_in", "links_out", score
    )
