from itertools import accumulate
from os.path import dirname
from random import Random

from pyspark.sql import functions as F
from logloom.analytics.traffic import heavy_hitter_urls
from logloom.operators.graphs import connected_components, find_forest_roots, page_rank
from logloom.operators.ordered import (
    with_preceding_max,
    with_quantile_blocks,
    with_running_sums,
)
from logloom.operators.quantiles import exact_quantiles
from logloom.storage import Folder, passing_scratch, scratch_path
from tests.support.compare import assert_rows, collect_rows


def test_find_forest_roots_resolves_deep_chains_and_excludes_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 300))]
    cycles = [(1000, 1000), (1001, 1002), (1002, 1003), (1003, 1001), (1004, 1003)]
    parents = spark.createDataFrame(
        [*chain, *cycles, (2000, None)], "node int, parent int"
    )
    assert_rows(
        find_forest_roots(parents),
        [*((node, 0, node) for node in range(300)), (2000, 2000, 0)],
    )


def test_connected_components_on_long_randomly_ordered_paths(spark):
    paths = [Random(start).sample(range(start, 120, 2), 60) for start in (0, 1)]
    edges = [(a, b) for path in paths for a, b in zip(path, path[1:])]
    components = connected_components(
        spark.createDataFrame([*edges, (500, 500)], "a int, b int")
    )
    assert_rows(components, [(node, node % 2) for node in range(120)])


def test_page_rank_single_iteration(spark):
    links = spark.createDataFrame(
        [("a", "b"), ("a", "b"), ("a", "c")], "origin string, target string"
    )
    base_rank = 0.15 / 3 + 0.85 * 2 / 9
    expected = [
        ("a", 0, 3, base_rank),
        ("b", 2, 0, base_rank + 0.85 * 2 / 9),
        ("c", 1, 0, base_rank + 0.85 / 9),
    ]
    assert_rows(page_rank(links, iterations=1), expected)


def test_page_rank_keeps_only_latest_iteration_on_disk(spark):
    links = spark.createDataFrame(
        [("a", "b"), ("b", "a")], "origin string, target string"
    )
    with passing_scratch(spark):
        ranks = page_rank(links, iterations=4)
        assert (
            len(Folder(spark, dirname(scratch_path(spark, "any"))).names("inflows"))
            == 1
        )
        assert_rows(ranks, [("a", 1, 1, 0.5), ("b", 1, 1, 0.5)])


def test_running_aggregates_carry_across_blocks(spark):
    values = Random(3).choices(range(-50, 50), k=200)
    rows = [("k", i**8, value) for i, value in enumerate(values)]
    blocks = with_quantile_blocks(
        spark.createDataFrame(rows, "key string, seq long, v long"), "seq", 9
    )
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] < 40

    sums = with_running_sums(blocks, ["key"], "seq", ["v"]).sort("seq")
    assert collect_rows(sums.select("v_running", "v_total")) == [
        (s, sum(values)) for s in accumulate(values)
    ]
    maxima = with_preceding_max(blocks, ["key"], "seq", "v").sort("seq")
    assert [row.v_before for row in maxima.collect()] == [
        None,
        *accumulate(values[:-1], max),
    ]


def test_quantile_ranks_avoid_floating_point_error(spark):
    df = spark.range(-49, 51).withColumn("key", F.lit("k"))
    quantiles = exact_quantiles(df, ["key"], "id", {"p7": 0.07, "p55": 0.55, "most": 1})
    assert collect_rows(quantiles) == [("k", 100, -43, 5, 50)]


def test_finds_heavy_hitters_when_url_cardinality_exceeds_counters(spark):
    url_expr = "CASE WHEN id % 3 = 0 THEN '/hot' WHEN id % 30 = 1 THEN '/warm' ELSE concat('/', id) END"
    requests = spark.range(0, 90_000, numPartitions=3).selectExpr(f"{url_expr} AS url")
    estimates = {
        url: estimate
        for url, estimate, _ in collect_rows(heavy_hitter_urls(requests, 0.03, 0.01))
    }
    assert estimates.keys() == {"/hot", "/warm"}
    assert (
        30_000 - 900 <= estimates["/hot"] <= 30_000
        and 3_000 - 900 <= estimates["/warm"] <= 3_000
    )
