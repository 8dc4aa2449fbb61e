"""General-purpose DataFrame transformation helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.storage import materialize

LINE_KEY = ("source", "seq")

# A single projection, mapping the names of new columns to their expressions.
Step = dict[str, Column]


def compute_once(rows: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply chained projections and add the final step's columns behind a predicate pushdown barrier.

    Spark pushes a filter below a projection by inlining the projected expressions, which re-parses a
    parsed column for every reference. It can't do so through a generator, so the new columns pass
    through one that yields a single row. Filters on the other columns are still pushed down to the
    scan.

    The generator consumes the whole row, which makes codegen start a new method here. A whole
    parser in one method is too large for the JVM to JIT-compile, and runs at half the speed.
    """
    *intermediate_steps, final_step = steps
    passthrough_cols = [
        _quote_identifier(name) for name in rows.columns if name not in final_step
    ]
    for step in intermediate_steps:
        rows = rows.withColumns(step)
    rows = rows.select(
        *passthrough_cols, *(column.alias(name) for name, column in final_step.items())
    )
    row_struct_sql = f"struct(struct({', '.join(passthrough_cols)}) AS _passed, {', '.join(map(_quote_identifier, final_step))})"
    return rows.selectExpr(*passthrough_cols, f"inline(array({row_struct_sql}))").drop(
        "_passed"
    )


def quoted_columns(rows: DataFrame) -> list[str]:
    """Return the column names, backtick-quoted so that names with special characters can be selected."""
    return [_quote_identifier(name) for name in rows.columns]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer recognize it as empty and prune it."""
    return spark.createDataFrame([], schema).limit(0)


def deduplicate_lines(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate redelivered lines, keeping the line key and the given columns.

    Rows with the same key are exact duplicates, so ``distinct`` is sufficient. Projecting first reduces
    the shuffle size, and the shuffle key is unique per line, so no source or client can cause skew.
    """
    return rows.select(*LINE_KEY, *columns).distinct()


def latest_versions(
    rows: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, breaking ties arbitrarily."""
    version_rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc(version_col))
    )
    return rows.withColumn("age", version_rank).filter("age = 1").drop("age")


def explode_map(rows: DataFrame, map_col: str) -> DataFrame:
    """Explode a map into one row per entry, replacing it with ``name`` and ``value`` columns.

    A plain ``explode`` would make Spark build each map twice, once just to check whether it is empty.
    """
    exploded_df = rows.select("*", F.explode_outer(map_col).alias("name", "value"))
    return exploded_df.filter("name IS NOT NULL").drop(map_col)


def aggregate_by_key(rows: DataFrame, key_col: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by ``key_col`` and materialize the result for joining back to potentially skewed rows.

    Spark can't split a hot key in a join that directly follows an aggregation. Once materialized, the
    aggregates are broadcast if small enough, and otherwise qualify for skew join optimization.
    """
    return materialize(rows.groupBy(key_col).agg(*agg_exprs), "totals")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
