"""Compute exact per-group quantiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.ordered import BLOCK, magnitude_block, with_running_sums


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **count_exprs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with each count's running sum and total."""
    histogram_df = df.groupBy(*group_cols, value_col).agg(
        *(count.alias(name) for name, count in count_exprs.items())
    )
    return with_running_sums(
        histogram_df.withColumn(BLOCK, magnitude_block(value_col)),
        group_cols,
        value_col,
        list(count_exprs),
    )


def value_at_quantile(value_col: str, count: str, probability: float) -> Column:
    """Aggregate a cumulative histogram to the value at 1-based rank ``ceil(probability * n)``."""
    fraction = Fraction(str(probability))
    rank = F.col(f"{count}_running")
    total = F.col(f"{count}_total")
    return F.min(
        F.when(
            rank * fraction.denominator >= total * fraction.numerator, F.col(value_col)
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight: Column | int = 1,
) -> DataFrame:
    """Return each group's count ``n`` and one column per named quantile, without interpolation.

    :param weight: the number of observations each row represents
    """
    histogram_df = cumulative_histogram(
        df, group_cols, value_col, n=F.sum(F.lit(weight))
    )
    quantiles = (
        value_at_quantile(value_col, "n", probability).alias(name)
        for name, probability in probabilities.items()
    )
    return histogram_df.groupBy(*group_cols).agg(F.sum("n").alias("n"), *quantiles)
