"""Learn a decision list of threshold rules by sequential covering.

Each rule is grown one condition at a time by FOIL gain on the growing set (two thirds of the examples)
and pruned on the pruning set (the remaining third). Covered examples are removed before the next rule
is learned. All counts are computed by Spark aggregations; only small histograms reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logloom.storage import materialize_with_metrics

# Candidate thresholds lie between log-scale bins with a relative width of about 4%, down to about 1e-6.
_BINS_PER_DOUBLING = 16
_RESOLUTION = 2.0**-20

# Minimum support, to avoid fitting noise: a rule must cover both this count and this fraction of positives.
_MIN_POSITIVES = 3
_MIN_POSITIVE_FRACTION = 0.005


@dataclass(frozen=True)
class Condition:
    """A ``feature > threshold`` or ``feature <= threshold`` predicate. Both are false for nulls."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column] | Column) -> Column:
        value = features[self.feature]
        return F.coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            F.lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Column] | Column) -> Column:
        return reduce(
            and_,
            (condition.holds(features) for condition in self.conditions),
            F.lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_decision_list(
    df: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.75,
) -> tuple[Rule, ...]:
    """Learn rules over finite numeric ``features`` that predict when ``target`` is true.

    Rows with a null target are dropped, and duplicate rows are counted individually. Training stops at
    the first rule with precision below ``min_precision``. Returns no rules unless both classes are present.
    """
    feature_struct = F.struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
    examples = df.select(
        feature_struct.alias("features"), target.alias("target")
    ).filter("target IS NOT NULL")
    # Split on the feature hash so that duplicates cannot leak between the growing and pruning sets.
    examples = examples.withColumn(
        "grows", F.pmod(F.xxhash64("features"), F.lit(3)) > 0
    )
    examples, metrics = materialize_with_metrics(
        examples.hint("rebalance"), "examples", targets=F.count_if("target")
    )
    min_positives = max(
        _MIN_POSITIVES, _MIN_POSITIVE_FRACTION * (metrics.get("targets") or 0)
    )

    rules: list[Rule] = []
    while len(rules) < max_rules and (
        conditions := _grow_rule(examples.filter("grows"), max_conditions)
    ):
        rule, coverage = _prune_rule(conditions, examples)
        passes_validation = 2 * coverage.pruning_targets >= coverage.pruning_rows
        if not passes_validation or coverage.targets < max(
            min_positives, min_precision * coverage.rows
        ):
            break
        rules.append(rule)
        examples = examples.filter(~rule.holds(F.col("features")))
    return tuple(rules)


def _grow_rule(examples: DataFrame, max_conditions: int) -> list[Condition]:
    """Greedily add the highest-gain condition while the gain is positive. Ties go to the first feature."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions:
        histograms = groupby(_compute_histograms(examples), key=lambda row: row.feature)
        splits = (split for _, bins in histograms for split in _splits(list(bins)))
        gain, is_pure, condition = max(
            splits, key=lambda split: split[0], default=(0, False, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        if is_pure:
            break
        examples = examples.filter(condition.holds(F.col("features")))
    return conditions


def _compute_histograms(examples: DataFrame) -> list[Row]:
    """Collect each bin's row count, positive count, minimum and maximum, sorted by feature and bin."""
    feature_names = examples.schema["features"].dataType.names
    values = examples.select(
        "target",
        F.posexplode(
            F.array(*(F.col("features")[name] for name in feature_names))
        ).alias("place", "value"),
    )
    signed_log = F.signum("value") * F.log2(F.abs("value") / _RESOLUTION + 1)
    bins = values.filter("value IS NOT NULL").groupBy(
        "place", F.floor(signed_log * _BINS_PER_DOUBLING)
    )
    bin_stats = bins.agg(
        F.count("*").alias("rows"),
        F.count_if("target").alias("targets"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    return sorted(
        bin_stats.withColumn("feature", F.get(F.lit(feature_names), "place")).collect()
    )


def _splits(bins: list[Row]) -> Iterator[tuple[float, bool, Condition]]:
    """Yield ``(gain, is_pure, condition)`` for each candidate split. A pure split covers only positives."""
    total_rows = sum(row.rows for row in bins)
    total_positives = sum(row.targets for row in bins)
    rows_below = positives_below = 0
    for lower, upper in pairwise(bins):
        rows_below = rows_below + lower.rows
        positives_below = positives_below + lower.targets
        threshold = _round_number_between(lower.highest, upper.lowest)
        counts_by_side = {
            False: (rows_below, positives_below),
            True: (total_rows - rows_below, total_positives - positives_below),
        }
        for above, (num_rows, num_positives) in counts_by_side.items():
            if num_positives:
                gain = num_positives * math.log2(
                    num_positives * total_rows / (num_rows * total_positives)
                )
                yield gain, num_positives == num_rows, Condition(
                    lower.feature, above, threshold
                )


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of ``[low, high]``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 4
    )


def _prune_rule(conditions: list[Condition], examples: DataFrame) -> tuple[Rule, Row]:
    """Return the shortest rule prefix with the fewest errors on the pruning set, and its coverage counts."""
    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]

    def compute_coverage(rule: Rule) -> Column:
        is_covered = rule.holds(F.col("features"))
        target = F.col("target")
        in_pruning_set = ~F.col("grows")
        return F.struct(
            F.count_if(is_covered).alias("rows"),
            F.count_if(is_covered & target).alias("targets"),
            F.count_if(is_covered & in_pruning_set).alias("pruning_rows"),
            F.count_if(is_covered & in_pruning_set & target).alias("pruning_targets"),
        )

    coverages = examples.agg(*map(compute_coverage, prefixes)).first()
    return max(
        zip(prefixes, coverages),
        key=lambda pair: 2 * pair[1].pruning_targets - pair[1].pruning_rows,
    )
