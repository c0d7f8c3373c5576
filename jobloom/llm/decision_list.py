"""Decision lists, learned by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the examples that no earlier rule covers, then pruned on the
remaining third (Fürnkranz and Widmer, 1994; Cohen, 1995). All counting runs in Spark; only
fixed-size histograms are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, percentile, pmod, struct, when

from jobloom.sources.storage import materialize

_NUM_QUANTILES = 32


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, statistics: Column) -> Column:
    return reduce(and_, [condition.holds(statistics) for condition in rule], lit(True))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of threshold conditions that flags a row as bad."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Column) -> Column:
        """Return the 1-based index of the first rule matching the statistics struct, or null."""
        case_expr = when(lit(False), 0)
        for rule_number, rule in enumerate(self.rules, start=1):
            case_expr = case_expr.when(_covers(rule, statistics), rule_number)
        return case_expr

    def sql(self) -> str:
        """Render ``first_match`` as a SQL expression over columns named after the statistics."""
        branches = [
            f"  WHEN {' AND '.join(map(str, rule))} THEN {rule_number}\n"
            for rule_number, rule in enumerate(self.rules, start=1)
        ]
        return f"CASE\n{''.join(branches)}END" if branches else "CAST(NULL AS INT)"


def learn_decision_list(
    examples: DataFrame, min_support: int = 2, min_precision: float = 0.8
) -> DecisionList:
    """Learn rules that predict ``bad`` from ``statistics``, a struct of non-null numbers.

    ``draw`` is any hash of the row and selects the holdout set for pruning. Training stops at the
    first rule that fails on the holdout set, covers fewer than ``min_support`` new bad rows, or has
    precision below ``min_precision``. The list is empty unless there are both good and bad rows.
    """
    training_df = materialize(examples.select("statistics", "bad", "draw"), "examples")
    thresholds = _find_candidate_thresholds(training_df)
    training_df = training_df.withColumn("pruning", pmod("draw", 3) == 0)
    model = DecisionList()
    while True:
        uncovered_df = training_df.filter(model.first_match(col("statistics")).isNull())
        grown_rule = _grow_rule(uncovered_df.filter(~col("pruning")), thresholds)
        rule = grown_rule and _prune_rule(
            grown_rule, uncovered_df, min_support, min_precision
        )
        if not rule:
            return model
        model = DecisionList((*model.rules, rule))


def _find_candidate_thresholds(examples: DataFrame) -> dict[str, list[float]]:
    """Return each statistic's split thresholds: midpoints between good and bad row quantiles."""
    names = examples.select("statistics.*").columns
    probabilities = [step / _NUM_QUANTILES for step in range(_NUM_QUANTILES + 1)]
    quantiles = [
        percentile(col("statistics")[name], probabilities).alias(name) for name in names
    ]
    class_quantiles = examples.groupBy("bad").agg(*quantiles).collect()
    values_by_name = {
        name: sorted({value for row in class_quantiles for value in row[name]})
        for name in names
    }
    return {
        name: sorted(
            {float(f"{(low + high) / 2:.4g}") for low, high in pairwise(values)}
        )
        for name, values in values_by_name.items()
        if len(values) > 1
    }


def _grow_rule(examples: DataFrame, thresholds: Mapping[str, Sequence[float]]) -> Rule:
    """Greedily add the condition with the highest information gain until no gain is positive."""
    rule: Rule = ()
    while thresholds:
        gains = _compute_condition_gains(
            examples.filter(_covers(rule, col("statistics"))), thresholds
        )
        best = max(gains, key=gains.get)
        if gains[best] <= 0:
            break
        # Break ties with the median threshold to leave a margin on both sides.
        ties = [
            other
            for other in gains
            if other[:2] == best[:2] and gains[other] == gains[best]
        ]
        rule += (ties[len(ties) // 2],)
    return rule


def _compute_condition_gains(
    covered_df: DataFrame, thresholds: Mapping[str, Sequence[float]]
) -> dict[Condition, float]:
    """Compute the FOIL information gain of every candidate condition from a single histogram."""
    bins_sql = ", ".join(
        f"'{name}', size(filter(array({', '.join(f'{split!r}D' for split in splits)}),"
        f" cut -> cut < statistics.`{name}`))"
        for name, splits in thresholds.items()
    )
    binned_df = covered_df.selectExpr(
        f"explode(map({bins_sql})) AS (statistic, bin)", "bad"
    )
    counts = {
        tuple(row[:3]): row[3]
        for row in binned_df.groupBy(binned_df.columns).count().collect()
    }

    gains = {}
    for name, splits in thresholds.items():
        cumulative_bad, cumulative_good = (
            list(
                accumulate(
                    counts.get((name, bin_index, is_bad), 0)
                    for bin_index in range(len(splits) + 1)
                )
            )
            for is_bad in (True, False)
        )
        total_bad = cumulative_bad[-1]
        total_good = cumulative_good[-1]
        for split, num_bad, num_good in zip(splits, cumulative_bad, cumulative_good):
            gains[Condition(name, False, split)] = _foil_gain(
                num_bad, num_good, total_bad, total_good
            )
            counts_above = total_bad - num_bad, total_good - num_good
            gains[Condition(name, True, split)] = _foil_gain(
                *counts_above, total_bad, total_good
            )
    return gains


def _foil_gain(num_bad: int, num_good: int, total_bad: int, total_good: int) -> float:
    return num_bad and num_bad * math.log2(
        num_bad * (total_bad + total_good) / (total_bad * (num_bad + num_good))
    )


def _prune_rule(
    rule: Rule, examples: DataFrame, min_support: int, min_precision: float
) -> Rule:
    """Return the prefix with the best holdout precision, or an empty rule if it is too weak."""
    prefixes = [rule[:length] for length in range(len(rule) + 1)]
    is_bad = col("bad")
    is_holdout = col("pruning")

    def count_coverage(prefix: Rule) -> Column:
        is_covered = _covers(prefix, col("statistics"))
        return struct(
            count_if(is_covered).alias("rows"),
            count_if(is_covered & is_bad).alias("bad"),
            count_if(is_covered & is_holdout).alias("unseen_rows"),
            count_if(is_covered & is_holdout & is_bad).alias("unseen_bad"),
        )

    totals, *coverage = examples.agg(*map(count_coverage, prefixes)).first()
    precisions = [
        (counts.unseen_bad + 1) / (counts.unseen_rows + 2) for counts in coverage
    ]
    if totals.unseen_bad:
        best_index = precisions.index(max(precisions))
        passes_holdout = precisions[best_index] > 0.5
    else:
        best_index = len(rule) - 1
        passes_holdout = not coverage[best_index].unseen_rows
    meets_minimums = coverage[best_index].bad >= max(
        min_support, min_precision * coverage[best_index].rows
    )
    return rule[: best_index + 1] if passes_holdout and meets_minimums else ()
