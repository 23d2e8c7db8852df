"""Interpretable quality rules, learned from labels by sequential covering.

Each rule is a conjunction of thresholds on text statistics. It is grown greedily by FOIL gain on
two thirds of the examples and pruned on the rest; then the examples it covers are removed and the
next rule is learned. See Cohen, "Fast Effective Rule Induction" (ICML 1995). Every growth step is
one Spark aggregation, and the final list is one CASE expression, so no Python runs on executors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from operator import add, and_, sub
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, log2, pmod, when

from chalkline.llm.columns import unique_column_name
from chalkline.llm.statistics import (
    FEATURES,
    features,
    build_labelled_features,
    with_statistics,
)
from chalkline.session import checkpoint_df

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Candidate thresholds lie between log-scale bins, so a feature has at most a few hundred bins.
_BINS_PER_DOUBLING = 16


class Condition(NamedTuple):
    """A predicate on one feature: `feature > threshold` if `above`, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, feature_cols: Mapping[str, Column] | DataFrame) -> Column:
        value = feature_cols[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules that reject a document, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, feature_cols: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string column, or null if no rule matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_rule(rule, feature_cols), " AND ".join(map(str, rule))
            )
        return case_expr


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from up to `max_examples` labelled documents.

    Training stops at the first rule whose Laplace-smoothed precision is below `min_precision`. No
    rules are learned unless both classes are present. See `build_labelled_features` for how null,
    duplicate and conflicting labels are handled. Ties in gain go to the condition with the widest
    relative gap between bins.
    """
    examples_df = checkpoint_df(
        build_labelled_features(documents, labels, max_examples)
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        candidates = list(_grow_rule(examples_df, max_conditions))
        if not candidates:
            break
        rule, coverage = max(
            candidates, key=lambda candidate: candidate[1].pruning_value
        )
        if coverage.precision < min_precision:
            break
        rules.append(rule)
        examples_df = examples_df.filter(~_matches_rule(rule, examples_df))
    return DecisionList(tuple(rules))


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add or replace the REPORTED_COUNTS, `base_failed`, `kept` and `rule` columns.

    `base_failed` flags texts that fail the fixed baseline checks: fewer than ten words (including
    null and empty texts), or more than 20% of words in repeated windows. `rule` is the first
    learned rule that rejects the text, and `kept` is true if neither applies. Long texts are not
    truncated, and each row is evaluated independently, regardless of its id.
    """
    stats_col = unique_column_name(documents, "statistics")
    return (
        with_statistics(documents, stats_col)
        .withColumns(_build_verdict_columns(col(stats_col), rules))
        .drop(stats_col)
    )


def keep_good(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter to the rows that `apply_quality_rules` marks as kept, preserving the input schema."""
    stats_col = unique_column_name(documents, "statistics")
    return (
        with_statistics(documents, stats_col)
        .filter(_build_verdict_columns(col(stats_col), rules)["kept"])
        .drop(stats_col)
    )


def _build_verdict_columns(
    statistics: Column, rules: DecisionList
) -> dict[str, Column]:
    num_words = statistics["n_words"]
    is_repetitive = (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * num_words
    )
    base_failed = (num_words < MIN_WORDS) | is_repetitive
    matched_rule = rules.first_match(features(statistics))
    return {name: statistics[name] for name in REPORTED_COUNTS} | {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rule": matched_rule,
    }


class _Coverage(NamedTuple):
    """Counts of the bad and good examples a rule covers in the growing and pruning sets."""

    bad: int
    good: int
    pruning_bad: int
    pruning_good: int

    @property
    def precision(self) -> float:
        return (self.bad + self.pruning_bad + 1) / (sum(self) + 2)

    @property
    def pruning_value(self) -> float:
        return (self.pruning_bad + 1) / (self.pruning_bad + self.pruning_good + 2)

    def gain_over(self, parent: _Coverage) -> float:
        if not self.bad:
            return 0.0
        lift = (
            self.bad
            * (parent.bad + parent.good)
            / (parent.bad * (self.bad + self.good))
        )
        return self.bad * math.log2(lift)


class _Split(NamedTuple):
    gain: float
    gap: float
    condition: Condition
    covered: _Coverage


def _grow_rule(
    examples_df: DataFrame, max_conditions: int
) -> Iterator[tuple[Rule, _Coverage]]:
    """Add conditions greedily, yielding the rule and its coverage after each step.

    Stops early once the rule covers no good example in the growing set or no split has any gain.
    """
    rule: Rule = ()
    while len(rule) < max_conditions:
        best_split = max(
            _candidate_splits(examples_df.filter(_matches_rule(rule, examples_df))),
            default=None,
        )
        if best_split is None or best_split.gain <= 0:
            return
        rule += (best_split.condition,)
        yield rule, best_split.covered
        if not best_split.covered.good:
            return


def _candidate_splits(examples_df: DataFrame) -> Iterator[_Split]:
    """Yield `<=` and `>` splits at the midpoints between each feature's adjacent non-empty bins."""
    is_bad = ~col("good")
    is_pruning = pmod(F.hash("doc_id"), lit(3)) == 0
    filters = (
        is_bad & ~is_pruning,
        ~is_bad & ~is_pruning,
        is_bad & is_pruning,
        ~is_bad & is_pruning,
    )
    histogram_df = (
        examples_df.unpivot(["doc_id", "good"], list(FEATURES), "feature", "value")
        .groupBy("feature", floor(log2("value") * _BINS_PER_DOUBLING))
        .agg(F.min("value"), F.max("value"), *map(count_if, filters))
    )
    bins_by_feature = defaultdict(list)
    for feature, _, min_value, max_value, *counts in histogram_df.collect():
        bins_by_feature[feature].append((min_value, max_value, _Coverage(*counts)))
    for feature, bins in bins_by_feature.items():
        bins.sort()
        counts = (coverage for _, _, coverage in bins)
        *cumulative, total = accumulate(
            counts, lambda acc, x: _Coverage(*map(add, acc, x))
        )
        for below, ((_, low, _), (high, _, _)) in zip(cumulative, pairwise(bins)):
            for above, coverage in (
                (False, below),
                (True, _Coverage(*map(sub, total, below))),
            ):
                condition = Condition(feature, above, (low + high) / 2)
                yield _Split(
                    coverage.gain_over(total), 1 - low / high, condition, coverage
                )


def _matches_rule(
    rule: Iterable[Condition], feature_cols: Mapping[str, Column] | DataFrame
) -> Column:
    return reduce(
        and_, (condition.holds(feature_cols) for condition in rule), lit(True)
    )
