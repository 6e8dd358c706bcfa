"""An interpretable quality classifier using weighted rules on statistics (RuleFit; Friedman and Popescu, 2008).

Every path in a small boosted forest is a candidate rule, and lasso selects a sparse subset. The result is a single
Spark expression over the document statistics.
"""

import operator
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.llm.kernels.logistic import fit_lasso
from itemsim.llm.kernels.trees import BoostingSettings, Forest, fit_forest
from itemsim.llm.statistics import (
    FEATURES,
    MAX_EXAMPLES,
    sample_training_data,
    feature,
    with_statistics,
)


class Condition(NamedTuple):
    """A predicate that compares a feature with a threshold: `>` if `is_above`, otherwise `<=`."""

    name: str
    is_above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """A logistic model whose log odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the columns added by `with_statistics`."""
        log_odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            matches = reduce(
                operator.and_,
                [condition.holds(feature(condition.name)) for condition in rule],
            )
            log_odds += F.when(matches, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        rules = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    penalty: float = 0.001,
    boosting: BoostingSettings = BoostingSettings(n_trees=24, feature_share=0.5),
    max_examples: int = MAX_EXAMPLES,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_examples` labels (doc_id, quality). A higher `penalty` selects fewer rules.

    Unless both classes are present, the model has no rules and predicts the smoothed fraction of positive labels.
    """
    features, targets = sample_training_data(docs, labels, max_examples)
    forest = fit_forest(features, targets, np.zeros(len(FEATURES), int), boosting)
    columns = dict(zip(FEATURES, features.T))
    # Deduplicate rules that split the examples identically, keeping the shortest.
    unique_rules: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule in sorted(
        {rule for root in forest.roots for rule in _extract_rules(forest, root)},
        key=lambda r: (len(r), r),
    ):
        matches = np.all(
            [condition.holds(columns[condition.name]) for condition in rule], axis=0
        )
        unique_rules.setdefault(
            np.packbits(matches ^ matches[0]).tobytes(), (rule, matches)
        )
    if not unique_rules:
        return RuleEnsemble(forest.bias, {})
    rules, match_masks = zip(*unique_rules.values())
    packed = np.packbits(np.column_stack([targets > 0, *match_masks]), axis=1)
    patterns, counts = np.unique(packed, axis=0, return_counts=True)
    unique_rows = np.unpackbits(patterns, axis=1, count=len(rules) + 1).astype(float)
    intercept, weights = fit_lasso(
        unique_rows[:, 1:], unique_rows[:, 0], counts, penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def with_quality_score(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add the statistics and `score`, the probability of good quality. Null and empty texts have all-zero features."""
    return with_statistics(docs).withColumn("score", ensemble.probability())


def _extract_rules(forest: Forest, node: int, path: Rule = ()) -> Iterator[Rule]:
    """Yield the conditions on the decision path to each descendant of `node`."""
    name = list(FEATURES)[forest.features[node]]
    threshold = float(forest.thresholds[node])
    for is_above, child in zip((False, True), forest.children[node]):
        if child != node:
            child_path = tuple(sorted([*path, Condition(name, is_above, threshold)]))
            yield child_path
            yield from _extract_rules(forest, child, child_path)
