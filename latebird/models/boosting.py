"""Early stopping for gradient boosting, based on validation scores.

Spark's built-in rule stops at the first tree that brings no improvement, although scores often dip
and recover. This module applies patience-based early stopping after every tree instead. Scores
that need a fitted model (custom scorers or very deep trees) are computed after training for a
budget of rounds, which is increased if it is too small. The budget affects only the runtime.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from latebird.models.growth import MAX_DEPTH, Scores, tasks_for
from latebird.models.settings import BoostingSettings
from latebird.models.staged import (
    BoostedTrees,
    auc_by_round,
    first_rounds,
    squared_error_by_round,
)
from latebird.models.training import TrainingSet

# Overfitting starts after about sqrt(rows) / (_OVERFITTING_SCALE * learning_rate) rounds.
_OVERFITTING_SCALE = 65
_BUDGET_GROWTH = 2


class BoostingResult(NamedTuple):
    """The ensemble up to the round at which boosting stopped, and its best round."""

    trees: BoostedTrees
    best_round: int

    def best(self) -> BoostedTrees:
        """Return the ensemble truncated to the best round."""
        return first_rounds(self.trees, self.best_round)


def boost(
    training_set: TrainingSet,
    estimator_cls: type[Estimator],
    settings: BoostingSettings,
    scorer: Callable[[BoostedTrees, DataFrame], Scores] | None = None,
) -> BoostingResult:
    """Train boosted trees until validation AUC (squared error for regressors) stops improving.

    ``scorer`` optionally computes custom per-round scores to maximize. Without validation rows,
    all ``max_rounds`` rounds are trained and kept.
    """
    params = {"maxDepth": settings.depth, "stepSize": settings.learning_rate}

    def fit_trees(
        num_rounds: int, should_stop: Callable[[Scores], bool] | None = None
    ) -> BoostedTrees:
        return training_set.fit(
            estimator_cls,
            settings.min_leaf_rows,
            should_stop,
            maxIter=num_rounds,
            **params
        )

    try:
        return _grow_with_early_stopping(training_set, fit_trees, settings, scorer)
    finally:
        training_set.release(estimator_cls, settings.min_leaf_rows, **params)


def _grow_with_early_stopping(
    training_set: TrainingSet,
    fit_trees: Callable[..., BoostedTrees],
    settings: BoostingSettings,
    scorer: Callable[[BoostedTrees, DataFrame], Scores] | None,
) -> BoostingResult:
    if training_set.train_rows < 2 * settings.min_leaf_rows:
        # Too few rows to split, so the first tree is already the best constant predictor.
        return BoostingResult(fit_trees(1), 1)
    if not training_set.validation_rows:
        return BoostingResult(fit_trees(settings.max_rounds), settings.max_rounds)
    if not scorer and settings.depth <= MAX_DEPTH:
        return _grow_incrementally(fit_trees, settings)

    scorer = scorer or _default_scores
    expected_rounds = math.sqrt(training_set.train_rows) / (
        _OVERFITTING_SCALE * settings.learning_rate
    )
    budget = initial_budget = settings.patience + math.ceil(expected_rounds)
    validation = training_set.validation.coalesce(
        tasks_for(training_set.validation_rows)
    )
    while True:
        trees = fit_trees(min(budget, settings.max_rounds))
        best_round, stop_round = stopping_point(
            scorer(trees, validation), settings.patience
        )
        if stop_round or budget >= settings.max_rounds:
            return BoostingResult(
                first_rounds(trees, stop_round or settings.max_rounds), best_round
            )
        # After a plateau, a few extra rounds usually confirm the best score. Try this only once,
        # to limit the number of passes over the validation set.
        has_plateaued = (
            budget == initial_budget and budget - best_round >= settings.patience / 4
        )
        budget = (
            best_round + 2 * settings.patience
            if has_plateaued
            else _BUDGET_GROWTH * budget
        )


def _grow_incrementally(
    fit_trees: Callable[..., BoostedTrees], settings: BoostingSettings
) -> BoostingResult:
    best_round = 1

    def should_stop(scores: Scores) -> bool:
        nonlocal best_round
        best_round, stop_round = stopping_point(scores, settings.patience)
        return stop_round is not None

    trees = fit_trees(settings.max_rounds, should_stop)
    return BoostingResult(trees, best_round)


def _default_scores(trees: BoostedTrees, validation: DataFrame) -> Scores:
    if isinstance(trees, GBTClassificationModel):
        return [
            row.validation_auc
            for row in sorted(auc_by_round(trees, validation).collect())
        ]
    return [-error for error in squared_error_by_round(trees, validation)]


def stopping_point(scores: Scores, patience: int) -> tuple[int, int | None]:
    """Return the best round (1-based) and the early stopping round, or None if not triggered.

    Tied or undefined scores do not count as an improvement.
    """
    best_round = 1
    for current_round, score in enumerate(scores, start=1):
        if score is not None and score > scores[best_round - 1]:
            best_round = current_round
        if current_round - best_round >= patience:
            return best_round, current_round
    return best_round, None
