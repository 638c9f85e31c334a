"""Hyperparameters for the tree models."""

from dataclasses import dataclass

MIN_LEAF_ROWS = 20


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for a gradient-boosted tree model.

    Training ends after ``max_rounds``, or stops early once ``patience`` consecutive rounds fail to
    improve the best validation score. Spark has no penalty on leaf values, so ``min_leaf_rows``
    provides regularization instead.
    """

    depth: int
    learning_rate: float
    max_rounds: int = 400
    patience: int = 20
    min_leaf_rows: int = MIN_LEAF_ROWS


CLASSIFIER_SETTINGS = BoostingSettings(depth=5, learning_rate=0.045)
REGRESSOR_SETTINGS = BoostingSettings(depth=4, learning_rate=0.2)
