"""Scoring and persistence for linear models bundled with their preprocessing."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame

from latebird.models.linear import LinearModel
from latebird.operators.encoding import CategoryCodes, RobustScale
from latebird.operators.reshape import create_small_df
from latebird.sources.store import Store


@dataclass(frozen=True)
class LinearBundle:
    """Named linear models that share one categorical encoding, each with its own scaler."""

    codes: CategoryCodes
    models: Mapping[str, LinearModel]

    def predict(self, df: DataFrame, suffix: str) -> DataFrame:
        """Add category codes and a ``<model><suffix>`` prediction, null for unseen categories."""
        predictions = {
            name + suffix: model.prediction() for name, model in self.models.items()
        }
        return self.codes.apply(df).withColumns(predictions)

    def save(self, store: Store, name: str) -> None:
        """Write a new version with a ``codes`` table and a ``models`` table of one JSON row."""
        models = {
            model_name: asdict(model) for model_name, model in self.models.items()
        }
        payload = json.dumps({"categorical": self.codes.columns, "models": models})
        with store.new_version(name) as path:
            self.codes.table.write.parquet(f"{path}/codes")
            create_small_df(store.spark, [(payload,)], "json string").write.parquet(
                f"{path}/models"
            )

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        """Load the current version. No training data is needed."""
        path = store.current(name)
        read_parquet = store.spark.read.parquet
        payload = json.loads(read_parquet(f"{path}/models").first().json)
        models = {
            model_name: LinearModel(
                model["intercept"],
                model["weights"],
                model["scale"] and RobustScale(**model["scale"]),
            )
            for model_name, model in payload["models"].items()
        }
        return cls(
            CategoryCodes(tuple(payload["categorical"]), read_parquet(f"{path}/codes")),
            models,
        )
