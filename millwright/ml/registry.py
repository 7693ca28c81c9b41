"""Registry of named, versioned models, each stored with its features and evaluation metrics."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame

from millwright.ml.boosting import BoostedModel
from millwright.sources.tables import TableFolder

_MODEL_CARD_SCHEMA = (
    "name STRING, version STRING, features ARRAY<STRING>, metrics MAP<STRING, DOUBLE>"
)


class ModelRegistry:
    """Stores models under ``<folder>/models/<name>/<version>``."""

    def __init__(self, tables: TableFolder):
        self.tables = tables

    def _entry(self, name: str, version: str) -> TableFolder:
        return self.tables.subfolder(f"models/{name}/{version}")

    def has(self, name: str, version: str) -> bool:
        return self._entry(name, version).is_complete("card")

    def save(
        self,
        model: BoostedModel,
        name: str,
        version: str,
        metrics: Mapping[str, float | None],
    ) -> None:
        """Register a model, overwriting any existing one with the same name and version."""
        entry = self._entry(name, version)
        model.ensemble.write().overwrite().save(f"{entry.folder}/ensemble")
        card = dict(
            name=name, version=version, features=model.features, metrics=dict(metrics)
        )
        card_query = f"SELECT inline(array(from_json(:card, '{_MODEL_CARD_SCHEMA}')))"
        entry.replace(
            "card", self.tables.spark.sql(card_query, args={"card": json.dumps(card)})
        )

    def card(self, name: str, version: str) -> DataFrame:
        """Read the model card: one row with the name, version, feature list and metrics."""
        return self._entry(name, version).read("card", _MODEL_CARD_SCHEMA)

    def load(self, name: str, version: str) -> BoostedModel:
        """Load a registered model, or raise ``LookupError`` if it does not exist."""
        if not self.has(name, version):
            raise LookupError(f"No model {name} {version} under {self.tables.folder}")
        ensemble = GBTRegressionModel.load(
            f"{self._entry(name, version).folder}/ensemble"
        )
        return BoostedModel(tuple(self.card(name, version).first().features), ensemble)
