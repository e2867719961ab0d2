"""Persistence for a model and its run outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.ml import Model
from pyspark.sql import DataFrame

from footfall.sources.folders import Folder
from footfall.sources.tables import create_table, literal_table
from footfall.sources.versioned import build_once, is_built


class ModelStore:
    """A folder with one saved model under ``model`` and each run's output tables under ``runs/<time>``.

    The first run trains and saves the model. Later runs on the same folder score with it without retraining.
    """

    def __init__(self, folder: Folder):
        self._model = folder / "model"
        self.run = (
            folder
            / "runs"
            / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    def has_model(self) -> bool:
        return is_built(self._model)

    def model(self, model_class: type[Model], train_fn: Callable[[], Model]) -> Model:
        """Load the saved Spark ML model as ``model_class``, or train it with ``train_fn`` and save it if missing."""
        trained_models = []

        def train_and_save(folder: Folder) -> None:
            trained_models.append(train_fn())
            trained_models[0].save(folder.path)

        model_folder = build_once(self._model, train_and_save)
        return (
            trained_models[0] if trained_models else model_class.load(model_folder.path)
        )

    def model_table(self, train_fn: Callable[[], DataFrame]) -> DataFrame:
        """Load a model stored as a table of arbitrary size, training and saving it first if missing."""
        model_folder = build_once(
            self._model, lambda folder: train_fn().write.parquet(folder.path)
        )
        return model_folder.spark.read.parquet(model_folder.path)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write an output table for this run and return the stored table."""
        return create_table(df, self.run / name)

    def record(self, **metrics: float | None) -> None:
        """Write this run's ``quality`` table, with one row per metric."""
        rows = [{"metric": metric, "value": value} for metric, value in metrics.items()]
        self.table(
            "quality",
            literal_table(
                self.run.spark, {"metric": "string", "value": "double"}, rows
            ).coalesce(1),
        )
