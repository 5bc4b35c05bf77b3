"""Versioned storage for trained models and their evaluation metrics."""

import logging
import uuid

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from moodgrid.sources.files import Journal

log = logging.getLogger(__name__)


class ModelStore:
    """A directory of versions of one model. Each save adds a version, so scoring can continue during training."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = path
        self._versions = Journal(spark, f"{path}/versions")

    def save(self, model: MLWritable | DataFrame, report: dict) -> None:
        """Save a fitted MLlib model or a DataFrame of weights as the current version."""
        folder = f"model-{uuid.uuid4().hex[:12]}"
        if isinstance(model, DataFrame):
            model.write.parquet(f"{self._path}/{folder}")
        else:
            model.save(f"{self._path}/{folder}")
        self._versions.add({"folder": folder, "report": report})
        log.info("Saved a model in %s: %s", self.location, report)

    def declines(self, examples: DataFrame) -> bool:
        """Warn and return True if ``examples`` is empty, in which case the caller should skip training."""
        is_empty = examples.isEmpty()
        if is_empty:
            log.warning(
                "There are no rows to train on, so no version is added to %s",
                self._path,
            )
        return is_empty

    @property
    def has_model(self) -> bool:
        """Whether a model has been saved. Without one, predictions fall back to neutral defaults."""
        return self._versions.number > 0

    @property
    def location(self) -> str:
        """The path of the current version."""
        return f"{self._path}/{self._current['folder']}"

    @property
    def report(self) -> dict:
        """The metrics saved with the current version."""
        return self._current["report"]

    @property
    def _current(self) -> dict:
        if not self._versions.latest:
            raise FileNotFoundError(f"No model has been saved in {self._path}")
        return self._versions.latest
