"""Store evaluation metrics and small parameters, such as centroids, alongside a model."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillflow.storage.folder import Folder

_PREFIX = "figures-"


def save_metrics(spark: SparkSession, path: str, metrics: Mapping[str, object]) -> None:
    """Save a training run's metrics to the model directory, keeping those of earlier runs."""
    folder = Folder(spark, path)
    version = folder.last_number(_PREFIX) + 1
    folder.write_text(f"{_PREFIX}{version}.json", json.dumps(metrics, indent=2))


def load_metrics(spark: SparkSession, path: str) -> dict:
    """Load the latest metrics from the model directory."""
    folder = Folder(spark, path)
    return json.loads(folder.read_text(f"{_PREFIX}{folder.last_number(_PREFIX)}.json"))
