"""Model persistence. Each model's folder has a ``model.json``, written last as a commit marker."""

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators.detector import AnomalyDetector
from tallydesk.operators.features import SYMBOL_STATISTICS
from tallydesk.operators.forest import IsolationForest
from tallydesk.operators.logistic import LogisticModel
from tallydesk.schemas import FOREST_NODES
from tallydesk.sources import storage
from tallydesk.sources.tables import read_dataset, write_dataset


def _write_metadata(
    spark: SparkSession, folder: str, metadata: dict[str, Any] | None
) -> None:
    storage.write_json(spark, f"{folder}/model.json", metadata)


def _read_metadata(spark: SparkSession, folder: str) -> dict[str, Any]:
    metadata = storage.read_json(spark, f"{folder}/model.json")
    if metadata is None:
        raise FileNotFoundError(f"There is no completely saved model in {folder}.")
    return metadata


def save_forest(
    nodes_df: DataFrame, features: Sequence[str], folder: str
) -> IsolationForest:
    """Save a forest's nodes, feature order and sample size, and return the saved forest."""
    spark = nodes_df.sparkSession
    _write_metadata(spark, folder, None)
    write_dataset(nodes_df, f"{folder}/nodes")
    forest = IsolationForest(
        read_dataset(spark, f"{folder}/nodes", FOREST_NODES), features
    )
    _write_metadata(
        spark, folder, {"features": list(features), "sample_size": forest.sample_size}
    )
    return forest


def load_forest(spark: SparkSession, folder: str) -> IsolationForest:
    """Load the forest saved in ``folder`` by :func:`save_forest`."""
    features = _read_metadata(spark, folder)["features"]
    return IsolationForest(
        read_dataset(spark, f"{folder}/nodes", FOREST_NODES), features
    )


def save_statistics(statistics_df: DataFrame, folder: str) -> DataFrame:
    """Mark the model as incomplete and save the baseline symbol statistics for its features."""
    _write_metadata(statistics_df.sparkSession, folder, None)
    write_dataset(statistics_df, f"{folder}/symbol_statistics")
    return load_statistics(statistics_df.sparkSession, folder)


def load_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the symbol statistics of the model in ``folder``."""
    return read_dataset(spark, f"{folder}/symbol_statistics", SYMBOL_STATISTICS)


def save_logistic(
    spark: SparkSession, model: LogisticModel | None, folder: str
) -> None:
    """Save a logistic model, or record that none could be fitted."""
    _write_metadata(spark, folder, {"fit": model and asdict(model)})


def load_logistic(spark: SparkSession, folder: str) -> LogisticModel | None:
    """Load the model saved in ``folder`` by :func:`save_logistic`."""
    params = _read_metadata(spark, folder)["fit"]
    return params and LogisticModel(**params)


def detector_forest_path(folder: str) -> str:
    """Return the forest path for the detector in ``folder``."""
    return f"{folder}/forest"


def save_detector_threshold(
    spark: SparkSession, threshold: float | None, folder: str
) -> None:
    """Save the threshold, completing a detector whose statistics and forest are in ``folder``."""
    _write_metadata(spark, folder, {"cut": threshold})


def load_detector(spark: SparkSession, folder: str) -> AnomalyDetector:
    """Load the detector saved in ``folder``."""
    threshold = _read_metadata(spark, folder)["cut"]
    forest = load_forest(spark, detector_forest_path(folder))
    return AnomalyDetector(load_statistics(spark, folder), forest, threshold)
