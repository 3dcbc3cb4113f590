"""Versions of the dropout-risk model, so that regular scoring needs no new fit."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from starhouse.plans.model import BOOSTED, LABEL, LOGISTIC, TREES, Candidate, Scaler, fit_candidates, split_training
from starhouse.sources.versions import new_version, publish_version, published_versions

MODEL_TYPES = {LOGISTIC: LogisticRegressionModel, BOOSTED: GBTClassificationModel}
DETAILS = ("model_algorithm string, means map<string,double>, stds map<string,double>, metrics map<string,double>")


def store_best_model(training: DataFrame, root: str, batch_id: str, trees: int = TREES) -> bool:
    """Fit both candidates and publish the better one under ``root``, named after the newest run it has seen.

    False, and nothing is stored, if ``training`` lacks dropouts or graduates.
    """
    training = training.checkpoint(eager=True)
    if training.select(LABEL).distinct().count() < 2:
        return False
    candidates = fit_candidates(split_training(training), trees)
    best = candidates.fitted[candidates.winner]
    path = new_version(root)
    best.model.write().save(f"{path}/model")
    scaler = best.scaler
    metrics = {name: None if value is None else float(value) for name, value in best.metrics.items()}
    row = (candidates.winner, scaler and scaler.means, scaler and scaler.stds, metrics)
    training.sparkSession.createDataFrame([row], DETAILS).coalesce(1).write.parquet(f"{path}/details")
    publish_version(training.sparkSession, root, path, batch_id)
    return True


def stored_model(spark: SparkSession, root: str, number: int | None = None) -> Candidate:
    """A published model (default: the newest), ready to score; nothing is fitted."""
    versions = published_versions(spark, root)
    chosen = versions[-1] if number is None else next(v for v in versions if v["number"] == number)
    details = spark.read.schema(DETAILS).parquet(f"{chosen['path']}/details").first()
    scaler = Scaler(details["means"], details["stds"]) if details["means"] else None
    model = MODEL_TYPES[details["model_algorithm"]].load(f"{chosen['path']}/model")
    return Candidate(model, scaler, details["metrics"])
