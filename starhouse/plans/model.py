"""Dropout-risk model: split, scale, fit two candidates, pick one, score, store.

Training and scoring run as ``pyspark.ml`` jobs on the executors; only fitted
parameters and a handful of metrics reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.measures import risk_tier
from starhouse.operators.metrics import confusion_metrics
from starhouse.operators.sampling import stratified_split
from starhouse.plans.features import FEATURES

LOGISTIC = "logistic_regression"
BOOSTED = "gradient_boosting"
MODEL_VERSION = "v2"
LABEL = "is_dropout"
THRESHOLD = 0.5
SEED = 42
TEST_FRACTION = 0.25
LOGISTIC_MAX_ITER = 1000
TREES, TREE_DEPTH, LEARNING_RATE = 200, 3, 0.1
ROWS_PER_TASK = 20_000
STAND_IN_MODULUS = 10007


def split_training(training: DataFrame, seed: int = SEED,
                   test_fraction: float = TEST_FRACTION) -> DataFrame:
    """student_id, is_dropout, split ('train'/'test') plus the features."""
    return stratified_split(training, LABEL, "student_id", test_fraction, seed)


def assemble(df: DataFrame, columns: list[str] = FEATURES, out: str = "features") -> DataFrame:
    """Features as doubles in one vector column."""
    as_double = df.withColumns({c: F.col(c).cast("double") for c in columns})
    return VectorAssembler(inputCols=columns, outputCol=out).transform(as_double)


def fit_scaler(train: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """feature, mean, std (population) over the training rows: one aggregate."""
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}")
                        for i, c in enumerate(columns)],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}")
                        for i, c in enumerate(columns)])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{i}").alias("mean"),
                 F.col(f"s_{i}").alias("std")) for i, c in enumerate(columns)])))


@dataclass(frozen=True)
class Scaler:
    means: dict[str, float]
    stds: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, columns: list[str] = FEATURES) -> "Scaler":
        rows = fit_scaler(train, columns).collect()
        return cls({r["feature"]: r["mean"] or 0.0 for r in rows},
                   {r["feature"]: r["std"] or 0.0 for r in rows})

    def transform(self, df: DataFrame) -> DataFrame:
        """x -> (x - mean) / std, and 0 when std is 0."""
        return df.withColumns({
            c: (F.lit(0.0) if not self.stds[c] else
                (F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.stds[c]))
            for c in self.means})


def train_logistic(train_std: DataFrame) -> Model:
    """L2 logistic regression, C = 1: penalty 1 / n_train on the mean loss."""
    n = train_std.count()
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=LOGISTIC_MAX_ITER,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=1e-8)
    return lr.fit(assemble(train_std).withColumn(LABEL, F.col(LABEL).cast("double")))


def train_boosted_trees(train: DataFrame, trees: int = TREES, depth: int = TREE_DEPTH,
                        seed: int = SEED) -> Model:
    """Boosting runs several small jobs per tree, so rows are gathered into few partitions first."""
    train = train.coalesce(max(1, train.count() // ROWS_PER_TASK))
    gbt = GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=trees, maxDepth=depth,
                        stepSize=LEARNING_RATE, seed=seed, cacheNodeIds=True,
                        checkpointInterval=10)
    return gbt.fit(assemble(train).withColumn(LABEL, F.col(LABEL).cast("double")))


def predict(model: Model, df: DataFrame, scaler: Scaler | None = None) -> DataFrame:
    """Adds ``probability`` (of dropout, a double) to the rows of ``df``."""
    inputs = scaler.transform(df) if scaler is not None else df
    scored = model.transform(assemble(inputs))
    prob = vector_to_array(F.col("probability"))[1]
    keep = [c for c in df.columns if c not in FEATURES]
    return scored.select(*keep, prob.alias("probability"))


def evaluate(scored: DataFrame, label: str = LABEL) -> dict:
    """Exact ROC AUC (no binning) plus F1, precision and recall at p >= 0.5."""
    with_label = scored.withColumn("_y", F.col(label).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="_y",
                                        metricName="areaUnderROC", numBins=0
                                        ).evaluate(with_label)
    m = confusion_metrics(
        scored.select((F.col("probability") >= THRESHOLD).cast("int").alias("predicted"),
                      F.col(label).alias("actual")), []).first()
    return {"auc": float(auc), "f1": m["f1"], "precision": m["precision"],
            "recall": m["recall"]}


@dataclass(frozen=True)
class Candidate:
    """A fitted model, the scaler of its inputs if it needs one, and its test metrics."""

    model: Model
    scaler: Scaler | None
    metrics: dict

    def score(self, features: DataFrame) -> DataFrame:
        return predict(self.model, features, self.scaler)


def fit_candidate(split: DataFrame, name: str, trees: int = TREES) -> Candidate:
    """Fit one model on the train split and measure it on the test split."""
    train = split.filter(F.col("split") == "train")
    scaler = Scaler.fit(train) if name == LOGISTIC else None
    model = train_logistic(scaler.transform(train)) if scaler else train_boosted_trees(train, trees)
    return Candidate(model, scaler, evaluate(
        predict(model, split.filter(F.col("split") == "test"), scaler)))


@dataclass(frozen=True)
class Candidates:
    """The fitted candidates by name."""

    fitted: dict[str, Candidate]

    @property
    def winner(self) -> str:
        """Higher test AUC wins; a tie goes to the logistic model."""
        return max((LOGISTIC, BOOSTED), key=lambda name: self.fitted[name].metrics["auc"])

    def comparison(self, spark) -> DataFrame:
        rows = [(name, *(c.metrics[m] for m in ("auc", "f1", "precision", "recall")),
                 name == self.winner) for name, c in self.fitted.items()]
        schema = "model_algorithm string, auc double, f1 double, precision double, " \
                 "recall double, selected boolean"
        return spark.createDataFrame(rows, schema)

    def score(self, features: DataFrame) -> DataFrame:
        return self.fitted[self.winner].score(features)


def fit_candidates(split: DataFrame, trees: int = TREES) -> Candidates:
    return Candidates({name: fit_candidate(split, name, trees) for name in (LOGISTIC, BOOSTED)})


def score_students(candidates: Candidates, features: DataFrame) -> DataFrame:
    """student_id, probability, predicted_class (p >= 0.5), risk_tier (unrounded p)."""
    scored = candidates.score(features)
    p = F.col("probability")
    return scored.select("student_id", p,
                         (p >= THRESHOLD).cast("tinyint").alias("predicted_class"),
                         risk_tier(p).alias("risk_tier"))


def stand_in_probability(student_id="student_id"):
    """(n mod 10007) / 10007 for n = the digits of the student id, in exact decimals."""
    digits = F.regexp_replace(F.col(student_id), "[^0-9]", "")
    n = F.when(digits != "", digits).try_cast("decimal(38,0)")
    return (F.pmod(n, F.lit(STAND_IN_MODULUS)).cast("decimal(30,20)")
            / F.lit(STAND_IN_MODULUS).cast("decimal(5,0)"))


SCORE_COLUMNS = ["student_id", "model_run_id", "model_version", "model_algorithm",
                 "scored_at_utc", "predicted_probability", "predicted_class", "risk_tier"]


def score_rows(scored: DataFrame, run_id: str, algorithm: str, now: dt.datetime,
               probability: str = "probability") -> DataFrame:
    """Stored score rows: class and tier from the unrounded probability, then the
    probability rounded half-up to 4 places."""
    p = F.col(probability)
    return scored.select(
        "student_id", F.lit(run_id).alias("model_run_id"),
        F.lit(MODEL_VERSION).alias("model_version"), F.lit(algorithm).alias("model_algorithm"),
        F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("scored_at_utc"),
        F.round(p.cast("decimal(38,20)"), 4).cast("decimal(6,4)").alias("predicted_probability"),
        (p >= THRESHOLD).cast("tinyint").alias("predicted_class"),
        risk_tier(p).alias("risk_tier"))


def score_violations(scores: DataFrame) -> DataFrame:
    """Rows breaking the score table's rules: probability 0-1, class 0/1, tier domain."""
    p = F.col("predicted_probability")
    return scores.filter(
        p.isNull() | (p < 0) | (p > 1) | ~F.col("predicted_class").isin(0, 1)
        | F.col("predicted_class").isNull() | ~F.col("risk_tier").isin("Low", "Medium", "High")
        | F.col("risk_tier").isNull())


SCORE_HISTORY_SCHEMA = T.StructType([
    T.StructField("risk_score_key", T.LongType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("model_run_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("model_algorithm", T.StringType()),
    T.StructField("scored_at_utc", T.TimestampNTZType()),
    T.StructField("predicted_class", T.ByteType()),
    T.StructField("risk_tier", T.StringType()),
    T.StructField("predicted_probability", T.DecimalType(6, 4)),
])
