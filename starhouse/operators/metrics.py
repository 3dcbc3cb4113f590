"""Binary classification metrics as grouped aggregates (one group per model run)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _safe_ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_metrics(scored: DataFrame, groups: Sequence[str], predicted: str = "predicted",
                      actual: str = "actual") -> DataFrame:
    """tp, fp, tn, fn, accuracy, precision, recall and F1 per group; a ratio is 0
    when its denominator is 0."""
    p, a = F.col(predicted) == 1, F.col(actual) == 1
    agg = scored.groupBy(*groups).agg(
        F.count_if(p & a).alias("tp"), F.count_if(p & ~a).alias("fp"),
        F.count_if(~p & ~a).alias("tn"), F.count_if(~p & a).alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    return agg.select(
        *groups, "tp", "fp", "tn", "fn",
        _safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _safe_ratio(2 * precision * recall, precision + recall).alias("f1"))


def roc_auc_by_group(scored: DataFrame, groups: Sequence[str], score: str = "score",
                     actual: str = "actual") -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked right,
    ties counting one half.

    Rows are first collapsed to one row per group and distinct score (with positive and
    negative counts), so the ranking window runs over distinct scores only. Scores of
    bounded precision (such as stored 4-place probabilities) keep that table small.
    """
    per_score = scored.groupBy(*groups, score).agg(
        F.count_if(F.col(actual) == 1).alias("_pos"),
        F.count_if(F.col(actual) == 0).alias("_neg"))
    below = Window.partitionBy(*groups).orderBy(score).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    agg = ranked.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_wins"),
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"))
    agg = agg.filter((F.col("positives") > 0) & (F.col("negatives") > 0))
    return agg.select(*groups, (F.col("_wins") / (F.col("positives") * F.col("negatives")))
                      .cast("double").alias("auc"), "positives", "negatives")
