"""Seeded, exact stratified splits that do not depend on partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.keys import number_rows


def class_quotas(counts: dict, fraction: float) -> dict:
    """Per-class test counts summing to ceil(fraction * n), each within 1 of
    fraction * class count: floors first, then the largest remainders get one more."""
    total = sum(counts.values())
    target = math.ceil(fraction * total - 1e-9)
    quotas = {c: math.floor(fraction * n + 1e-9) for c, n in counts.items()}
    spare = target - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (-(fraction * counts[c] - quotas[c]), str(c)))
    for c in by_remainder[:spare]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, key: str, test_fraction: float = 0.25,
                     seed: int = 42, out: str = "split") -> DataFrame:
    """Mark each row 'train' or 'test' so every class gives up its exact quota.

    Rows are ranked within their class by a seeded hash of the key (then the key), and
    the lowest ranks form the test split. Only the per-class counts reach the driver.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
              .collect()}
    quotas = class_quotas(counts, test_fraction)
    ranked = number_rows(
        df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))),
        [F.col("_h"), F.col(key)], out="_rank", groups=[label])
    quota = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(q))
                         for c, q in quotas.items()], F.lit(0))
    return ranked.withColumn(out, F.when(F.col("_rank") <= quota, "test").otherwise("train")
                             ).drop("_h", "_rank")
