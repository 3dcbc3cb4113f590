import itertools
import math
from decimal import Decimal

from pyspark.sql import functions as F

from starhouse.operators.metrics import confusion_metrics, roc_auc_by_group
from starhouse.operators.sampling import class_quotas, stratified_split
from starhouse.plans import model as mdl


def test_quotas_sum_to_ceiling_and_stay_within_one():
    for counts in ({0: 7, 1: 3}, {0: 1, 1: 1}, {0: 10, 1: 0}, {0: 13, 1: 29}, {0: 1}):
        q = class_quotas(counts, 0.25)
        assert sum(q.values()) == math.ceil(0.25 * sum(counts.values()))
        assert all(abs(q[c] - 0.25 * n) <= 1 for c, n in counts.items())


def test_split_is_exact_seeded_and_partition_independent(spark):
    df = spark.range(0, 401).select(F.format_string("STU%05d", "id").alias("student_id"),
                                    (F.col("id") % 3 == 0).cast("int").alias("is_dropout"))
    a = stratified_split(df.repartition(1), "is_dropout", "student_id", 0.25, 42)
    b = stratified_split(df.repartition(11), "is_dropout", "student_id", 0.25, 42)
    c = stratified_split(df, "is_dropout", "student_id", 0.25, 7)
    rows_a = sorted((r.student_id, r.split) for r in a.collect())
    rows_b = sorted((r.student_id, r.split) for r in b.collect())
    rows_c = sorted((r.student_id, r.split) for r in c.collect())
    assert rows_a == rows_b and rows_a != rows_c
    tests = [r for r in a.collect() if r.split == "test"]
    assert len(tests) == math.ceil(0.25 * 401)
    for cls in (0, 1):
        n = df.filter(F.col("is_dropout") == cls).count()
        assert abs(sum(1 for r in tests if r.is_dropout == cls) - 0.25 * n) <= 1


def test_exact_auc_matches_pair_counting(spark):
    rows = [("r", p, y) for p, y in [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1),
                                     (0.8, 0), (0.2, 0), (0.9, 1)]]
    df = spark.createDataFrame(rows, "g string, score double, actual int")
    got = roc_auc_by_group(df, ["g"]).first()
    pos = [p for _, p, y in rows if y == 1]
    neg = [p for _, p, y in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert abs(got.auc - wins / (len(pos) * len(neg))) < 1e-12
    assert (got.positives, got.negatives) == (4, 4)
    one_class = spark.createDataFrame([("x", 0.5, 1)], "g string, score double, actual int")
    assert roc_auc_by_group(one_class, ["g"]).count() == 0


def test_confusion_metrics_zero_denominators(spark):
    df = spark.createDataFrame([("r", 0, 0), ("r", 0, 0)], "g string, predicted int, actual int")
    m = confusion_metrics(df, ["g"]).first()
    assert (m.tp, m.tn, m.precision, m.recall, m.f1, m.accuracy) == (0, 2, 0.0, 0.0, 0.0, 1.0)


def test_tiers_use_unrounded_probability_and_store_four_places(spark):
    import datetime as dt
    df = spark.createDataFrame([(f"S{i}", p) for i, p in
                                enumerate([0.29996, 0.3, 0.5, 0.6, 0.59996])],
                               "student_id string, probability double")
    rows = mdl.score_rows(df, "run", "logistic_regression", dt.datetime(2026, 2, 10)).collect()
    got = [(r.predicted_probability, r.predicted_class, r.risk_tier) for r in rows]
    assert got == [(Decimal("0.3000"), 0, "Low"), (Decimal("0.3000"), 0, "Medium"),
                   (Decimal("0.5000"), 1, "Medium"), (Decimal("0.6000"), 1, "High"),
                   (Decimal("0.6000"), 1, "Medium")]
    assert mdl.score_violations(spark.createDataFrame(
        [("S", Decimal("1.5"), 1, "High")],
        "student_id string, predicted_probability decimal(6,4), predicted_class tinyint, "
        "risk_tier string")).count() == 1


def test_scaler_maps_constant_columns_to_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    scaler = mdl.Scaler.fit(df, ["a", "b"])
    assert scaler.means == {"a": 2.0, "b": 5.0} and scaler.stds == {"a": 1.0, "b": 0.0}
    out = scaler.transform(df).collect()
    assert [(r.a, r.b) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_stand_in_probability_uses_the_digits_of_the_id(spark):
    df = spark.createDataFrame([("STU00001",), ("STU10008",)], "student_id string")
    got = [r.p for r in df.select(mdl.stand_in_probability().alias("p")).collect()]
    assert got[0] == Decimal(1) / Decimal(10007) or abs(float(got[0]) - 1 / 10007) < 1e-15
    assert abs(float(got[1]) - 1 / 10007) < 1e-15
