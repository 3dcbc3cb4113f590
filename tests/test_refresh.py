"""The refresh logs what it loses, and never publishes a warehouse that breaks a rule."""

import pytest
from pyspark.sql import functions as F
from starhouse.plans import quality as qc
from starhouse.plans.defects import defect_profile
from starhouse.plans.risk_job import train_and_score
from starhouse.plans.warehouse import TABLES, Warehouse, load_warehouse
from tests.builders import make_feeds


def _feeds(spark, **more):
    # made-up donors, gifts and staff; DON1 comes twice in run2
    g = {"donation_date": "2024-08-01", "payment_method": "ach"}
    return make_feeds(spark, donors=[
        {"run": "run1", "donor_id": "DON1", "region": "MA"},
        {"run": "run2", "donor_id": "DON1", "region": "NY"}, {"run": "run2", "donor_id": "DON1"}],
        gifts=[{"run": "run1", "donation_id": "D1", "donor_id": "DON1", "amount": "5.00", **g},
               {"run": "run2", "donation_id": "D1", "donor_id": "DON1", "amount": "7.00", **g},
               {"run": "run2", "donation_id": "D2", "donor_id": "DON1", "amount": "1.00", **g}], **more)


class Broken(Warehouse):
    """A warehouse with some tables replaced."""

    def __init__(self, good, **bad):
        self.path = good.path
        for name in (*TABLES, "rejections"):
            setattr(self, name, bad.get(name, getattr(good, name)))


def test_failed_error_check_stops_a_strict_run(spark):
    rows = spark.createDataFrame([("a", "Error", True), ("b", "Warning", False)],
                                 "check_name string, severity string, check_passed boolean")
    qc.require_passed(rows)
    with pytest.raises(qc.QualityGateError, match="b"):
        qc.require_passed(rows.withColumn("severity", F.lit("Error")))


def test_failed_fit_is_logged_and_writes_no_scores(spark, tmp_path):
    wh = load_warehouse(spark, make_feeds(spark, students=[{"run": "run1", "student_id": "STU1"}]))

    def fail():
        raise RuntimeError("no fit")

    with pytest.raises(RuntimeError):
        train_and_score(spark, wh, "m1", qc.DEFAULT_NOW, str(tmp_path), fail)
    last = spark.read.parquet(f"{tmp_path}/run_log").orderBy(F.col("run_log_key").desc()).first()
    assert (last.step_name, last.run_status, last.target_object) == ("pipeline_failure", "Failed", "train_models")
    assert not (tmp_path / "score_history").exists()


def test_defect_profile_counts_planted_defects(spark):
    found = {r.defect: r.n for r in defect_profile(_feeds(spark, employees=[
        {"run": "run1", "employee_id": "EMP1"}])).collect()}
    assert found == {"orphan_donor_ids": 0, "duplicate_donation_ids": 1, "outlier_amounts": 0,
                     "null_emails": 3, "null_departments": 1}
