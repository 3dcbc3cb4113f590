"""A run rewrites only the buckets that its keys fall in. All rows are made up."""

import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from starhouse.operators.buckets import KeyedTable, save_tables, saved_tables
from starhouse.operators.merge import latest_per_key, upsert
from starhouse.plans.donor_reach import donor_bitmaps, donor_reach, refresh_donor_bitmaps, touched_years
from starhouse.plans.members import member_load_times
from starhouse.plans.quality import run_checks, staging_for
from tests.builders import RUN_TIMES, make_feeds


def _feeds(spark):
    gift = {"donation_date": "2024-08-01", "payment_method": "ach", "amount": "5.00"}
    return make_feeds(
        spark, donors=[{"run": "run1", "donor_id": f"DON{n}", "region": "MA"} for n in range(300)]
        + [{"run": "run2", "donor_id": "DON7", "region": "NY"}, {"run": "run2", "donor_id": "DON999"}],
        gifts=[{"run": "run1", "donation_id": f"D{n}", "donor_id": f"DON{n % 300}", **gift} for n in range(2000)]
        + [{"run": "run2", "donation_id": f"D{n * 100}", "donor_id": "DON999", **gift, "amount": "9.00"} for n in range(10)])


def test_a_table_from_before_load_times_were_kept_still_loads(spark, tmp_path):
    old = spark.createDataFrame([(f"K{n}", "a", "r1", "r1", n) for n in range(50)],
                                "k string, v string, batch_order string, first_batch string, sk long")
    save_tables({"t": KeyedTable.create(old, ["k"], 8, f"{tmp_path}/t1")}, f"{tmp_path}/lists")
    table = saved_tables(spark, f"{tmp_path}/lists")["t"]
    rows = spark.createDataFrame([("K1", "b", "r2", RUN_TIMES["run2"]), ("K99", "c", "r2", RUN_TIMES["run2"])],
                                 "k string, v string, batch_order string, loaded_at_utc timestamp_ntz")
    merged = upsert(table, latest_per_key(rows, ["k"], ["v"]), ["k"], ["v"], "sk")
    assert merged.count() < 50
    found = {r.k: (r.v, r.sk, r.created_at_utc, r.updated_at_utc) for r in table.update(merged, f"{tmp_path}/t2").read().collect()}
    assert len(found) == 51
    assert found["K1"] == ("b", 1, None, RUN_TIMES["run2"]) and found["K2"] == ("a", 2, None, None)
    assert found["K99"] == ("c", 50, RUN_TIMES["run2"], RUN_TIMES["run2"])
    assert table.read().filter(F.col("v") == "a").count() == 50


def test_keys_of_another_number_type_find_their_bucket(spark, tmp_path):
    table = KeyedTable.create(spark.range(100).select(F.col("id").alias("k")), ["k"], 16, f"{tmp_path}/t")
    some = spark.createDataFrame([(3,), (77,)], "k int")
    assert {3, 77} <= {r.k for r in table.touched_by(some).collect()}
    assert table.touched_by(some.limit(0)).count() == 0


def test_only_fiscal_years_that_a_run_touches_get_new_bitmaps(spark, tmp_path):
    days = [20220801, 20230801, 20240801, -1]
    gifts = {f"D{n}": (n * 977 % 70000 if n % 9 else -1, days[n % 4]) for n in range(400)}
    changed = {"D1": (5, 20240901), "D2": (5, 20240801)}

    def version(table):
        return SimpleNamespace(stored={"fact_donation": table}, fact_donation=table.read())

    def frame(rows):
        return spark.createDataFrame([(k, *v) for k, v in rows.items()], "donation_id string, donor_key long, date_key int")
    first = KeyedTable.create(frame(gifts), ["donation_id"], 8, f"{tmp_path}/v1")
    rest = first.touched_by(frame(changed)).filter(~F.col("donation_id").isin(*changed))
    before, after = version(first), version(first.update(rest.unionByName(frame(changed)), f"{tmp_path}/v2"))
    assert touched_years(before, before) == [] and touched_years(after, before) == [2024, 2025]
    found = donor_reach(refresh_donor_bitmaps(donor_bitmaps(before.fact_donation), after, before)).collect()
    given = {(day // 10000 + 1, donor) for donor, day in (gifts | changed).values() if day != -1}
    assert sorted(map(tuple, found)) == [
        (year, len({d for y, d in given if y == year}), len({d for y, d in given if y <= year})) for year in (2023, 2024, 2025)]
