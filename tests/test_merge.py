from pyspark.sql import functions as F

from starhouse.operators.keys import number_rows
from starhouse.plans.batches import run_orders
from starhouse.plans.facts import resolve_key
from starhouse.plans.warehouse import load_warehouse
from tests.builders import make_feeds


def _donors(spark):
    # made-up donors: one changes to NULL, one is new in run2, one is not re-sent
    return make_feeds(spark, donors=[
        {"run": "run1", "donor_id": "DON2", "donor_name": "Bea", "region": "MA"},
        {"run": "run1", "donor_id": "DON1", "donor_name": "Ann", "region": "NY"},
        {"run": "run1", "donor_id": "DON3", "donor_name": "Cy", "region": "CT"},
        {"run": "run1", "donor_id": "  ", "donor_name": "blank id"},
        {"run": "run2", "donor_id": "DON1", "donor_name": "Ann", "region": None},
        {"run": "run2", "donor_id": "DON0", "donor_name": "Dee", "region": "RI"},
    ])


def test_upsert_overwrites_with_nulls_keeps_keys_and_adds_above(spark):
    wh = load_warehouse(spark, _donors(spark))
    rows = {r.donor_id: r for r in wh.dim_donor.collect()}
    assert set(rows) == {"DON0", "DON1", "DON2", "DON3", "UNKNOWN"}
    assert rows["DON1"].region is None and rows["DON3"].region == "CT"
    assert (rows["DON1"].donor_key, rows["DON2"].donor_key, rows["DON3"].donor_key) == (1, 2, 3)
    assert rows["DON0"].donor_key == 4  # first seen later, so above every earlier key
    assert rows["UNKNOWN"].donor_key == -1 and rows["UNKNOWN"].donor_name == "Unknown Donor"


def test_incremental_runs_equal_one_pass_build(spark):
    feeds = _donors(spark)
    once = load_warehouse(spark, feeds).dim_donor
    runs = run_orders(feeds)
    first = load_warehouse(spark, feeds, through=runs[0][0])
    second = load_warehouse(spark, feeds, current=first, after=runs[0][0])
    cols = sorted(once.columns)
    a, b = once.select(*cols), second.dim_donor.select(*cols)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_late_batch_cannot_undo_a_newer_one(spark):
    feeds = _donors(spark)
    runs = run_orders(feeds)
    newer = load_warehouse(spark, feeds, after=runs[0][0])
    replayed = load_warehouse(spark, feeds, current=newer, through=runs[0][0])
    ann = replayed.dim_donor.filter(F.col("donor_id") == "DON1").first()
    assert ann.region is None  # run2's NULL region survives run1 arriving late


def test_repeated_key_rejects_that_run_only(spark):
    # made-up rows: DON5 twice in run2, so run2 is refused for the donor dimension
    feeds = make_feeds(spark, donors=[
        {"run": "run1", "donor_id": "DON5", "donor_name": "Old"},
        {"run": "run2", "donor_id": "DON5", "donor_name": "New A"},
        {"run": "run2", "donor_id": "DON5", "donor_name": "New B"},
        {"run": "run2", "donor_id": "DON6", "donor_name": "Also refused"},
        {"run": "run3", "donor_id": "DON7", "donor_name": "Fine"},
    ])
    wh = load_warehouse(spark, feeds)
    names = {r.donor_id: r.donor_name for r in wh.dim_donor.collect()}
    assert names == {"DON5": "Old", "DON7": "Fine", "UNKNOWN": "Unknown Donor"}
    rejected = wh.rejections.filter(F.col("table_name") == "dim_donor").collect()
    assert [(r.key_values, r.rows) for r in rejected] == [("DON5", 2)]


def test_number_rows_is_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 1000).withColumn("g", (F.col("id") % 3).cast("int")) \
        .withColumn("k", F.xxhash64("id"))
    results = []
    for parts in (1, 7, 16):
        numbered = number_rows(df.repartition(parts), ["k", "id"], out="n", groups=["g"],
                               num_partitions=parts)
        results.append(sorted((r.id, r.n) for r in numbered.collect()))
    assert results[0] == results[1] == results[2]
    by_group = {}
    for r in number_rows(df, ["k", "id"], out="n", groups=["g"]).collect():
        by_group.setdefault(r.g, []).append(r.n)
    for g, ns in by_group.items():
        assert sorted(ns) == list(range(1, len(ns) + 1))


def test_upsert_takes_newer_rows_only_and_numbers_new_keys(spark):
    from starhouse.operators.merge import latest_per_key, upsert
    base = spark.createDataFrame(
        [("A", "a1", "r1", "r1"), ("B", "b1", "r1", "r1"), ("C", "c1", "r1", "r1")],
        "k string, v string, batch_order string, first_batch string")
    current = upsert(None, base, ["k"], ["v"], "sk")
    rows = spark.createDataFrame([("B", None, "r2"), ("D", "d2", "r2"), ("A", "a0", "r0")],
                                 "k string, v string, batch_order string")
    merged = upsert(current, latest_per_key(rows, ["k"], ["v"]), ["k"], ["v"], "sk")
    found = merged.select("k", "v", "sk", "batch_order").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("A", "a1", 1, "r1"), ("B", None, 2, "r2"), ("C", "c1", 3, "r1"), ("D", "d2", 4, "r2")], key=str)


def test_program_keys_are_the_same_for_runs_together_and_one_by_one(spark):
    # made-up students; course 9 isn't in the lookup and arrives in run2
    feeds = make_feeds(spark, students=[
        {"run": "run1", "student_id": "STU1", "course": "2"},
        {"run": "run2", "student_id": "STU2", "course": "9"}])
    first = run_orders(feeds)[0][0]
    later = load_warehouse(spark, feeds, current=load_warehouse(spark, feeds, through=first), after=first)
    together = load_warehouse(spark, feeds)
    keys = [{r.program_code: r.program_key for r in wh.dim_program.collect()} for wh in (later, together)]
    assert keys[0] == keys[1] == {None: -1, "1": 1, "2": 2, "3": 3, "9": 4}


def test_a_table_reads_only_the_feeds_it_needs(spark):
    wh = load_warehouse(spark, _donors(spark))
    wh.dim_department.collect()
    assert [name for name in wh.__dict__ if name.startswith(("dim_", "fact_"))] == ["dim_department"]


def test_keys_match_under_a_collation_only_when_asked(spark):
    dim = spark.createDataFrame([(-1, "Unknown", "r0"), (1, "HR", "r1"), (2, "hr", "r2"), (3, "IT", "r2")],
                                "department_key long, department_name string, first_batch string")
    rows = spark.createDataFrame([("hr ", "r2"), ("HR", "r2"), ("hr", "r2"), ("it", "r1"), ("It", "r3"), (None, "r3"), (" HR", "r3")],
                                 "label string, batch_order string")

    def keys(**options):
        found = resolve_key(rows, dim, "label", "department_name", "department_key", **options)
        return {r.label: r.department_key for r in found.collect()}
    assert keys() == {"hr ": -1, "HR": 1, "hr": 2, "it": -1, "It": -1, None: -1, " HR": -1}
    assert keys(collation="UTF8_LCASE_RTRIM") == {"hr ": 1, "HR": 1, "hr": 1, "it": -1, "It": 3, None: -1, " HR": -1}
