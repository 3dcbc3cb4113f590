"""The star schema as one unit: build it from feeds, carry it from run to run.

``load_warehouse`` applies feed rows of any number of runs to a current warehouse (or
to nothing). Given every run at once it rebuilds the state after all batches in one
pass per table; given one run and yesterday's warehouse it is the weekly load. Both
paths share the same keyed merges, so they agree row for row.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.buckets import KeyedTable, saved_tables
from starhouse.operators.merge import Rejections
from starhouse.plans import dimensions as dims
from starhouse.plans import facts
from starhouse.plans.batches import tag_batches
from starhouse.plans.calendar import build_dim_date
from starhouse.session import new_output_dir
from starhouse.sources.feeds import Feeds

DIMENSIONS = ("dim_student", "dim_program", "dim_donor", "dim_department", "dim_employee")
FACTS = ("fact_student_term", "fact_student_outcome", "fact_donation", "fact_staff_hours")
TABLES = ("dim_date", *DIMENSIONS, *FACTS)
SURROGATES = {"dim_student": "student_key", "dim_program": "program_key",
              "dim_donor": "donor_key", "dim_department": "department_key",
              "dim_employee": "employee_key", "dim_date": "date_key"}
BUSINESS_KEYS = {"dim_student": "student_id", "dim_program": "program_code", "dim_donor": "donor_id",
                 "dim_department": "department_name", "dim_employee": "employee_id"}
# Tables that runs change row by row, with the key that deals their rows into buckets. The
# others are small and written whole.
BUCKETED = {"dim_donor": ["donor_id"], "dim_employee": ["employee_id"], "dim_student": ["student_id"],
            "fact_student_term": ["student_key", "term_number"], "fact_student_outcome": ["student_key"],
            "fact_donation": ["donation_id"], "fact_staff_hours": ["employee_key", "date_key"]}
BUCKET_LISTS = "_buckets"


class Warehouse:
    """The tables of the star schema, one attribute each, written under ``path``.

    ``stored`` has the files of the tables built so far. ``rejections`` lists the keys for
    which tables refused a run.
    """

    path: str
    stored: dict[str, KeyedTable]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def register_views(self, prefix: str = "") -> None:
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")


class StoredWarehouse(Warehouse):
    """A warehouse that was written before."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self.stored = path, saved_tables(spark, f"{path}/{BUCKET_LISTS}")
        for name in (*TABLES, "rejections"):
            setattr(self, name, self.stored[name].read())


class LoadedWarehouse(Warehouse):
    """A warehouse being loaded: a table is built and written when it is first asked for.

    A table builds only those it depends on, so a report on donors reads no student feed.
    Each is written once, which cuts its lineage, and read back, so that later scans read
    only the columns and row groups they need. Of a current warehouse in buckets, only
    those that the feeds touch are read and written again.
    """

    def __init__(self, spark: SparkSession, feeds: Feeds, current: Warehouse | None, path: str,
                 keys_of: Warehouse | None = None, buckets: int = 1):
        self.stored, self._buckets = {}, buckets
        self.path, self._spark, self._feeds, self._current = path, spark, feeds, current
        self._keys_of = keys_of
        self._refused: dict[str, Rejections] = {}

    def _before(self, name: str) -> DataFrame | KeyedTable | None:
        if self._current is None:
            return None
        table = getattr(self._current, name)
        return self._current.stored[name] if name in BUCKETED else table

    def _keep(self, name: str, built: DataFrame | tuple[DataFrame, Rejections]) -> DataFrame:
        if isinstance(built, tuple):
            built, self._refused[name] = built
        if self._keys_of is not None and name in BUSINESS_KEYS:
            known = getattr(self._keys_of, name).select(
                SURROGATES[name], F.col(BUSINESS_KEYS[name]).alias("_known"))
            built = built.drop(SURROGATES[name]).join(
                known, F.col(BUSINESS_KEYS[name]).eqNullSafe(F.col("_known"))).drop("_known")
        path, keys = f"{self.path}/{name}", BUCKETED.get(name)
        if keys and self._current is not None:
            self.stored[name] = self._current.stored[name].update(built, path)
        else:
            self.stored[name] = KeyedTable.create(built, keys or built.columns[:1], self._buckets if keys else 1, path)
        return self.stored[name].read()

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep("dim_date", build_dim_date(self._spark, self._before("dim_date")))

    @cached_property
    def dim_donor(self) -> DataFrame:
        return self._keep("dim_donor", dims.load_dim_donor(
            self._before("dim_donor"), self._feeds.donor))

    @cached_property
    def dim_department(self) -> DataFrame:
        return self._keep("dim_department", dims.load_dim_department(
            self._before("dim_department"), self._feeds.employee))

    @cached_property
    def dim_employee(self) -> DataFrame:
        return self._keep("dim_employee", dims.load_dim_employee(
            self._before("dim_employee"), self._feeds.employee, self.dim_department))

    @cached_property
    def dim_program(self) -> DataFrame:
        return self._keep("dim_program", dims.load_dim_program(
            self._before("dim_program"), self._feeds.student, self._feeds.course_lookup))

    @cached_property
    def dim_student(self) -> DataFrame:
        return self._keep("dim_student", dims.load_dim_student(
            self._before("dim_student"), self._feeds.student))

    @cached_property
    def fact_student_term(self) -> DataFrame:
        return self._keep("fact_student_term", facts.load_fact_student_term(
            self._before("fact_student_term"), self._feeds.student, self.dim_student,
            self.dim_program))

    @cached_property
    def fact_student_outcome(self) -> DataFrame:
        return self._keep("fact_student_outcome", facts.load_fact_student_outcome(
            self._before("fact_student_outcome"), self._feeds.student, self.dim_student,
            self.dim_program))

    @cached_property
    def fact_donation(self) -> DataFrame:
        return self._keep("fact_donation", facts.load_fact_donation(
            self._before("fact_donation"), self._feeds.donation, self.dim_donor, self.dim_date))

    @cached_property
    def fact_staff_hours(self) -> DataFrame:
        return self._keep("fact_staff_hours", facts.load_fact_staff_hours(
            self._before("fact_staff_hours"), self._feeds.staff_hours, self.dim_employee,
            self.dim_date))

    @cached_property
    def rejections(self) -> DataFrame:
        """Every table is built first, since each finds its own."""
        self.tables()
        found = [r.as_report() for r in self._refused.values()]
        if self._current is not None:
            found.append(self._current.rejections)
        return self._keep("rejections", reduce(DataFrame.unionByName, found))


def load_warehouse(spark: SparkSession, feeds: Feeds, current: Warehouse | None = None,
                   through: str | None = None, after: str | None = None,
                   path: str | None = None, keys_of: Warehouse | None = None, buckets: int = 1) -> Warehouse:
    """Apply the feed rows of the runs after ``after`` and up to ``through`` (default:
    all runs) to ``current``. Tables are written under ``path``, by default a new folder in
    the shared checkpoint area. With ``keys_of``, members keep the surrogate keys that they
    have in that warehouse, which must know them all. Tables start with ``buckets`` buckets and
    keep the number that they have in ``current``; with one, a run rewrites them whole."""
    tagged = tag_batches(feeds, through=through, after=after)
    return LoadedWarehouse(spark, tagged, current, path or new_output_dir(spark, "warehouse"),
                           keys_of, buckets)


def load_rejections(wh: Warehouse) -> DataFrame:
    """Runs refused per table because a key repeated in them, with those keys."""
    order = F.col("batch_order")
    return wh.rejections.select(
        "table_name",
        F.substring_index(order, "#", -1).alias("load_batch_id"),
        F.to_timestamp(F.substring_index(order, "#", 1), "yyyy-MM-dd'T'HH:mm:ss")
        .cast("timestamp_ntz").alias("run_started_at"),
        "key_columns", "key_values", F.col("rows").cast("bigint").alias("rows"))
