"""Reporting views over the warehouse: the only layer analysts query.

Each function takes a :class:`~starhouse.plans.warehouse.Warehouse` and returns a
DataFrame; facts are aggregated by surrogate key before they meet wide dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.measures import ratio
from starhouse.plans.calendar import known_days
from starhouse.plans.warehouse import DIMENSIONS, FACTS, SURROGATES, Warehouse

DEFAULT_AS_OF = dt.date(2026, 2, 10)
GIFT_CAP = 100000

# Donor lifecycle by days since the last gift: active within a year, lapsing within two.
LIFECYCLE_ACTIVE_DAYS = 365
LIFECYCLE_LAPSING_DAYS = 730


def calendar_view(wh: Warehouse) -> DataFrame:
    """The calendar without its Unknown member."""
    cols = ["date_key", "full_date", "day_of_month", "day_name", "day_of_week", "is_weekend",
            "week_of_year", "month_number", "month_name", "quarter_number", "calendar_year",
            "fiscal_year", "fiscal_quarter"]
    return known_days(wh.dim_date).select(*cols)


def calendar_coverage(wh: Warehouse) -> DataFrame:
    return known_days(wh.dim_date).agg(
        F.count(F.lit(1)).alias("total_rows"), F.min("full_date").alias("earliest_date"),
        F.max("full_date").alias("latest_date"))


def _fiscal_days(wh: Warehouse) -> DataFrame:
    """date_key -> fiscal_year (Unknown day included, as 1900). Fixed size: broadcast."""
    return F.broadcast(wh.dim_date.select("date_key", "fiscal_year"))


def _gift_totals(gifts: DataFrame, keys: list[str]) -> DataFrame:
    return gifts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("gift_count"),
        F.count_distinct("donor_key").alias("unique_donor_count"),
        F.sum("amount").cast("decimal(22,2)").alias("total_raised"),
        F.sum(F.when(F.col("donor_key") == -1, F.col("amount")).otherwise(F.lit(0)))
        .cast("decimal(22,2)").alias("raised_from_unknown_donors"))


def donations_by_fiscal_year(wh: Warehouse, cap: float | None = None) -> DataFrame:
    """Per fiscal year of gifts with a known date: count, unique donors (all unknown
    donors count as one), total, average gift and the amount from unknown donors.
    With ``cap``, gifts above it are left out."""
    gifts = wh.fact_donation.filter(F.col("date_key") != -1)
    if cap is not None:
        gifts = gifts.filter(F.col("amount") <= F.lit(cap))
    gifts = gifts.join(_fiscal_days(wh), "date_key")
    totals = _gift_totals(gifts, ["fiscal_year"])
    return totals.select(
        F.col("fiscal_year").cast("smallint"), "gift_count", "unique_donor_count",
        "total_raised", ratio("total_raised", "gift_count", 2, 12).alias("avg_gift_size"),
        "raised_from_unknown_donors")


def donations_by_fiscal_year_clean(wh: Warehouse, cap: float = GIFT_CAP) -> DataFrame:
    return donations_by_fiscal_year(wh, cap)


def giving_by_campaign_fiscal_year(wh: Warehouse) -> DataFrame:
    """Gift count, donors and total per campaign text (as stored) and fiscal year."""
    gifts = wh.fact_donation.filter(F.col("date_key") != -1).join(_fiscal_days(wh), "date_key")
    totals = _gift_totals(gifts, ["campaign", "fiscal_year"])
    return totals.select("campaign", F.col("fiscal_year").cast("smallint"), "gift_count",
                         "unique_donor_count", "total_raised")


def approx_unique_donors_by_fiscal_year(wh: Warehouse, rsd: float = 0.02) -> DataFrame:
    """Gift counts with a HyperLogLog++ estimate of distinct donors per fiscal year.

    With relative standard deviation 0.02, 95% of estimates fall within about 4%.
    """
    gifts = wh.fact_donation.filter(F.col("date_key") != -1).join(_fiscal_days(wh), "date_key")
    return gifts.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("gift_count"),
        F.approx_count_distinct("donor_key", rsd).alias("unique_donor_count_approx")
    ).select(F.col("fiscal_year").cast("smallint"), "gift_count", "unique_donor_count_approx")


def donation_exclusions(wh: Warehouse, cap: float = GIFT_CAP) -> DataFrame:
    """Gifts above the cap, any date, with the resolved donor's name."""
    big = wh.fact_donation.filter(F.col("amount") > F.lit(cap))
    donors = wh.dim_donor.select("donor_key", "donor_name")
    days = F.broadcast(wh.dim_date.select("date_key", F.col("full_date").alias("donation_date")))
    return big.join(donors, "donor_key", "left").join(days, "date_key", "left").select(
        "donation_id", "donor_name", "donation_date", "amount", "campaign",
        F.lit("amount_over_100k").alias("exclusion_reason"))


def donation_reconciliation(wh: Warehouse, cap: float = GIFT_CAP) -> DataFrame:
    """raw (dated gifts) - clean (dated gifts within the cap) - excluded (over the cap,
    any date). One pass over the fact."""
    amount = F.col("amount")
    dated = F.col("date_key") != -1
    sums = wh.fact_donation.agg(
        F.sum(F.when(dated, amount)).cast("decimal(32,2)").alias("raw_total"),
        F.sum(F.when(dated & (amount <= F.lit(cap)), amount)).cast("decimal(32,2)")
        .alias("clean_total"),
        F.sum(F.when(amount > F.lit(cap), amount)).cast("decimal(22,2)").alias("excluded_total"))
    return sums.withColumn(
        "reconciliation_delta",
        (F.col("raw_total") - F.col("clean_total") - F.col("excluded_total"))
        .cast("decimal(34,2)"))


def donor_giving_summary(wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per known donor: lifetime gifts and giving, first and latest gift dates (an
    unknown gift date counts as 1900-01-01), days since the last gift and stage."""
    days = F.broadcast(wh.dim_date.select("date_key", "full_date"))
    per_donor = (wh.fact_donation.filter(F.col("donor_key") != -1).join(days, "date_key")
                 .groupBy("donor_key").agg(
                     F.count(F.lit(1)).alias("lifetime_gift_count"),
                     F.sum("amount").alias("_giving"),
                     F.min("full_date").alias("first_gift_date"),
                     F.max("full_date").alias("most_recent_gift_date")))
    donors = wh.dim_donor.filter(F.col("donor_key") != -1)
    joined = donors.join(per_donor, "donor_key", "left")
    since = F.datediff(F.lit(as_of), F.col("most_recent_gift_date"))
    stage = (F.when(F.col("most_recent_gift_date").isNull(), "never_gave")
             .when(since <= LIFECYCLE_ACTIVE_DAYS, "active")
             .when(since <= LIFECYCLE_LAPSING_DAYS, "lapsing").otherwise("lapsed"))
    return joined.select(
        "donor_id", "donor_name", "donor_type", "region", "donor_since_date",
        F.coalesce("lifetime_gift_count", F.lit(0)).cast("bigint").alias("lifetime_gift_count"),
        F.coalesce(F.col("_giving"), F.lit(0)).cast("decimal(22,2)").alias("lifetime_giving"),
        "first_gift_date", "most_recent_gift_date",
        since.cast("int").alias("days_since_last_gift"), stage.alias("lifecycle_stage"))


def top_donors(wh: Warehouse, k: int = 5, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The k known donors with the highest lifetime giving (ties: smaller donor_id)."""
    summary = donor_giving_summary(wh, as_of)
    top = summary.orderBy(F.col("lifetime_giving").desc(), F.col("donor_id")).limit(k)
    w = Window.orderBy(F.col("lifetime_giving").desc(), F.col("donor_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "donor_id",
                      "donor_name", "lifetime_giving", "lifetime_gift_count")


def donor_lifecycle_by_region(wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    summary = donor_giving_summary(wh, as_of)
    return summary.groupBy("region", "lifecycle_stage").agg(
        F.count(F.lit(1)).alias("donors"),
        F.sum("lifetime_giving").cast("decimal(32,2)").alias("lifetime_giving"))


def donor_retention_by_fiscal_year(wh: Warehouse) -> DataFrame:
    """Per fiscal year with dated gifts from known donors: donors, how many are new,
    retained from the year before, or back after a gap; donors of the year before who
    did not give again; and the retention rate in percent (NULL with no prior donors).

    Gifts collapse to one row per donor and year first (map-side), so the per-donor
    window only sees a donor's distinct giving years.
    """
    years = (wh.fact_donation.filter((F.col("date_key") != -1) & (F.col("donor_key") != -1))
             .join(_fiscal_days(wh), "date_key").select("donor_key", "fiscal_year").distinct())
    prev = F.lag("fiscal_year").over(Window.partitionBy("donor_key").orderBy("fiscal_year"))
    flagged = years.withColumn("_prev", prev)
    per_year = flagged.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(F.col("_prev").isNull()).alias("new_donors"),
        F.count_if(F.col("_prev") == F.col("fiscal_year") - 1).alias("retained_donors"),
        F.count_if(F.col("_prev") < F.col("fiscal_year") - 1).alias("reactivated_donors"))
    prior = per_year.select((F.col("fiscal_year") + 1).alias("fiscal_year"),
                            F.col("donors").alias("_prior"))
    out = per_year.join(prior, "fiscal_year", "left")
    return out.select(
        F.col("fiscal_year").cast("smallint"), "donors", "new_donors", "retained_donors",
        "reactivated_donors",
        (F.coalesce(F.col("_prior"), F.lit(0)) - F.col("retained_donors"))
        .alias("lapsed_donors"),
        ratio("retained_donors", "_prior", 2, 5, 100).alias("retention_rate_pct"))


def staff_hours_by_department(wh: Warehouse) -> DataFrame:
    """Per known department and fiscal year (unknown dates as 1900): employees with a
    log, total hours and mean hours per log."""
    emp = wh.dim_employee.filter(F.col("department_key") != -1).select(
        "employee_key", "department_key")
    depts = wh.dim_department.select("department_key", "department_name")
    hours = (wh.fact_staff_hours.join(emp, "employee_key").join(_fiscal_days(wh), "date_key")
             .groupBy("department_key", "fiscal_year").agg(
                 F.count_distinct("employee_key").alias("active_employee_count"),
                 F.sum("hours_logged").alias("_total"),
                 F.count("hours_logged").alias("_n")))
    return hours.join(depts, "department_key").select(
        "department_name", F.col("fiscal_year").cast("smallint"), "active_employee_count",
        F.col("_total").cast("decimal(16,2)").alias("total_hours"),
        ratio("_total", "_n", 2, 6).alias("avg_weekly_hours_per_log"))


def _outcomes_with_program(wh: Warehouse) -> DataFrame:
    programs = wh.dim_program.select("program_key", "program_name")
    return wh.fact_student_outcome.join(programs, "program_key", "left")


def dropout_rate_by_program(wh: Warehouse) -> DataFrame:
    """Per known program: students with an outcome (Enrolled included), dropouts, rate."""
    rows = wh.fact_student_outcome.filter(F.col("program_key") != -1)
    per_program = rows.groupBy("program_key").agg(
        F.count(F.lit(1)).alias("total_students"),
        F.sum("is_dropout").cast("bigint").alias("dropout_count"))
    programs = wh.dim_program.select("program_key", "program_name")
    return per_program.join(programs, "program_key").groupBy("program_name").agg(
        F.sum("total_students").cast("bigint").alias("total_students"),
        F.sum("dropout_count").cast("bigint").alias("dropout_count")
    ).withColumn("dropout_rate_pct", ratio("dropout_count", "total_students", 2, 5, 100))


def student_summary(wh: Warehouse) -> DataFrame:
    """One wide row per known student: attributes, outcome, both terms, macro indicators."""
    t = F.col("term_number")
    terms = wh.fact_student_term.groupBy("student_key").agg(*[
        F.max(F.when(t == n, F.col(m))).alias(f"sem{n}_{m}")
        for n in (1, 2) for m in ("units_enrolled", "units_approved", "units_grade",
                                   "approval_rate")])
    outcome = _outcomes_with_program(wh).select(
        "student_key", "program_name", "outcome_status", "is_dropout", "unemployment_rate",
        "inflation_rate", "gdp")
    students = wh.dim_student.filter(F.col("student_key") != -1)
    joined = students.join(outcome, "student_key", "left").join(terms, "student_key", "left")
    return joined.select(
        "student_id", "gender", "age_at_enrollment", "marital_status", "nationality",
        "is_international", "is_scholarship_holder", "is_debtor", "tuition_fees_up_to_date",
        "attendance_type", "program_name", "outcome_status", "is_dropout",
        "sem1_units_enrolled", "sem1_units_approved", "sem1_units_grade", "sem1_approval_rate",
        "sem2_units_enrolled", "sem2_units_approved", "sem2_units_grade", "sem2_approval_rate",
        (F.col("sem2_approval_rate") - F.col("sem1_approval_rate")).cast("decimal(16,10)")
        .alias("approval_rate_delta"),
        "unemployment_rate", "inflation_rate", "gdp")


def table_row_counts(wh: Warehouse) -> DataFrame:
    """Rows per dimension (without Unknown) and per fact, as one union of counts."""
    parts = []
    for name in (*DIMENSIONS, *FACTS):
        df = getattr(wh, name)
        if name in SURROGATES:
            df = df.filter(F.col(SURROGATES[name]) != -1)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_member_counts(wh: Warehouse) -> DataFrame:
    gifts = wh.fact_donation.agg(F.count_if(F.col("donor_key") == -1).alias("n")).select(
        F.lit("donation rows on Unknown donor").alias("check_name"), "n")
    hours = wh.fact_staff_hours.agg(F.count_if(F.col("employee_key") == -1).alias("n")).select(
        F.lit("staff_hours rows on Unknown employee").alias("check_name"), "n")
    return gifts.unionByName(hours)
