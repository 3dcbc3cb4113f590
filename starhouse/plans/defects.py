"""Profile of the defects planted in (or found on) the raw feeds, over all batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.parsing import safe_number
from starhouse.sources.feeds import Feeds

OUTLIER_AMOUNT = 100000


def defect_profile(feeds: Feeds) -> DataFrame:
    """orphan_donor_ids, duplicate_donation_ids, null_emails, null_departments and
    outlier_amounts as (defect, n) rows; each feed is aggregated once."""
    known = feeds.donor.select(F.col("donor_id").alias("_known")).distinct()
    orphans = (feeds.donation.join(known, F.col("donor_id") == F.col("_known"), "left_anti")
               .agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("orphan_donor_ids").alias("defect"), "n"))
    amount = safe_number("amount", "decimal(12,2)")
    gifts = feeds.donation.agg(
        (F.count(F.lit(1)) - F.count_distinct("donation_id")
         - F.max(F.col("donation_id").isNull().cast("int"))).alias("dups"),
        F.count_if(amount > F.lit(OUTLIER_AMOUNT)).alias("outliers"))
    gifts = gifts.select(F.inline(F.array(
        F.struct(F.lit("duplicate_donation_ids").alias("defect"),
                 F.coalesce(F.col("dups"), F.lit(0)).alias("n")),
        F.struct(F.lit("outlier_amounts").alias("defect"), F.col("outliers").alias("n")))))
    emails = feeds.donor.agg(F.count_if(F.col("email").isNull()).alias("n")).select(
        F.lit("null_emails").alias("defect"), "n")
    depts = feeds.employee.agg(F.count_if(F.col("department").isNull()).alias("n")).select(
        F.lit("null_departments").alias("defect"), "n")
    parts = [orphans, gifts, emails, depts]
    return reduce(DataFrame.unionByName, parts).select(
        "defect", F.col("n").cast("bigint").alias("n"))
