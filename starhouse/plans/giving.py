"""Giving reports that follow gifts across payment methods and load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.calendar import date_key, fiscal_year_of_key
from starhouse.functions.measures import ratio
from starhouse.functions.parsing import safe_date, safe_number
from starhouse.operators.merge import BATCH_ORDER
from starhouse.plans.calendar import CALENDAR_END, CALENDAR_START
from starhouse.plans.facts import DONATION_TEXT, valid_gifts
from starhouse.plans.warehouse import Warehouse


def recurring_giving_share(wh: Warehouse) -> DataFrame:
    """Per fiscal year and payment method: how many gifts and dollars are recurring.

    Gifts without a known date are left out. An unknown recurring flag counts as no.
    """
    recurring = F.coalesce("is_recurring", F.lit(False))
    totals = (wh.fact_donation.filter(F.col("date_key") != -1)
              .groupBy(fiscal_year_of_key("date_key").alias("fiscal_year"), "payment_method").agg(
                  F.count(F.lit(1)).alias("gift_count"),
                  F.count_if(recurring).alias("recurring_gift_count"),
                  F.sum("amount").cast("decimal(22,2)").alias("total_raised"),
                  F.sum(F.when(recurring, F.col("amount")).otherwise(F.lit(0)))
                  .cast("decimal(22,2)").alias("recurring_raised")))
    return totals.select(
        "fiscal_year", "payment_method", "gift_count", "recurring_gift_count",
        ratio("recurring_gift_count", "gift_count", 2, 5, 100).alias("recurring_gift_pct"),
        "total_raised", "recurring_raised",
        ratio("recurring_raised", "total_raised", 2, 18, 100).alias("recurring_raised_pct"))


def giving_restatements_by_run(donation_feed: DataFrame) -> DataFrame:
    """Per load run and fiscal year: gifts and dollars after the run, and what the run changed.

    ``donation_feed`` is tagged with ``batch_order``. A gift sent again replaces its earlier
    version, so each version adds itself and takes its predecessor back, in the year that
    one was in. Running totals then only need one row per run and year.
    """
    versions = valid_gifts(donation_feed).groupBy("donation_id", BATCH_ORDER).agg(
        F.min(F.struct(*DONATION_TEXT)).alias("_row"))
    day = safe_date("_row.donation_date")
    year = F.when(day.between(CALENDAR_START, CALENDAR_END), fiscal_year_of_key(date_key(day)))
    gift = versions.select("donation_id", BATCH_ORDER, F.struct(
        year.alias("fiscal_year"),
        safe_number("_row.amount", "decimal(12,2)").alias("amount")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("donation_id").orderBy(BATCH_ORDER))
    moves = gift.withColumn("before", before).select(BATCH_ORDER, F.inline(F.array(
        F.struct("now.fiscal_year", F.lit(1).alias("gifts"), F.col("now.amount").alias("amount")),
        F.struct("before.fiscal_year", F.lit(-1).alias("gifts"), (-F.col("before.amount")).alias("amount")))))
    changes = moves.filter("fiscal_year is not null").groupBy(BATCH_ORDER, "fiscal_year").agg(
        F.sum("gifts").alias("gift_count_change"), F.sum("amount").alias("amount_change"))
    runs = (donation_feed.groupBy("load_batch_id", BATCH_ORDER)
            .agg(F.max("loaded_at_utc").alias("loaded_at"))
            .withColumn("fiscal_year", F.explode(F.sequence(
                F.lit(CALENDAR_START.year), F.lit(CALENDAR_END.year + 1)).cast("array<smallint>"))))
    so_far = Window.partitionBy("fiscal_year").orderBy(BATCH_ORDER)
    totals = runs.join(changes, [BATCH_ORDER, "fiscal_year"], "left").fillna(
        0, ["gift_count_change", "amount_change"]).withColumns({
            "gift_count": F.sum("gift_count_change").over(so_far),
            "total_raised": F.sum("amount_change").over(so_far).cast("decimal(22,2)")})
    year_end = F.make_date(F.col("fiscal_year").cast("int"), F.lit(6), F.lit(30))
    return totals.filter((F.col("gift_count") > 0) | (F.col("gift_count") > F.col("gift_count_change"))).select(
        "load_batch_id", "fiscal_year", "gift_count", "total_raised", "gift_count_change",
        F.col("amount_change").cast("decimal(22,2)").alias("amount_change"),
        (year_end < F.to_date("loaded_at")).alias("is_closed"))
