"""Exact numbers of distinct donors over any span of fiscal years, from bitmaps.

Donor keys are dense, so the donors of a year fit into a few bitmaps of 32,768 keys each.
Bitmaps of several years combine without going back to the gifts, and a load run only
changes those of the years whose gifts it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.calendar import fiscal_year_of_key
from starhouse.plans.warehouse import Warehouse


def donor_bitmaps(gifts: DataFrame) -> DataFrame:
    """``fiscal_year``, ``block`` of donor keys and ``donors``, the bitmap of those who gave.

    Gifts without a known date are left out. All unknown donors count as one.
    """
    return (gifts.filter(F.col("date_key") != -1)
            .groupBy(fiscal_year_of_key("date_key").cast("smallint").alias("fiscal_year"),
                     F.bitmap_bucket_number("donor_key").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("donor_key")).alias("donors")))


def touched_years(wh: Warehouse, before: Warehouse) -> list[int]:
    """Fiscal years with gifts that came, went or changed their donor or date since ``before``.

    Only the buckets of gifts that were written since then are read. A calendar of 16 years bounds the list.
    """
    new, old = wh.stored["fact_donation"], before.stored["fact_donation"]
    buckets = new.changed_since(old)
    after, earlier = (t.read(buckets).select("donation_id", "donor_key", "date_key") for t in (new, old))
    changed = after.exceptAll(earlier).union(earlier.exceptAll(after)).filter(F.col("date_key") != -1)
    return sorted(r[0] for r in changed.select(fiscal_year_of_key("date_key").cast("int")).distinct().collect())


def refresh_donor_bitmaps(bitmaps: DataFrame, wh: Warehouse, before: Warehouse) -> DataFrame:
    """The bitmaps of ``wh``, given those of the version ``before``: only touched years are built anew."""
    years = touched_years(wh, before)
    gifts = wh.fact_donation.filter(fiscal_year_of_key("date_key").isin(years))
    return bitmaps.filter(~F.col("fiscal_year").isin(years)).unionByName(donor_bitmaps(gifts))


def donor_reach(bitmaps: DataFrame) -> DataFrame:
    """Per fiscal year its distinct donors, and all who gave in it or in any year before."""
    years = F.broadcast(bitmaps.select(F.col("fiscal_year").alias("year")).distinct())      # 17 rows at most
    blocks = bitmaps.join(years, F.col("fiscal_year") <= F.col("year")).groupBy("year", "block").agg(
        F.max(F.when(F.col("fiscal_year") == F.col("year"), F.bitmap_count("donors"))).alias("own"),
        F.bitmap_count(F.bitmap_or_agg("donors")).alias("so_far"))
    return blocks.groupBy(F.col("year").alias("fiscal_year")).agg(
        F.sum("own").alias("unique_donor_count"), F.sum("so_far").alias("donors_to_date"))


def donor_reach_by_fiscal_year(wh: Warehouse) -> DataFrame:
    return donor_reach(donor_bitmaps(wh.fact_donation))
