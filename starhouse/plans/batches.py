"""Load runs and their order.

One load run stamps the same ``load_batch_id`` on every feed it loads. Runs apply in
the order they started; within a run the dimensions load before the facts. Each feed
row gets ``batch_order``: sortable text of the run's start time and id, so comparing
two rows' ``batch_order`` tells which run came first, without a global numbering.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.merge import BATCH_ORDER
from starhouse.sources.feeds import Feeds


BATCH_RANK = "batch_rank"


def run_starts(feeds: Feeds) -> DataFrame:
    """load_batch_id, run_started_at, batch_order, batch_rank: one row per load run.

    ``batch_rank`` numbers the runs of this table 1, 2, ... in order; it is only
    meaningful within one load (the table has one row per run, so the window over it
    is small).
    """
    stamps = [df.select("load_batch_id", "loaded_at_utc") for _, df in feeds.feed_items()]
    runs = (reduce(DataFrame.unionByName, stamps)
            .groupBy("load_batch_id").agg(F.min("loaded_at_utc").alias("run_started_at")))
    runs = runs.withColumn(BATCH_ORDER, order_text(F.col("run_started_at"),
                                                   F.col("load_batch_id")))
    return runs.withColumn(BATCH_RANK, F.dense_rank().over(Window.orderBy(BATCH_ORDER)))


def order_text(started_at, batch_id):
    return F.concat(F.date_format(started_at, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("#"), batch_id)


def tag_batches(feeds: Feeds, through: str | None = None, after: str | None = None) -> Feeds:
    """Add ``batch_order`` to every feed row; keep only runs after ``after`` and up to
    ``through`` when given.

    The run table has one row per load run. It is read once, joined as a local table, and
    the chosen run ids are a literal filter that reaches the Parquet scans.
    """
    runs = run_starts(feeds).select("load_batch_id", BATCH_ORDER, BATCH_RANK)
    chosen = [r for r in runs.collect() if (through is None or r[BATCH_ORDER] <= through)
              and (after is None or r[BATCH_ORDER] > after)]
    small = F.broadcast(runs.sparkSession.createDataFrame(chosen, runs.schema))
    ids = [r["load_batch_id"] for r in chosen]

    def tag(_: str, df: DataFrame) -> DataFrame:
        if through is not None or after is not None:
            df = df.filter(F.col("load_batch_id").isin(ids))
        return df.join(small, "load_batch_id")

    return feeds.map(tag)


def run_orders(feeds: Feeds) -> list[tuple[str, str]]:
    """(batch_order, load_batch_id) of every load run, oldest first: one row per run."""
    rows = run_starts(feeds).select(BATCH_ORDER, "load_batch_id").collect()
    return sorted((r[0], r[1]) for r in rows)


def batch_order_of(feeds: Feeds, batch_id: str | None = None) -> str:
    """The ``batch_order`` of a run (default: the newest). Reads one row per run."""
    runs = run_starts(feeds)
    if batch_id is not None:
        row = runs.filter(F.col("load_batch_id") == batch_id).select(BATCH_ORDER).first()
        if row is None:
            raise ValueError(f"no load run with id {batch_id}")
        return row[0]
    return runs.agg(F.max(BATCH_ORDER)).first()[0]
