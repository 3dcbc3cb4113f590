"""Keyed loads on immutable files: latest row per key, upserts and insert-only merges.

A load is a pure function ``(current table, incoming batches) -> next table``. The same
code applies one weekly batch to yesterday's table or replays every batch at once
into an empty one: rows are ordered by ``batch_order`` (sortable text, one value per
load run), the newest row of a key wins, and keys first seen earlier get smaller
surrogate keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.operators.buckets import KeyedTable
from starhouse.operators.keys import number_rows
from starhouse.session import checkpoint_root

BATCH_ORDER = "batch_order"
FIRST_BATCH = "first_batch"

# Rows that carry their load time give members that know when they were created and updated.
LOADED_AT, CREATED_AT, UPDATED_AT = "loaded_at_utc", "created_at_utc", "updated_at_utc"


@dataclass(frozen=True)
class Rejections:
    """Batches refused for one table because a key occurs twice in them."""

    table: str
    keys: tuple[str, ...]
    rows: DataFrame  # batch_order, key columns, rows

    def as_report(self) -> DataFrame:
        """table_name, batch_order, key text, rows: one row per repeated key."""
        key_text = F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL"))
                                       for k in self.keys])
        return self.rows.select(
            F.lit(self.table).alias("table_name"), F.col(BATCH_ORDER),
            F.lit(", ".join(self.keys)).alias("key_columns"), key_text.alias("key_values"),
            F.col("rows"))


def reject_repeated_keys(rows: DataFrame, keys: Sequence[str], table: str,
                         order: str = BATCH_ORDER) -> tuple[DataFrame, Rejections]:
    """Drop every batch in which a key occurs more than once; report those keys.

    The refused batches are at most the number of load runs, so they are broadcast.
    """
    repeated = (rows.select(order, *keys).repartition(*keys).groupBy(order, *keys).agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 1))
    refused = repeated.select(order).distinct()
    accepted = rows.join(F.broadcast(refused), order, "left_anti")
    return accepted, Rejections(table, tuple(keys), repeated)


def latest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order: str = BATCH_ORDER) -> DataFrame:
    """One row per key: the values of its newest batch, plus the first batch it was seen.

    Rows with ``loaded_at_utc`` also give the load times of the first and the newest batch.
    Rows are dealt out by key first: nearly all keys are distinct within a scan, so combining
    there would only sort every row once more.
    """
    timed = LOADED_AT in rows.columns
    taken = [*map(F.col, values), F.col(order).alias("_o"), *([F.col(LOADED_AT).alias(UPDATED_AT)] if timed else [])]
    agg = rows.repartition(*keys).groupBy(*keys).agg(
        F.max_by(F.struct(*taken), F.col(order)).alias("_r"), F.min(order).alias(FIRST_BATCH),
        *([F.min_by(LOADED_AT, order).alias(CREATED_AT)] if timed else []))
    return agg.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values],
                      F.col("_r._o").alias(order), FIRST_BATCH,
                      *([CREATED_AT, F.col(f"_r.{UPDATED_AT}").alias(UPDATED_AT)] if timed else []))


def _next_key(current: DataFrame | None, surrogate: str) -> int:
    if current is None:
        return 1
    top = current.agg(F.max(surrogate)).first()[0]
    return max(int(top or 0), 0) + 1


def upsert(current: DataFrame | KeyedTable | None, changes: DataFrame, keys: Sequence[str],
           values: Sequence[str], surrogate: str | None = None) -> DataFrame:
    """SCD type 1: a changed key overwrites every value (NULLs included), new keys are
    inserted, nothing is deleted. Existing surrogate keys never change; new ones
    continue above the current maximum in (first batch, business key) order.

    ``changes`` is :func:`latest_per_key` output (keys, values, batch_order, first_batch and
    load times, if it has them). Of a table in buckets only those that the changes touch are
    read and returned. A current table from before load times were kept has NULL for them.
    """
    timed = CREATED_AT in changes.columns
    values = [*values, UPDATED_AT] if timed else values
    new = changes.select(*keys, *values, BATCH_ORDER, FIRST_BATCH, *([CREATED_AT] if timed else []))
    if current is None:
        return number_rows(new, [FIRST_BATCH, *keys], out=surrogate) if surrogate else new
    start = 1
    if isinstance(current, KeyedTable):
        start = _next_key(current.read(), surrogate) if surrogate else 1
        if current.buckets > 1:
            checkpoint_root(current.spark)
            new = new.checkpoint(eager=True)
        current = current.touched_by(new)
    elif surrogate:
        start = _next_key(current, surrogate)
    cur = current.withColumns({c: F.lit(None).cast(new.schema[c].dataType) for c in new.columns if c not in current.columns})
    cur = cur.select(*new.columns, *([surrogate] if surrogate else []))
    joined = cur.alias("c").join(new.withColumn("_in", F.lit(True)).alias("n"), list(keys),
                                 "full_outer")
    # The newer batch wins, so a batch that arrives late cannot undo a later one.
    take_new = F.col("n._in") & (F.col(f"c.{BATCH_ORDER}").isNull()
                                 | (F.col(f"n.{BATCH_ORDER}") >= F.col(f"c.{BATCH_ORDER}")))
    picked = [F.when(take_new, F.col(f"n.{v}")).otherwise(F.col(f"c.{v}")).alias(v)
              for v in (*values, BATCH_ORDER)]
    if timed:
        first = F.coalesce(F.col(f"n.{FIRST_BATCH}") < F.col(f"c.{FIRST_BATCH}"), F.col(f"c.{FIRST_BATCH}").isNull())
        picked.append(F.when(first, F.col(f"n.{CREATED_AT}")).otherwise(F.col(f"c.{CREATED_AT}")).alias(CREATED_AT))
    merged = joined.select(
        *keys, *picked,
        F.least(F.col(f"c.{FIRST_BATCH}"), F.col(f"n.{FIRST_BATCH}")).alias(FIRST_BATCH),
        *([F.col(f"c.{surrogate}").alias(surrogate)] if surrogate else []))
    if not surrogate:
        return merged
    merged = merged.checkpoint(eager=True)
    added = number_rows(merged.filter(F.col(surrogate).isNull()).drop(surrogate),
                        [FIRST_BATCH, *keys], out=surrogate, start=start)
    return merged.filter(F.col(surrogate).isNotNull()).unionByName(added)


def insert_missing(current: DataFrame | None, candidates: DataFrame, keys: Sequence[str],
                   surrogate: str, order: Sequence[str] | None = None) -> DataFrame:
    """Insert-only merge: candidates whose key is absent get new surrogate keys."""
    order_cols = [F.col(c) for c in (order or [FIRST_BATCH, *keys])]
    if current is None:
        return number_rows(candidates, order_cols, out=surrogate)
    fresh = candidates.join(current.select(*keys), list(keys), "left_anti")
    added = number_rows(fresh, order_cols, out=surrogate,
                        start=_next_key(current, surrogate))
    return current.unionByName(added, allowMissingColumns=True)


def with_member(table: DataFrame, member: dict, surrogate: str) -> DataFrame:
    """Seed a fixed member (such as Unknown, key -1) unless its key is already there."""
    spark = table.sparkSession
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in table.schema.fields])
    row = spark.createDataFrame([tuple(member.get(f.name) for f in schema.fields)], schema)
    missing = row.join(table.select(surrogate), surrogate, "left_anti")
    return table.unionByName(missing)
