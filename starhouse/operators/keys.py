"""Dense, stable row numbering without funnelling a table through one task.

A global ``row_number()`` window runs in a single task. Instead the rows are
range-partitioned on the ordering, materialised once (so partition contents are
fixed), counted per partition, and each row's number is its partition's offset plus
its position inside the partition. Only the per-partition counts (one row per
partition and group) travel to the driver side of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id = partition index << 33 | position


def number_rows(df: DataFrame, order: Sequence[Column | str], out: str = "row_number",
                groups: Sequence[str] = (), start: Column | int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based (or ``start``-based) consecutive numbers in ``order``.

    With ``groups`` the numbering restarts in each group; groups must be few (for
    example a class label), since one counter row per partition and group is kept.
    The ordering should be total (end with a unique key) for a deterministic result.
    """
    checkpoint_root(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_cols = [F.col(g) for g in groups] + order_cols
    # Without a count, adaptive execution merges small partitions.
    count = [num_partitions] if num_partitions else []
    ranged = df.repartitionByRange(*count, *sort_cols).sortWithinPartitions(*sort_cols)
    ranged = ranged.checkpoint(eager=True)
    mask = (1 << _POSITION_BITS) - 1
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_mid", _POSITION_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(mask))))
    counts = tagged.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cond = [tagged["_pid"] == offsets["_pid"]] + [
        tagged[g].eqNullSafe(offsets[g]) for g in groups]
    joined = tagged.join(F.broadcast(offsets), cond, "inner")
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = joined.select(
        tagged["*"],
        (offsets["_before"] + tagged["_pos"] - offsets["_first"] + start_col).alias(out))
    return numbered.drop("_mid", "_pid", "_pos")
