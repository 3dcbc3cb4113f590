"""Groups of members that are linked through shared values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import checkpoint_root


def linked_groups(links: DataFrame, member: str, value: str, out: str) -> DataFrame:
    """``member`` and ``out``, the smallest member of its group, for every member of ``links``.

    Two members with a row of the same ``value`` are linked; a NULL value links nobody. In
    each round a member takes the smallest group among those it shares a value with, and
    then the group that this one has moved to, so long chains shorten quickly. Values only
    pass minimums on, so one that very many members share costs no more than others.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(member, value).distinct().checkpoint(eager=True)
    shared = links.filter(F.col(value).isNotNull())
    groups = links.select(member).distinct().withColumn(out, F.col(member)).checkpoint(eager=True)
    while True:
        lowest = shared.join(groups, member).groupBy(value).agg(F.min(out).alias("_low"))
        reached = shared.join(lowest, value).groupBy(member).agg(F.min("_low").alias("_low"))
        moved = groups.join(reached, member, "left").select(member, out, F.coalesce("_low", out).alias("_low"))
        further = moved.select(F.col(member).alias("_low"), F.col("_low").alias("_further"))
        after = moved.join(further, "_low").select(member, F.col("_further").alias(out), (
            F.col("_further") != F.col(out)).alias("_changed")).checkpoint(eager=True)
        groups = after.drop("_changed")
        if after.filter("_changed").isEmpty():
            return groups
