"""Comparing the members of candidate groups without ever holding or emitting all pairs.

Near-duplicate search first deals rows into groups that may hold similar members. Groups
differ wildly in size: most have a handful of rows, a template with many variants can have
a large part of the table. ``deal_groups`` cuts large groups into blocks and pairs the
blocks up, so that every two members of a group still meet in one task while no task gets
more than two blocks. ``whole_groups`` streams those groups to numpy, and
``spanning_links`` reduces the similar pairs to one link per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_KEYS = ("grp", "lo", "hi")


def deal_groups(rows: DataFrame, member: str, block_rows: int) -> DataFrame:
    """Partition and sort ``rows`` (column ``grp``, the member's id, any features) for comparison.

    Groups of one are dropped. A group of more than ``block_rows`` is cut into blocks by the
    member's hash, and each row goes to every pair of blocks that its own block is part of.
    The result has ``own`` (the row's block) and the pair ``lo``, ``hi``.
    """
    sizes = rows.groupBy("grp").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / F.lit(block_rows)).cast("int")
    dealt = (rows.join(sizes, "grp")
             .withColumn("own", F.pmod(F.xxhash64(F.col(member), F.lit(1)), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("lo", F.least("own", "other"))
             .withColumn("hi", F.greatest("own", "other"))
             .drop("members", "other"))
    return dealt.repartition(*GROUP_KEYS).sortWithinPartitions(*GROUP_KEYS)


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no group is cut; yields a table and its group numbers."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(name).to_numpy(zero_copy_only=False) for name in GROUP_KEYS]
        final = tuple(k[-1] for k in keys)
        open_rows = np.logical_and.reduce([k == f for k, f in zip(keys, final, strict=True)])
        start = int(np.argmax(open_rows))
        if start or (last is not None and final != last):
            yield _numbered([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
        last = final
    if held:
        yield _numbered(held)


def _numbered(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    change = np.zeros(max(table.num_rows - 1, 0), bool)
    for name in GROUP_KEYS:
        keys = table.column(name).to_numpy()
        change |= keys[1:] != keys[:-1]
    return table, np.concatenate(([0], np.cumsum(change)))[:table.num_rows]


def close_pairs(group: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray],
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in the same group for which ``close(a, b)`` holds, some at a time.

    Row i is compared with row i + 1, then i + 2 and so on, over all groups at once, so
    memory stays in proportion to the rows.
    """
    step, start = 1, np.arange(len(group) - 1)
    while len(start):
        start = start[start + step < len(group)]
        start = start[group[start] == group[start + step]]
        if len(start):
            kept = close(start, start + step)
            if kept.any():
                yield start[kept], start[kept] + step
        step += 1


def spanning_links(count: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each of ``count`` positions is connected to through ``pairs``."""
    root = np.arange(count)
    for a, b in pairs:
        while True:
            low = np.minimum(root[a], root[b])
            if (root[a] == low).all() and (root[b] == low).all():
                break
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while not np.array_equal(root[root], root):
                root = root[root]
    return root
