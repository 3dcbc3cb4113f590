"""Near-duplicate embeddings through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.common import materialize, read_table
from starhouse.llm.components import connected_components
from starhouse.llm.groups import close_pairs, deal_groups, spanning_links, whole_groups

SIMILARITY = 0.93
PIVOTS = 128
NEAREST = 5
BLOCK_ROWS = 1024
SAMPLE = 2048


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors (a list array without nulls) as rows of length one in double precision, short ones padded with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = np.asarray(vectors.value_lengths())
    rows = np.zeros((len(vectors), int(size.max(initial=1))))
    rows[np.arange(rows.shape[1]) < size[:, None]] = np.asarray(vectors.flatten(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of the ``nearest`` reference points of each vector, closest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest].astype(np.int16)


def spread_points(units: np.ndarray, count: int, similarity: float) -> np.ndarray:
    """At most ``count`` of some unit vectors, each the farthest from those before it.

    Any two are at least twice as far apart as linked vectors may be. So a dense group of
    near copies holds hardly more than one, and its members agree on the nearest ones;
    among many inside the group, noise would decide.
    """
    limit = 2 * similarity**2 - 1
    chosen, near = [0], units @ units[0]
    while len(chosen) < count and near.min() < limit:
        chosen.append(int(near.argmin()))
        near = np.maximum(near, units @ units[chosen[-1]])
    return units[chosen]


def reference_points(vectors: DataFrame, pivots: int, similarity: float) -> dict[int, np.ndarray]:
    """For each vector length, points that are well apart, from a sample of about ``SAMPLE`` vectors."""
    share = SAMPLE / max(vectors.count(), SAMPLE)
    sample = vectors.where(F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int(share * (1 << 40))).select(
        "node", "vector").toArrow().sort_by("node")
    sizes = np.array([len(v) for v in sample["vector"]], np.int64)
    return {size: spread_points(unit_rows(sample["vector"].filter(pa.array(sizes == size))), pivots, similarity)
            for size in set(sizes.tolist())}


def pivot_lists(vectors: DataFrame, pivots: int, nearest: int, similarity: float) -> DataFrame:
    """Entries of the inverted lists: each vector under every two of its nearest reference points.

    Vectors in one list share at least two of them. ``vectors`` has ``node``, ``label``,
    ``vector`` and ``copies``. The reference points are at most ``pivots`` of the vectors, well
    apart from each other; random directions stand in where a vector length has fewer.
    """
    chosen = reference_points(vectors, pivots, similarity)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.asarray(batch.column("vector").value_lengths())
            for size in set(sizes.tolist()):
                if size not in points:
                    own = chosen.get(size, np.zeros((0, size)))
                    more = np.random.default_rng(size).normal(size=(pivots - len(own), size))
                    points[size] = np.concatenate([own, more / np.linalg.norm(more, axis=1, keepdims=True)])
                part = batch.filter(pa.array(sizes == size))
                order = nearest_pivots(unit_rows(part.column("vector")), points[size], nearest)
                close = np.sort(order, axis=1)
                for i, j in combinations(range(nearest), 2):
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(close[:, i] * np.int32(pivots) + close[:, j]),
                         pa.array([row.tobytes() for row in close.astype("<i2")], pa.binary())],
                        [*part.schema.names, "list", "nearest"])

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(index, f"node long, label {kind}, vector {vectors.schema['vector'].dataType.simpleString()}, "
                                     "copies long, list int, nearest binary")


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, pivots: int = PIVOTS,
                 nearest: int = NEAREST, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per ``node`` and list, how many vectors it is linked to (``links``) and the list's ``root`` for it.

    Two vectors meet in every list that they share; their link counts in the first only.
    """
    lists = pivot_lists(vectors, pivots, nearest, similarity).withColumn(
        "grp", F.xxhash64("label", F.size("vector"), "list")).drop("label")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches):
            units = unit_rows(table.column("vector"))
            node, copies, own, lo, hi = (table.column(c).to_numpy() for c in ("node", "copies", "own", "lo", "hi"))
            close = np.frombuffer(b"".join(table.column("nearest").to_pylist()), "<i2").reshape(-1, nearest)
            listed = table.column("list").to_numpy()
            links = np.zeros(len(node), np.int64)

            def pairs():
                for a, b in close_pairs(group, lambda a, b: np.einsum("ij,ij->i", units[a], units[b]) >= similarity):
                    shared = (close[a][:, :, None] == close[b][:, None, :]).any(2)
                    rank = np.cumsum(shared, axis=1)
                    one = close[a, np.argmax(rank == 1, axis=1)].astype(np.int32)
                    two = close[a, np.argmax(rank == 2, axis=1)].astype(np.int32)
                    counts = (one * pivots + two == listed[a]) & ((own[a] != own[b]) | (lo[a] == hi[a]))
                    np.add.at(links, a[counts], copies[b[counts]])
                    np.add.at(links, b[counts], copies[a[counts]])
                    yield a, b

            root = spanning_links(len(node), pairs())
            some = np.flatnonzero((links > 0) | (root != np.arange(len(node))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(node[root[some]]), pa.array(links[some])], ["node", "root", "links"])

    return deal_groups(lists, "node", block_rows).mapInArrow(compare, "node long, root long, links long")


def vector_groups(vectors: DataFrame, similarity: float = SIMILARITY, id_col: str = "vec_id",
                  vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` and ``component_id``.

    Vectors are linked when they have the same label and length and their cosine is at
    least ``similarity``. A vector that is null, zero, empty or holds a null or a number
    that isn't finite links with nothing, and neither does one without a label. Equal
    vectors are compared once, for all their copies. The index finds pairs that share two
    of their nearest reference points, so a few pairs near the threshold can be missed;
    every link it gives is exact. ``component_id`` is the smallest id reachable, the row's
    own included; null ids are passed over. Other columns are not returned.
    """
    v = F.col("vector")
    usable = (F.col("label").isNotNull() & v.isNotNull() & F.exists(v, lambda x: x != 0)
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = materialize(
        vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
        .withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector"))), "vectors")
    distinct = materialize(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies")), "vectors")
    found = materialize(near_vectors(distinct, similarity), "vectors")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.select("node", "copies").join(links, "node", "left").join(roots, "node", "left")
               .select("node", F.coalesce("root", "node").alias("root"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = rows.select("id", "node").join(classes, "node", "left")
    lowest = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return placed.join(lowest, "root", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every embedding, and whether it is the one to keep."""
    found = vector_groups(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
