"""A trie of conversations: what they share from their first turn on, and what storing it once would save."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.common import materialize

END_BLOCK_BITS = 12


def number_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth``, the ``node`` it leads to, that node's ``parent``, and bytes so far.

    A node is known by 128 bits: the exclusive or of a hash of every turn up to it with its
    place. Texts give way to their hash and length before anything is shuffled.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    short = turns.select("conv_id", "turn", F.octet_length(text).cast("long").alias("bytes"),
                         *[F.xxhash64(F.lit(seed), role, text).alias(f"said_{seed}") for seed in (1, 2)])
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said_1", "said_2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = short.withColumn("depth", F.row_number().over(order).cast("long"))
    for seed in (1, 2):
        placed = (placed.withColumn(f"own_{seed}", F.xxhash64("depth", f"said_{seed}"))
                  .withColumn(f"node_{seed}", F.bit_xor(f"own_{seed}").over(so_far)))
    return placed.select(
        "conv_id", "depth", "bytes", F.sum("bytes").over(so_far).alias("bytes_so_far"),
        F.struct(F.col("node_1").alias("x"), F.col("node_2").alias("y")).alias("node"),
        F.struct(F.col("node_1").bitwiseXOR(F.col("own_1")).alias("x"),
                 F.col("node_2").bitwiseXOR(F.col("own_2")).alias("y")).alias("parent"))


def end_lists(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of the ids that end there, ascending and joined by commas.

    Ids are joined in blocks first, and the blocks run through the hash one after another,
    so a node at which most conversations end needs no more memory than others.
    """
    blocks = ends.groupBy("node", F.shiftright("conv_id", END_BLOCK_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, running = None, None

        def row(nodes: list, found: list) -> pa.RecordBatch:
            kind = pa.struct([("x", pa.int64()), ("y", pa.int64())])
            return pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(found, pa.string())], ["node", "ends_sha256"])

        for batch in batches:
            nodes, found = [], []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if node == open_node:
                    running.update(b",")
                else:
                    if running:
                        nodes.append(open_node)
                        found.append(running.hexdigest())
                    open_node, running = node, sha256()
                running.update(ids.encode())
            yield row(nodes, found)
        if running:
            yield row([open_node], [running.hexdigest()])

    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(digest, "node struct<x:long,y:long>, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (the root) on.

    ``turns`` has a whole-number ``conv_id``, ``turn``, ``role`` and ``text``; conversations are
    read by turn, null first, equal turns in a fixed order; null roles and texts count as
    empty. ``conversations`` (``conv_id``) adds those without turns, which end at the root.
    A node's members are the conversations that begin with it. The columns are its smallest member
    (``conv_id``), ``depth``, the parent's smallest member, the numbers of members, children and
    leaves below it, ``saved_tokens`` (bytes of all turns from it on that repeat an earlier
    member's), and a digest of the members that end there. Repeated rows are turns like any
    other, rows without a conv_id are left out, and no conversations give no rows.

    Identical conversations collapse into one sequence with a weight, and only sequences are
    laid out as paths, so copies cost one row each. A sequence that is the beginning of
    another is no leaf.
    """
    prefixes = materialize(number_prefixes(turns.where("conv_id is not null")), "prefixes")
    root = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    ends = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("node", "depth", "bytes_so_far"), "depth").alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select(F.col("conv_id").cast("long"), root.alias("node"), F.lit(0).cast("long").alias("depth"),
                                              F.lit(0).cast("long").alias("bytes_so_far")))
    ends = materialize(ends, "conversation-ends")
    sequences = ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"),
                                         F.max("bytes_so_far").alias("all_bytes"))
    inner = prefixes.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = materialize(sequences.join(leaves, "conv_id", "left").select(
        "conv_id", "weight", "all_bytes", F.coalesce("leaf", F.lit(0)).alias("leaf")), "sequences")

    # Bytes from a node to the end of its sequence, for every node on the sequence's path.
    below = (F.col("all_bytes") - F.col("bytes_so_far") + F.col("bytes")).alias("below")
    tops = sequences.select("conv_id", "weight", "leaf", F.lit(0).cast("long").alias("depth"), root.alias("node"),
                            F.lit(None).cast("struct<x:long,y:long>").alias("parent"), F.col("all_bytes").alias("below"))
    paths = materialize(prefixes.join(sequences, "conv_id").select(
        "conv_id", "weight", "leaf", "depth", "node", "parent", below).unionByName(tops), "sequence-paths")
    nodes = materialize(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("below")).alias("bytes_said"), F.min_by("below", "conv_id").alias("below")), "trie-nodes")

    # A node belongs to its smallest sequence. Each sequence owns the end of its path, so the
    # distinct bytes under a node are what its sequences own from there on.
    owned = nodes.groupBy("conv_id").agg(F.max("below").alias("owned"))
    distinct = paths.join(owned, "conv_id", "left").groupBy("node").agg(
        F.sum(F.least("below", F.coalesce("owned", F.lit(0)))).alias("bytes_kept"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(distinct, "node").join(children, "node", "left").join(end_lists(ends), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", (F.col("bytes_said") - F.col("bytes_kept")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
