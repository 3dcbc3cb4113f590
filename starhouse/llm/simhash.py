"""SimHash near-duplicates: 64-bit fingerprints linked by Hamming distance through pivot tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.common import materialize, read_table
from starhouse.llm.components import connected_components
from starhouse.llm.groups import close_pairs, deal_groups, spanning_links, whole_groups

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = 12
BLOCK_ROWS = 2048


def simhash64(data: bytes, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number; zero for a text without words.

    A-Z count as lower case, words are split at ASCII white space, and every run of
    ``width`` words (the whole text if it is shorter) votes with its XXH64 for each bit.
    """
    words = data.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    digests = b"".join([xxhash.xxh64_digest(line[a:b], 42) for a, b in spans])
    votes = np.zeros(64, np.int64)
    rows = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    for at in range(0, len(rows), 65536):
        votes += np.unpackbits(rows[at:at + 65536], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(rows)).tobytes(), "big", signed=True)


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a long; null counts as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash64(x.as_py() or b"", width) for x in texts], pa.int64())

    return prints(text.cast("binary"))


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, pivots: int = PIVOTS,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``fp``, distinct) within ``max_bits``.

    The 64 bits are cut into ``max_bits + 2`` bands. Two close fingerprints agree on at
    least two of them, so they meet in the group of that pair of bands. Each task computes
    the distances of its fingerprints to the reference fingerprints once. By the triangle
    inequality a pair whose distances to any reference differ by more than ``max_bits`` is
    too far apart and is discarded; the exact distance decides on the others. A group's
    links are reduced to a spanning star, so a large group of near copies gives as many
    links as members.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    band = [F.shiftrightunsigned("fp", low).bitwiseAND((1 << (high - low)) - 1)
            for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    keys = [(F.lit(n) * (1 << 26)).cast("long") * (1 << 26) + band[i] * (1 << 20) + band[j]
            for n, (i, j) in enumerate(combinations(range(len(band)), 2))]
    rows = prints.select("fp", F.explode(F.array(*keys)).alias("grp"))
    references = np.random.default_rng(7).integers(0, 2**64, pivots, np.uint64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches):
            fps = table.column("fp").to_numpy().view(np.uint64)
            distances = [np.bitwise_count(fps ^ r).astype(np.int8) for r in references]

            def close(a, b):
                left = np.arange(len(a))
                for column in distances:
                    left = left[np.abs(column[a[left]] - column[b[left]]) <= max_bits]
                near = np.bitwise_count(fps[a[left]] ^ fps[b[left]]) <= max_bits
                kept = np.zeros(len(a), bool)
                kept[left[near]] = True
                return kept

            root = spanning_links(len(fps), close_pairs(group, close))
            linked = np.flatnonzero(root != np.arange(len(fps)))
            signed = fps.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed[linked]), pa.array(signed[root[linked]])], ["a", "b"])

    return deal_groups(rows, "fp", block_rows).mapInArrow(compare, "a long, b long")


def with_roots(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` with ``root``, one fingerprint for all that are linked to ``fp``."""
    roots = connected_components(near_fingerprints(prints.select("fp").distinct(), max_bits))
    return (prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
            .withColumn("root", F.coalesce("root", "fp")))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fp`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable through links, the row's own included.
    Copies share a fingerprint, so only distinct fingerprints are compared. Null texts count
    as empty, and all texts without words share fingerprint zero. Rows with a null id take
    part and get the smallest id that is not null, or null. Other columns are not returned.
    """
    rooted = with_roots(materialize(
        docs.select(F.col(id_col), fingerprint(F.col(text_col), width).alias("fp")), "simhash"), max_bits)
    lowest = rooted.groupBy("root").agg(F.min(id_col).alias("component_id"))
    return rooted.join(lowest, "root").select(id_col, "fp", "component_id")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = simhash_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filtering stage: one document of each near-duplicate group stays, the one with the smallest id.

    Exactly one row of a group stays even if its rows repeat or have no id. Kept rows keep
    all their columns, whatever their names.
    """
    rows = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_number"),
                                   fingerprint(F.col("text")).alias("fp")), "simhash-stage")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_number"))
    kept = (with_roots(rows.select("row_number", "row.doc_id", "fp")).groupBy("root")
            .agg(first.alias("first")).select("first.row_number"))
    return rows.join(kept, "row_number", "left_semi").select("row.*")
