"""Best-fit packing of tokenised documents into training sequences, planned on the length histogram."""

from __future__ import annotations

import json
import os
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.common import kept_in_worker, materialize, read_table, text_runs, tokenizer_file

SEQUENCE_TOKENS = 2048
KNOWN_WORDS = 600_000


class Slots(NamedTuple):
    """``count`` equal places: the pieces of this length from rank ``first_rank`` on go to one
    sequence each, from ``first_sequence`` on, all at ``offset``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over counts of equal lengths instead of single pieces.

    Sequences with the same room left form runs. Each length, longest first, fills the runs
    whose room fits it most tightly, then opens new sequences. The plan's size depends on the
    number of different lengths (``capacity`` at most), not on the number of pieces.
    """
    plan: list[Slots] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            fit = min((r for r in room if r >= length), default=None)
            if fit is None:
                each = min(capacity // length, left)
                opened = left // each
                for place in range(each):
                    plan.append(Slots(length, rank, opened, sequences, place * length))
                    rank, left = rank + opened, left - opened
                if capacity > each * length:
                    room[capacity - each * length].append((sequences, opened))
                sequences += opened
                continue
            first, count = room[fit].pop()
            taken = min(count, left)
            plan.append(Slots(length, rank, taken, first, capacity - fit))
            rank, left = rank + taken, left - taken
            if fit > length:
                room[fit - length].append((first, taken))
            if count > taken:
                room[fit].append((first + taken, count - taken))
            if not room[fit]:
                del room[fit]
    return plan


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers, with known words looked up.

    For tokenizers that normalise to NFC and lower case, split by a pattern that never
    crosses white space, and map bytes to letters. Words are split at blanks and line feeds
    only; any other white space in a word is left to the tokenizer. New words of Latin
    letters go through the tokenizer's pattern and its merge model directly, which is much
    faster than its whole pipeline; all others take the pipeline.
    """

    LATIN_END = "\u0130"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {n: as_letters(chr(n))[0][0] for n in range(128, ord(self.LATIN_END))}
        self.known: dict[str, bytes] = {"": b""}

    def forget(self) -> None:
        """Free the known words; the tokenizer stays."""
        self.known = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        known, others, merge = self.known, [], self.tokenizer.model.tokenize
        for word in words:
            plain = word.isascii()
            if not ((plain or max(word) < self.LATIN_END) and word.isprintable() and "<" not in word):
                others.append(word)
                continue
            if word.isalpha():
                parts = [word.lower()]
            elif word[-1] in ",." and word[:-1].isalpha():
                parts = [word[:-1].lower(), word[-1]]
            else:
                parts = self.pattern.findall(word.lower())
            for part in parts:
                if part not in known:
                    tokens = merge(part if plain else part.translate(self.letters))
                    known[part] = array("I", [t.id for t in tokens]).tobytes()
            known[word] = b"".join([known[part] for part in parts])
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known.update((w, array("I", e.ids).tobytes()) for w, e in zip(others, found, strict=True))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str, text_col: str,
                 end_id: int) -> DataFrame:
    """Each document's ids, closed by ``end_id``, in pieces of at most ``capacity`` tokens.

    ``part`` and ``nth`` number the pieces of one length: the task that made them, and the
    place among those of the task.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"words {tokenizer}", lambda: WordEncoder(tokenizer))
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for first, texts in text_runs(batch, "text"):
                owner, piece, ids, nth = [], [], [], []
                for i, tokens in enumerate(encoder.encode(texts), first):
                    tokens += end
                    for n, at in enumerate(range(0, len(tokens), step)):
                        ids.append(tokens[at:at + step])
                        owner.append(i)
                        piece.append(n)
                        nth.append(seen[len(ids[-1])])
                        seen[len(ids[-1])] += 1
                length = np.array([len(x) // 4 for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(owner)), pa.array(piece, pa.int32()),
                     pa.array(np.array(piece, np.int64) * capacity), pa.array(length),
                     pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()),
                     pa.array(nth, pa.int64())],
                    ["id", "piece", "start", "length", "ids", "part", "nth"])
        encoder.forget()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary, part int, nth long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best-fit finds.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``length``, ``ids`` (little-endian 32-bit token ids), their
    ``ids_crc32``, ``sequence_id`` and ``offset``. Only documents longer than a sequence are cut. Null
    texts count as empty and give the closing id alone. Repeated rows and null ids are packed
    like any others; other columns are not returned.

    Only the histogram of lengths goes to the driver, ``capacity`` rows at most. A piece
    takes the planned slot of its rank among all pieces of its length. The rank is its place
    in its task plus the counts of earlier tasks, so equal lengths are never gathered.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer, capacity, id_col, text_col, end_id), "packing")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(histogram, capacity) or [Slots(0, 0, 0, 0, 0)],
                                 "length long, first_rank long, count long, first_sequence long, offset long")
    ranked = (pieces.withColumn("ids_crc32", F.crc32("ids")).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("nth")))
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "slot")), F.expr(
        "length = slot and rank >= first_rank and rank < first_rank + count"))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "ids_crc32",
                         F.expr("first_sequence + rank - first_rank").alias("sequence_id"), "offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.drop("ids")


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Last stage: the documents' token ids, packed into sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
