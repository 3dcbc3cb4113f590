"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks."""

from __future__ import annotations

import base64
import re
from array import array
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.common import kept_in_worker, read_table, tokenizer_file

# How text is cut before merging: contractions, letters, digits and signs with a blank before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of ASCII only, which the built-in module cuts several times faster.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
KNOWN_PRETOKENS = 500_000


class RankQueue:
    """Positions waiting to be merged, by merge rank; gives out the lowest rank, leftmost first.

    Two levels of bitmaps mark the ranks that have positions, so the next rank is found with
    two find-first-set steps, whatever the number of positions.
    """

    def __init__(self):
        self.top = 0
        self.groups: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def add(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        group = rank >> 8
        self.groups[group] = self.groups.get(group, 0) | 1 << (rank & 255)
        self.top |= 1 << group

    def take(self) -> tuple[int, int]:
        group = (self.top & -self.top).bit_length() - 1
        ranks = self.groups[group]
        low = ranks & -ranks
        rank = (group << 8) + low.bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            self.groups[group] = ranks ^ low
            if ranks == low:
                self.top ^= 1 << group
        return rank, position


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the pair of lowest rank merges first, the leftmost of equals.

    Symbols form a linked list over the bytes. A merge only changes the pairs next to it;
    entries of pairs that are gone stay in the queue and are skipped when they come up.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    size = len(piece)
    end = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    pair = [-1] * size
    queue = RankQueue()

    def offer(at: int) -> None:
        after = end[at]
        rank = ranks.get(piece[at:end[after]], -1) if after < size else -1
        pair[at] = rank
        if rank >= 0:
            queue.add(rank, at)

    for at in range(size - 1):
        offer(at)
    while queue.top:
        rank, at = queue.take()
        if pair[at] != rank:
            continue
        gone = end[at]
        end[at] = end[gone]
        pair[gone] = -1
        if end[at] < size:
            before[end[at]] = at
        offer(at)
        if before[at] >= 0:
            offer(before[at])
    found, at = [], 0
    while at < size:
        found.append(ranks[piece[at:end[at]]])
        at = end[at]
    return found


class ByteEncoder:
    """Ids of whole texts; pre-tokens seen before are looked up."""

    def __init__(self, rank_file: str, pattern: str):
        with open(rank_file, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.ascii_pattern = re.compile(ASCII_PATTERN) if pattern == SPLIT_PATTERN else self.pattern
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        parts = (self.ascii_pattern if text.isascii() else self.pattern).findall(text)
        if len(self.known) > KNOWN_PRETOKENS:
            self.known.clear()
        for part in set(parts).difference(self.known):
            self.known[part] = array("I", merge_bytes(part.encode(), self.ranks)).tobytes()
        return b"".join(map(self.known.__getitem__, parts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


def encode_text(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as little-endian 32-bit numbers in a binary column; null is empty.

    ``rank_file`` has a line for each token: its bytes in base64 and its rank. Strings that
    look like special tokens are ordinary text.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = kept_in_worker(f"bpe {rank_file}", lambda: ByteEncoder(rank_file, pattern))
        return pa.array([encoder.encode(x.as_py() or "") for x in texts], pa.binary())

    # So marked, the ids are made once even if a query uses them several times.
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that token ids stand for; null stays null, and an unknown id is an error."""

    @F.arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        encoder = kept_in_worker(f"bpe {rank_file}", lambda: ByteEncoder(rank_file, pattern))
        return pa.array([None if not x.is_valid else encoder.decode(x.as_py()) for x in values], pa.binary())

    return decode(ids)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = read_table(spark, folder, "documents").select("doc_id", encode_text(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
