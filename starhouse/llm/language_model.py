"""Scores of texts under a context-tree-weighting model of bytes and under a word model."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.common import materialize, read_table, shuffle_partitions
from starhouse.llm.frequencies import sums_per_text
from starhouse.llm.words import LOWER, NOT_SPACE, find_words, hash_spans, text_chunks

RUN_BYTES = 3 << 22         # texts that are counted together: the more, the fewer distinct grams a byte
PART_KEYS = 1 << 20
MOST_TEXTS = 1 << 16
DEPTH = 7
TOP = 2                     # subtrees of contexts that agree in this many bytes are weighed apart
OUTSIDE = 255               # stands before and after a text; UTF-8 never has this byte
LOG_2 = np.log(2)
U = np.uint64


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from x + 7 on."""
    y, low = x + 7, np.ones_like(x)
    for n in range(7):
        low = low * (x + n)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(low)


SMALL = {shift: log_gamma(np.arange(1 << 12) + shift) for shift in (0.5, 1.0)}


def log_gamma_of_counts(count: np.ndarray, shift: float) -> np.ndarray:
    """``log_gamma(count + shift)`` for whole numbers; most are small and looked up."""
    table = SMALL[shift]
    found = table[np.minimum(count, len(table) - 1).astype(np.int64)]
    large = count >= len(table)
    found[large] = log_gamma(count[large] + shift)
    return found


def weigh(zero: np.ndarray, one: np.ndarray, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Log weight of contexts, and the share of it that their own Krichevsky-Trofimov estimate has.

    ``longer`` is the sum of the log weights of the contexts that are a byte longer.
    """
    own = log_gamma_of_counts(zero, 0.5) + log_gamma_of_counts(one, 0.5) - log_gamma_of_counts(zero + one, 1.0) - np.log(np.pi)
    if longer is None:
        return own, np.ones_like(own)
    weight = np.logaddexp(own, longer) - LOG_2
    return weight, np.exp(own - LOG_2 - weight)


class Subtrees:
    """Context trees below contexts of ``TOP`` bytes, from sorted distinct grams and how often each occurs in training.

    A gram is the seven bytes before a byte, the latest first and highest, and the byte itself.
    A byte is eight binary decisions, and each has a tree of its own.
    """

    def __init__(self, gram: np.ndarray, times: np.ndarray):
        self.levels, self.up = [(gram, times.astype(np.float64))], []
        for depth in range(DEPTH - 1, TOP - 1, -1):
            key, times = self.levels[-1]
            shorter, up = np.unique(key & U((1 << 64) - (1 << 8 * (8 - depth)) | 255), return_inverse=True)
            self.levels.append((shorter, np.bincount(up, times, len(shorter))))
            self.up.append(up)

    def weigh(self, place: int) -> tuple[tuple[np.ndarray, ...], list[tuple[np.ndarray, ...]]]:
        """Weigh the contexts of one decision.

        Returned are, for each context of ``TOP`` bytes, its slot (last byte and decision), log weight, zeros
        and ones; and per level, longest contexts first, the contexts' shares and estimates, the context
        of each gram, and the context that is a byte shorter.
        """
        steps, weight = [], None
        for i, (key, times) in enumerate(self.levels):
            prefix = key >> U(8 - place)
            new = np.append(True, prefix[1:] != prefix[:-1])
            start, context = np.flatnonzero(new), np.cumsum(new) - 1
            total = np.add.reduceat(times, start)
            one = np.add.reduceat(times * (key >> U(7 - place) & U(1)), start)
            longer = None
            if i:
                shorter = context[self.up[i - 1][before]]
                steps[-1] = (*steps[-1][:3], shorter)
                longer = np.bincount(shorter, weight, len(start))
            weight, share = weigh(total - one, one, longer)
            steps.append((share, (one + 0.5) / (total + 1), context, None))
            before = start
        first = key[start]
        slot = first >> U(56) << U(8) | U(1 << place) | (first & U(255)) >> U(8 - place)
        return (slot.astype(np.int64), weight, total - one, one), steps

    def roots(self) -> np.ndarray:
        """Sums of log weights, zeros and ones by slot."""
        sums = np.zeros((3, 1 << 16))
        for place in range(8):
            slot, *values = self.weigh(place)[0]
            for total, value in zip(sums, values, strict=True):
                total += np.bincount(slot, value, 1 << 16)
        return sums

    def scores(self, base: np.ndarray, slope: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's byte after its context; ``base`` and ``slope`` close the trees."""
        gram, chance = self.levels[0][0], 1.0
        for place in range(8):
            (slot, *_), steps = self.weigh(place)
            fixed, rest = base[slot], slope[slot]
            for share, estimate, context, shorter in reversed(steps):
                if shorter is not None:
                    fixed, rest = fixed[shorter], rest[shorter]
                fixed, rest = fixed + rest * share * estimate, rest * (1 - share)
            one = fixed[context]
            chance = chance * np.where(gram >> U(7 - place) & U(1), one, 1 - one)
        return np.log10(chance)


def weigh_top(longer: np.ndarray, zero: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mix's last two steps, by last byte and decision (256 x 256): a chance p becomes a + b * p."""
    weight, share = weigh(zero, one, longer)
    _, root = weigh(zero.sum(0), one.sum(0), weight.sum(0))
    by_root = root * (one.sum(0) + 0.5) / (zero.sum(0) + one.sum(0) + 1)
    return by_root + (1 - root) * share * (one + 0.5) / (zero + one + 1), (1 - root) * (1 - share)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: first the lowest byte of each, then the next."""
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return raw.size.to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(packed: bytes, kind: str) -> np.ndarray:
    """The numbers that ``pack`` was given, of type ``kind``."""
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def bucket_of_trees(buckets: int) -> np.ndarray:
    """Bucket of each key by its highest 16 bits, so that subtrees stay whole."""
    return ((np.arange(1 << 16, dtype=np.uint64) * U(0x9E3779B97F4A7C15) >> U(32)) % U(buckets)).astype(np.uint16)


def count_keys(key: np.ndarray, doc: np.ndarray, bucket: np.ndarray) -> Iterator[tuple]:
    """Per bucket its distinct keys, ascending, and ``posts``, the number of texts that hold each.

    For each of those come the text's number and how often it holds the key. Keys are grouped by their highest
    16 bits first; then the rest and the text's number fit into one number, which sorts fast.
    """
    trees = np.argsort(bucket, kind="stable")
    rank = np.empty(1 << 16, np.uint64)
    rank[trees] = np.arange(1 << 16, dtype=np.uint64)
    grouped = np.sort(rank[key >> U(48)] << U(32) | np.arange(len(key), dtype=np.uint64))
    rest = (key << U(16) | doc)[grouped & U((1 << 32) - 1)]
    grouped >>= U(32)
    edges = np.flatnonzero(np.diff(grouped, prepend=U(1 << 20)))
    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(rest)], strict=True):
        rest[a:b].sort()
    new = np.append(True, rest[1:] != rest[:-1])
    new[edges] = True
    pair = np.flatnonzero(new)
    times = np.diff(pair, append=len(rest))
    rest, tree = rest[pair], trees[grouped[pair]]
    new = np.append(True, (rest[1:] >> U(16) != rest[:-1] >> U(16)) | (tree[1:] != tree[:-1]))
    first = np.flatnonzero(new)
    keys = tree[first].astype(np.uint64) << U(48) | rest[first] >> U(16)
    own = bucket[tree[first]]
    cuts = [*np.flatnonzero(np.diff(own, prepend=-1)).tolist(), len(first)]
    ends = np.append(first, len(rest))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = slice(ends[a], ends[b])
        yield int(own[a]), keys[a:b], np.diff(ends[a:b + 1]), (rest[part] & U(0xFFFF)).astype(np.int64), times[part]


def byte_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all bytes of some texts and of their ends, and the number of each one's text."""
    sizes = np.diff(offsets)
    starts = np.cumsum(sizes + DEPTH + 1) - sizes - 1
    line = np.full(len(data) + len(sizes) * (DEPTH + 1), OUTSIDE, np.uint8)
    own = np.ones(len(line), bool)
    own[(starts[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    text = own.copy()
    text[starts + sizes] = False
    line[text] = LOWER[data]
    # Eight bytes read as one number, of which the last is the highest.
    gram = np.ndarray(len(line) - DEPTH, "<u8", line, strides=(1,))[own[DEPTH:]]
    gram <<= U(8)
    gram |= line[own]
    return gram, np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes + 1)


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """60-bit hashes of all words of some texts and of an end for each, the texts' numbers, and how many each text has."""
    found, counts = [], []
    for data, offsets in text_chunks(texts):
        words = find_words(data, offsets, NOT_SPACE)
        found += hash_spans(words.data, [(words.start, words.end)])
        counts.append(np.diff(words.first))
    counts = np.concatenate(counts)
    number = np.arange(len(counts), dtype=np.uint16)
    return np.concatenate([*found, np.zeros(len(counts), np.uint64)]) >> U(4), np.append(np.repeat(number, counts), number), counts + 1


def count_in_parts(key: np.ndarray, doc: np.ndarray, bucket: np.ndarray) -> Iterator[tuple]:
    """``count_keys`` for some buckets at a time, since it takes much more room than the keys."""
    own = bucket[key.view(np.uint16)[3::4]]
    ahead = np.cumsum(np.bincount(own))
    low = 0
    while low < len(ahead):
        before = ahead[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ahead, before + PART_KEYS, "right")))
        if ahead[min(high, len(ahead)) - 1] > before:
            part = np.flatnonzero((own >= low) & (own < high))
            yield from count_keys(key[part], doc[part], bucket)
        low = high


def distinct_keys(key: np.ndarray, bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per bucket its distinct keys, ascending, and how often each occurs. Sorts ``key`` in place."""
    key.sort()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    key, n = key[first], np.diff(first, append=len(key))
    own = bucket[key >> U(48)]
    order = np.argsort(own, kind="stable")
    cuts = np.searchsorted(own[order], np.unique(own))
    for part in np.split(order, cuts[1:]) if len(order) else []:
        yield int(own[part[0]]), key[part], n[part]


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several ascending lists, and the sums of their counts."""
    keys = np.sort(np.concatenate([k for k, _ in parts]))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    total = np.zeros(len(keys), np.int64)
    for k, n in parts:
        total[np.searchsorted(keys, k)] += n
    return keys, total


def close_trees(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """What turns the chances of subtrees into those of whole trees, from packed ``keys`` and ``n`` of whole subtrees.

    Only the sums by last byte, 65,536 at most, come to the driver.
    """

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 1 << 16))
        for row in (r for batch in batches for r in batch.to_pylist()):
            sums += Subtrees(unpack(row["keys"], "<u8"), unpack(row["n"], "<i8")).roots()
        some = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, sums[:, some])], ["slot", "weight", "zero", "one"])

    found = counts.select("keys", "n").mapInArrow(roots, "slot long, weight double, zero double, one double").groupBy("slot").agg(
        *[F.sum(c).alias(c) for c in ("weight", "zero", "one")]).toArrow()
    top = np.zeros((3, 1 << 16))
    top[:, found["slot"].to_numpy()] = [found[c].to_numpy() for c in ("weight", "zero", "one")]
    return tuple(x.ravel() for x in weigh_top(*top.reshape(3, 256, 256)))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                buckets: int | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``training``, and scores from the rows where that is true.

    ``score`` is the log10 probability of the whole text, its end included, under the byte
    model; ``bits_per_byte`` is its code length in bits per byte. A byte's context is the seven bytes
    before it, across words, back to the start of the text. Runs of texts send their distinct contexts to
    ``buckets``, where these are counted, weighed and added up per text, so the model stays distributed and
    grows with the corpus.
    ``base_score`` adds up log10((c + 1) / (N + V + 1)) over the words and one end, with c a
    word's count, N (``train_tokens``) all and V the distinct training tokens; ``n_tokens`` and
    ``n_known`` count the text's tokens and those with c > 0. Words are told apart by 60-bit hashes. A-Z count
    as lower case. Null texts count as empty: they have an end only. Null and repeated ids are kept; other columns are not.
    By default there are as many buckets as the session has shuffle partitions, and a quarter as many for words.
    """
    buckets = min(buckets or shuffle_partitions(docs.sparkSession), 1 << 14)
    for_words = -(-buckets // 4)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    kept = ["id", "training", "n_bytes", "n_tokens"]
    head = f"id array<{kind}>, training array<boolean>, n_bytes array<long>, n_tokens array<long>"

    trees, word_trees = bucket_of_trees(buckets), bucket_of_trees(for_words)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for whole in batches:
            for start in range(0, whole.num_rows, MOST_TEXTS):
                batch, first = whole.slice(start, MOST_TEXTS), 0
                for data, offsets in text_chunks(batch.column("text"), RUN_BYTES):
                    yield batch.slice(first, len(offsets) - 1), data, offsets
                    first += len(offsets) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Training texts count; keys of the others come with a zero."""
        for run, data, offsets in runs(batches):
            learnt = run.column("training").to_numpy(zero_copy_only=False)
            words, of_word, _ = word_keys(run.column("text"))
            key, doc = byte_keys(data, offsets)
            for chosen in (True, False):
                found = [(bucket, *f) for bucket, *f in distinct_keys(key[learnt[doc] == chosen], trees)]
                found += [(buckets + bucket, *f) for bucket, *f in distinct_keys(words[learnt[of_word] == chosen], word_trees)]
                for bucket, keys, n in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([bucket], pa.int32()), pa.array([pack(keys)]), pa.array([pack(n * chosen)])], ["bucket", "keys", "n"])
            del key, doc, found     # before the next run takes as much room

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            parts = held.setdefault(row["bucket"], [])
            parts.append((unpack(row["keys"], "<u8"), unpack(row["n"], "<i8")))
            if len(parts) > 1 and sum(len(k) for k, _ in parts[1:]) > max(len(parts[0][0]), 1 << 20):
                parts[:] = [merge_counts(parts)]
        for bucket, parts in held.items():
            keys, n = merge_counts(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([pack(keys)]), pa.array([pack(n)]),
                 pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])], ["bucket", "keys", "n", "distinct", "total"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for run, data, offsets in runs(batches):
            words, of_word, n_tokens = word_keys(run.column("text"))
            found = chain(count_in_parts(*byte_keys(data, offsets), trees),
                          ((buckets + bucket, *f) for bucket, *f in count_keys(words, of_word, word_trees)))
            values = [run.column("id"), run.column("training"), pa.array(np.diff(offsets)), pa.array(n_tokens)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
            for bucket, keys, *posted in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([run.num_rows], pa.int32()), *lists, pa.array([bucket], pa.int32()),
                     pa.array([pack(keys)]), *(pa.array([pack(p.astype(t))]) for p, t in zip(posted, ("<u4", "<u2", "<u4"), strict=True))],
                    ["run", "texts", *kept, "bucket", "keys", "posts", "docs", "times"])
                lists = [pa.nulls(1, v.type) for v in lists]
            number += 1

    # Texts are read twice: counting their grams again costs less than storing them.
    counts = materialize(
        rows.mapInArrow(count, "bucket int, keys binary, n binary").repartitionById(buckets + for_words, "bucket")
        .mapInArrow(merge, "bucket int, keys binary, n binary, distinct long, total long"), "language-model-counts")
    distinct, total = counts.where(F.col("bucket") >= buckets).agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("distinct", "total")]).first()
    closing = docs.sparkSession.sparkContext.broadcast(close_trees(counts.where(F.col("bucket") < buckets)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A bucket's counts come first; then the scores of its keys are summed per text."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("run", "texts", "bucket", "keys", "n", "posts", "docs", "times")}
                keys = unpack(row["keys"], "<u8")
                if row["run"] is None:
                    known, n = keys, unpack(row["n"], "<i8")
                    values = ([None, None, Subtrees(known, n).scores(*closing.value)] if row["bucket"] < buckets
                              else [n > 0, np.log10(n + 1), None])
                    continue
                at = np.repeat(np.searchsorted(known, keys), unpack(row["posts"], "<u4"))
                doc, times = unpack(row["docs"], "<u2"), unpack(row["times"], "<u4")
                sums = np.concatenate([np.zeros(row["texts"]) if v is None else np.bincount(doc, v[at] * times, row["texts"])
                                       for v in values])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(i, 1) for c in ("run", *kept)), pa.array([sums.astype("<f8").tobytes()])],
                    ["run", *kept, "sums"])

    dealt = rows.mapInArrow(
        deal, f"run long, texts int, {head}, bucket int, keys binary, posts binary, docs binary, times binary")
    both = counts.select("bucket", "keys", "n").unionByName(dealt, allowMissingColumns=True)
    summed = both.repartitionById(buckets + for_words, "bucket").sortWithinPartitions("bucket", F.col("run").asc_nulls_first()).mapInArrow(
        add_up, f"run long, {head}, sums binary").repartition("run").sortWithinPartitions("run").mapInArrow(
        lambda batches: sums_per_text(batches, kept, {"n_known": "i8", "logs": "f8", "score": "f8"}),
        f"{head.replace('array<', '').replace('>', '')}, n_known long, logs double, score double")
    return summed.select(
        F.col("id").alias(id_col), "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh, by the CRC-32 of the id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
