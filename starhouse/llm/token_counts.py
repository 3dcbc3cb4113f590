"""Token counts of documents from per-document word frequencies, without making token ids."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.common import read_table, shuffle_partitions, text_runs, tokenizer_file
from starhouse.llm.frequencies import COLUMNS, FREQUENCIES, deal_words, pack_words, sums_per_text, unpack_words

RUN_CHARACTERS = 1 << 22
KNOWN_PRETOKENS = 600_000
TOKEN_LIMIT = 4096

# A pre-token: blanks and what follows them. No piece of the vocabulary has a blank after another character.
PRETOKEN = re.compile(" +[^ ]*")


class PieceCounter:
    """Number of pieces of each pre-token, found once per distinct pre-token."""

    def __init__(self, model: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        self.known: dict[bytes, int] = {}

    def count(self, pretokens: list[bytes]) -> np.ndarray:
        if len(self.known) > KNOWN_PRETOKENS:
            self.known.clear()
        new = [p for p in pretokens if p not in self.known]
        if new:
            # The model puts a blank before each text itself; a lone blank is one piece.
            self.known.update((p, len(ids) or 1) for p, ids in zip(
                new, self.model.encode([p[1:].decode() for p in new], num_threads=1), strict=True))
        return np.fromiter(map(self.known.__getitem__, pretokens), np.int64, len(pretokens))


def pretoken_counts(rows: DataFrame, buckets: int) -> DataFrame:
    """Pre-token frequencies of runs of documents; the row of bucket 0 also has the run's ids and sizes."""
    kind = rows.schema["id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in text_runs(batch, "text", RUN_CHARACTERS):
                split = (PRETOKEN.findall(" " + t.replace("▁", " ") if t else "") for t in texts)
                dealt = [(b, *pack_words(*words)) for b, *words in deal_words(split, buckets)]
                bucket, *packed = zip(*dealt, strict=True)
                rest = [None] * (len(dealt) - 1)
                ids = batch.column("id").slice(first, len(texts)).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run] * len(dealt), pa.int64()), pa.array([len(texts)] * len(dealt), pa.int32()),
                     pa.array([ids, *rest], pa.list_(batch.schema.field("id").type)),
                     pa.array([[len(t.encode()) for t in texts], *rest], pa.list_(pa.int64())),
                     pa.array(bucket, pa.int32()), *(pa.array(p, pa.binary()) for p in packed)],
                    ["run", "texts", "id", "n_bytes", "bucket", *COLUMNS])
                run += 1

    return rows.mapInArrow(deal, f"run long, texts int, id array<{kind}>, n_bytes array<long>, bucket int, {FREQUENCIES}")


def count_tokens(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
                 buckets: int | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` and ``n_tokens``.

    The counts are those of the SentencePiece model in the file ``model`` (blanks as they
    are, one put before the text). Runs of documents send their pre-token frequencies to
    the pre-tokens' ``buckets``, by default as many as the session has shuffle
    partitions. There each distinct pre-token is split into pieces once, and the numbers of pieces are joined to the frequencies and summed per document; last, the
    sums of all buckets are added. A frequent word comes once per run, so no bucket is much
    larger than others. Null texts count as empty and have no tokens; null and repeated ids
    are kept as they are.
    """
    buckets = buckets or shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            sums = []
            for row in batch.select(["texts", *COLUMNS]).to_pylist():
                words, posts, doc, times = unpack_words(row)
                pieces = np.repeat(counter.count(words), posts) * times
                sums.append(np.bincount(doc, pieces, row["texts"]).astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("run", "id", "n_bytes")), pa.array(sums, pa.binary())],
                ["run", "id", "n_bytes", "sums"])

    sums = pretoken_counts(rows, buckets).repartitionById(buckets, "bucket").mapInArrow(
        weigh, f"run long, id array<{kind}>, n_bytes array<long>, sums binary")
    return sums.repartition("run").sortWithinPartitions("run").mapInArrow(
        lambda batches: sums_per_text(batches, ["id", "n_bytes"], {"n_tokens": "i8"}),
        f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the limit of a context of 4,096 tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
