"""Word frequencies of runs of documents, dealt out by word, and sums that come back per document.

A value that belongs to a word (its number of pieces, its count in a corpus) is needed once
for each document that holds the word. Joining rows of single words would shuffle about as
many rows as there are words. Here a run of documents sends one row to each bucket of
words, with all its frequencies for that bucket; the bucket returns one number per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa

FREQUENCIES = "words binary, sizes binary, posts binary, docs binary, times binary"
COLUMNS = ("words", "sizes", "posts", "docs", "times")


def deal_words(texts: Iterable[list], buckets: int) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Per bucket the distinct words (bytes) of some texts, given as lists of words (str or bytes).

    With them ``posts``, the number of texts that hold each word, and for each of those
    ``docs``, the text's number, and ``times``, how often. Bucket 0 always comes, and first.
    """
    number = defaultdict(count().__next__)
    held = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in texts]
    words = [w.encode() if isinstance(w, str) else w for w in number]
    owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
    pairs, times = np.unique(np.concatenate(held) * len(held) + owner, return_counts=True)
    word, doc = np.divmod(pairs, len(held))
    posts = np.bincount(word, minlength=len(words))
    bucket = np.fromiter((crc32(w) % buckets for w in words), np.int64, len(words))
    by_word, by_pair = np.argsort(bucket, kind="stable"), np.argsort(bucket[word], kind="stable")
    word_cuts = np.searchsorted(bucket[by_word], np.arange(buckets + 1))
    pair_cuts = np.searchsorted(bucket[word][by_pair], np.arange(buckets + 1))
    for b in range(buckets):
        own, part = by_word[word_cuts[b]:word_cuts[b + 1]], by_pair[pair_cuts[b]:pair_cuts[b + 1]]
        if len(own) or not b:
            yield b, [words[i] for i in own], posts[own], doc[part], times[part]


def pack_words(words: list[bytes], posts: np.ndarray, docs: np.ndarray, times: np.ndarray) -> tuple[bytes, ...]:
    """The values of the columns ``COLUMNS``."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return (b"".join(words), *(x.astype("<u4").tobytes() for x in (sizes, posts, docs, times)))


def unpack_words(row: dict) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Words, posts, docs and times of a packed row."""
    sizes, posts, docs, times = (np.frombuffer(row[c], "<u4") for c in COLUMNS[1:])
    ends = np.cumsum(sizes, dtype=np.int64)
    words = [row["words"][a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
    return words, posts, docs, times


def sums_per_text(batches: Iterable[pa.RecordBatch], kept: list[str], summed: dict[str, str],
                  ) -> Iterator[pa.RecordBatch]:
    """One row per document from rows sorted by ``run``.

    ``sums`` of a run's rows (doubles, a block for each name in ``summed``) are added up.
    The list columns ``kept`` come with one row of the run and give a value per document.
    """
    run, values, total = None, [], 0

    def rows() -> pa.RecordBatch:
        parts = np.split(total, len(summed))
        return pa.RecordBatch.from_arrays(
            [*values, *(pa.array(p.astype(kind)) for p, kind in zip(parts, summed.values(), strict=True))],
            [*kept, *summed])

    for batch in batches:
        for i, now in enumerate(batch.column("run").to_pylist()):
            if now != run:
                if run is not None:
                    yield rows()
                run, total = now, 0
            total = total + np.frombuffer(batch.column("sums")[i].as_py(), "<f8")
            if batch.column(kept[0])[i].is_valid:
                values = [batch.column(c)[i].values for c in kept]
    if run is not None:
        yield rows()
