"""Languages of texts as mixtures: shares of each language from the likelihoods of byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.common import read_table
from starhouse.llm.words import LETTERS, find_words, text_chunks

GRAM_BITS = 18
GRAMS, PAIRS = 1 << GRAM_BITS, 1 << 16
SPACE = 32
BLOCK_WORDS = 1 << 15
CELLS = 1 << 22
ROUNDS = 12
PENALTY = 3.0
UNKNOWN = "und"

WORD_BYTES = LETTERS.copy()
WORD_BYTES[ord("0"):ord("9") + 1] = False


class LanguageModel(NamedTuple):
    """Languages, and logarithms of smoothed counts: of three bytes (hashed) and of the two before the last."""

    names: list[str]
    grams: np.ndarray
    pairs: np.ndarray


def word_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
    """Where each text's words begin, and for blocks of words their gram keys, pair keys and first places.

    Every byte of a word and a space behind it is a gram with the two bytes before it; in
    front of a word stand two spaces, so nothing is read across words or texts.
    """
    words = find_words(data, offsets, WORD_BYTES)
    letters = words.data[WORD_BYTES[words.data]]
    length = words.end - words.start
    ends = np.concatenate(([0], np.cumsum(length)))

    def blocks():
        for at in range(0, len(length), BLOCK_WORDS):
            size = length[at:at + BLOCK_WORDS]
            first = np.cumsum(size + 1) - size - 1
            line = np.full(int(size.sum()) + len(size), SPACE, np.uint32)
            part = letters[ends[at]:ends[at + len(size)]]
            line[np.arange(len(part)) + np.repeat(np.arange(len(size)), size)] = part
            before = np.concatenate(([SPACE], line[:-1])).astype(np.uint32)
            pair = np.concatenate(([SPACE], before[:-1])).astype(np.uint32)
            pair[first] = SPACE
            pair = pair << 8 | before
            yield (pair << 8 | line) * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS), pair, first

    return words.first, blocks()


def fit_languages(rows: DataFrame) -> LanguageModel:
    """The model from all ``rows`` (columns ``lang``, ``text``); null languages and texts teach nothing.

    Tasks add up counts, and the driver gets at most ``GRAMS + PAIRS`` of them per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                total = totals.setdefault(lang, np.zeros(GRAMS + PAIRS, np.int64))
                for chunk in text_chunks(batch.column("text").filter(pc.equal(langs, lang))):
                    for gram, pair, _ in word_grams(*chunk)[1]:
                        total[:GRAMS] += np.bincount(gram, minlength=GRAMS)
                        total[GRAMS:] += np.bincount(pair, minlength=PAIRS)
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(total[some])], ["lang", "key", "n"])

    taught = rows.where("lang is not null and text is not null").select("lang", F.col("text").cast("binary").alias("text"))
    summed = (taught.mapInArrow(count, "lang string, key long, n long")
              .groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(summed["lang"].unique().to_pylist())
    counts = np.zeros((GRAMS + PAIRS, len(names)))
    place = {name: i for i, name in enumerate(names)}
    counts[summed["key"].to_numpy(), [place[x] for x in summed["lang"].to_pylist()]] = summed["n"].to_numpy()
    # A byte never seen behind a pair shares one count with about 64 others.
    return LanguageModel(names, np.log(counts[:GRAMS] + 1 / 64).astype(np.float32),
                         np.log(counts[GRAMS:] + 1).astype(np.float32))


def _mix(chance: np.ndarray, top: np.ndarray, begin: np.ndarray, share: np.ndarray, rounds: int = ROUNDS,
         ) -> tuple[np.ndarray, np.ndarray]:
    """Shares per text after some rounds of expectation-maximisation, and each text's log-likelihood.

    ``chance`` has a row per word, relative to ``top`` (its logarithm); text i's words begin at ``begin[i]``.
    """
    count = np.diff(np.append(begin, len(chance)))
    for _ in range(rounds):
        parts = np.repeat(share, count, axis=0) * chance
        parts /= parts.sum(1, keepdims=True)
        share = np.add.reduceat(parts, begin, axis=0) / count[:, None]
    whole = (np.repeat(share, count, axis=0) * chance).sum(1)
    return share, np.add.reduceat(np.log(whole) + top, begin)


def language_shares(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of every language in each text, zero for languages outside its set; all zero without words.

    A text's candidates are its languages by share under the full mixture. The set grows
    from the first of them as long as the next one raises the log-likelihood by more than a
    penalty, which rises with the logarithm of the number of words.
    """
    first, blocks = word_grams(data, offsets)
    result = np.zeros((len(offsets) - 1, len(model.names)))
    texts = np.flatnonzero(np.diff(first))
    if not len(texts) or not model.names:
        return result
    words = np.concatenate([np.add.reduceat(model.grams[gram] - model.pairs[pair], begin, axis=0)
                            for gram, pair, begin in blocks]).astype(np.float64)
    top = words.max(1)
    # No word rules a language out: a name or a typing error would otherwise decide alone.
    chance = np.maximum(np.exp(words - top[:, None]), 1e-12)
    begin, count = first[texts], np.diff(first)[texts]
    full, _ = _mix(chance, top, begin, np.full((len(texts), len(model.names)), 1 / len(model.names)))
    order = np.argsort(-full, axis=1, kind="stable")
    chosen = np.zeros_like(full)
    np.put_along_axis(chosen, order[:, :1], 1.0, axis=1)
    _, best = _mix(chance, top, begin, chosen, 0)
    open_texts = np.arange(len(texts))
    for size in range(2, len(model.names) + 1):
        inside = np.zeros((len(open_texts), len(model.names)), bool)
        np.put_along_axis(inside, order[open_texts, :size], True, axis=1)
        start = np.where(inside, full[open_texts] + 1e-6, 0)
        rows = np.repeat(begin[open_texts], count[open_texts]) + _places(count[open_texts])
        share, likely = _mix(chance[rows], top[rows], np.cumsum(count[open_texts]) - count[open_texts],
                             start / start.sum(1, keepdims=True))
        better = likely > best[open_texts] + PENALTY + 0.5 * np.log(count[open_texts])
        open_texts, share, likely = open_texts[better], share[better], likely[better]
        if not len(open_texts):
            break
        chosen[open_texts], best[open_texts] = share, likely
    result[texts] = chosen
    return result


def _places(count: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``count``, one after another."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def identify_languages(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: its id, ``training``, ``lang_pred``, ``score`` and ``languages``.

    The model learns texts and languages from the rows where ``training`` is true.
    ``languages`` are the languages found in a text with their shares of its words, the
    largest first; ``lang_pred`` is the first and ``score`` its share. Equal shares go by
    name. A text that is null or has no letter is ``und`` with score 0, and so is every text
    if nothing could be learnt. Null and repeated ids are kept; other columns are not.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(rows.where("training")))
    found = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def mixture(texts: pa.Array) -> pa.Array:
        names, result = model.value.names, []
        for chunk in text_chunks(texts, max(CELLS // (len(names) + 1), 1 << 14)):
            for shares in language_shares(model.value, *chunk):
                some = np.flatnonzero(shares)
                some = some[np.argsort(-shares[some], kind="stable")]
                result.append([{"lang": names[i], "share": min(float(shares[i]), 1.0)} for i in some])
        return pa.array(result, found)

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    seen = rows.select("id", "training", F.when(letters, mixture(F.col("text").cast("binary"))).alias("languages"))
    return seen.select(
        F.col("id").alias(id_col), "training", F.coalesce(F.get("languages.lang", F.lit(0)), F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(F.get("languages.share", F.lit(0)), F.lit(0.0)).alias("score"),
        F.coalesce("languages", F.array().cast("array<struct<lang:string,share:double>>")).alias("languages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents; a quarter, by the CRC-32 of the id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(read_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "lang_pred", "score", "languages")
