"""Toxicity scores from a small convolutional text classifier, trained in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.common import passing_tables, read_table, small_batches
from starhouse.llm.words import LETTERS, find_words, hash_spans, text_chunks

STEM_BYTES = 5
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
EPOCHS = 8
ROWS_PER_PART = 16_000
PIECES = 16
CUTOFF = 0.7
SCORED_WORDS = 1 << 18


class ToxicityModel(NamedTuple):
    """Hashes of the known words and stems, and per filter width the embedded words' answers.

    ``answers[i][j]`` holds, for every known hash, what the filters of width i make of that
    word in place j; row 0 stands for unknown words and places after a text's end, and is 0.
    """

    keys: np.ndarray
    answers: list[list[np.ndarray]]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float]


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, hash of its first bytes (its stem), and where each text's words begin."""
    words = find_words(data, offsets, LETTERS)
    stem = np.minimum(words.end, words.start + STEM_BYTES)
    whole, stems = hash_spans(words.data, [(words.start, words.end), (words.start, stem)])
    return whole, stems ^ np.uint64(1), words.first


def _known(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Row of each hash in the sorted ``keys``, from 1; 0 if it isn't there."""
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[at] == hashes, at + 1, 0)


def _same_text(counts: np.ndarray, ahead: int) -> np.ndarray:
    """For every word but the last ``ahead``, whether the word that far on belongs to the same text.

    ``counts`` has the number of words of each text. A filter reads no word of the next text.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner[:max(len(owner) - ahead, 0)] == owner[ahead:]


def _once_per_text(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The hashes in ascending order, each as often as there are texts with it; texts have ``counts`` words."""
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], np.repeat(np.arange(len(counts)), counts)[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new]


def _pooled(filters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest value of each filter within each text, and its place; texts have a word each at least."""
    top = np.maximum.reduceat(filters, first, axis=0)
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(filters))))
    place = np.zeros(top.shape, np.int64)
    row, column = np.nonzero(filters == top[owner])
    place[owner[row], column] = row
    return top, place


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability of each text to be toxic."""
    found = []
    for data, offsets in text_chunks(texts):
        whole, stems, first = word_features(data, offsets)
        found.append(_score_words(model, (_known(model.keys, whole), _known(model.keys, stems)), np.diff(first)))
    return np.concatenate([*found, np.zeros(0)])


def _score_words(model: ToxicityModel, rows: tuple[np.ndarray, np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Probabilities of texts of ``counts`` words, given the rows of their words and stems."""
    first, whole = np.cumsum(counts) - counts, rows[0]
    top = np.zeros((len(counts), len(model.weights)), np.float32)
    some = np.flatnonzero(counts)
    placed = [[np.where(_same_text(counts, j), ids[j:], 0) for ids in rows]
              for j in range(min(max(WIDTHS), len(whole)))]
    for i, answers in enumerate(model.answers if len(some) else []):
        made = np.zeros((len(whole), FILTERS), np.float32)
        for j, (table, there) in enumerate(zip(answers, placed, strict=False)):
            for ids in there:
                made[:len(made) - j] += table[ids]
        span = slice(i * FILTERS, (i + 1) * FILTERS)
        top[some, span] = np.maximum.reduceat(made, first[some], axis=0) + model.filter_bias[span]
    return 1 / (1 + np.exp(-(np.maximum(top, 0) @ model.weights + model.bias).astype(np.float64)))


def train(texts: pa.Array, labels: np.ndarray, langs: list[str | None], toxic_share: float,
          seed: int = 1) -> ToxicityModel:
    """Fit the classifier on labelled texts and set a threshold for each language.

    Words and stems that occur in at least three texts get an embedding. Filters of several
    widths slide over the summed embeddings; each keeps its largest answer per text, and a
    logistic layer weighs them. ``toxic_share`` is the share of toxic texts where the model
    will be used; the examples may have another. A language's threshold lies between its
    clean and toxic training texts, and is ``CUTOFF`` for languages with few examples.
    """
    parts = [word_features(*chunk) for chunk in text_chunks(texts)]
    counts = np.concatenate([np.diff(p[2]) for p in parts])
    whole, stems = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    keys, spread = np.unique(np.concatenate([_once_per_text(h, counts) for h in (whole, stems)]), return_counts=True)
    keys = np.append(keys[spread >= 3], np.uint64(2**64 - 1))
    ids = np.stack([_known(keys, whole), _known(keys, stems)], 1)
    labels = labels.astype(np.float32)

    rng = np.random.default_rng(seed)
    values = _start(len(keys), rng)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    step = 0
    for _ in range(EPOCHS):
        step = _learn_all(values, moments, step, ids, counts, labels, rng)

    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    toxic_share = np.clip(toxic_share, 0.01, 0.99)
    shift = np.log(toxic_share / (1 - toxic_share)) - np.log(share / (1 - share))
    model = _finished(keys, values, shift)
    scores, langs = score_texts(model, texts), np.array([x or "" for x in langs], object)
    for lang in set(langs):
        clean, toxic = (np.sort(scores[(langs == lang) & (labels == y)]) for y in (0, 1))
        if min(len(clean), len(toxic)) >= 20:
            model.thresholds[lang] = _threshold(np.quantile(clean, 0.995), np.quantile(toxic, 0.05))
    return model


def _threshold(clean: float, toxic: float) -> float:
    """Half-way between the highest clean and the lowest toxic scores, within bounds."""
    return float(np.clip((clean + toxic) / 2, 0.3, 0.9))


def _start(known: int, rng: np.random.Generator) -> dict:
    """Random values of a model with ``known`` words and stems."""
    values = {"embed": rng.normal(0, 0.1, (known + 1, DIMENSIONS)),
              "bias": np.zeros(len(WIDTHS) * FILTERS), "out": rng.normal(0.3, 0.1, len(WIDTHS) * FILTERS),
              "base": np.zeros(1)} | {
        f"w{w}": rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS}
    values = {k: v.astype(np.float32) for k, v in values.items()}
    values["embed"][0] = 0
    return values


def _finished(keys: np.ndarray, values: dict, shift: float = 0.0) -> ToxicityModel:
    answers = [[(values["embed"] @ values[f"w{w}"][j]).astype(np.float32) for j in range(w)]
               for w in WIDTHS]
    return ToxicityModel(keys, answers, values["bias"].astype(np.float32), values["out"].astype(np.float32),
                         float(values["base"][0] + shift), {})


def _learn_all(values: dict, moments: dict, step: int, ids: np.ndarray, counts: np.ndarray, labels: np.ndarray,
               rng: np.random.Generator) -> int:
    """Read every text once, in random batches; returns the steps taken so far."""
    begin, usable = np.concatenate(([0], np.cumsum(counts))), np.flatnonzero(counts)
    for batch in np.array_split(rng.permutation(usable), max(1, len(usable) // 64)):
        if not len(batch):
            continue
        step += 1
        rows = np.concatenate([np.arange(begin[t], begin[t + 1]) for t in batch])
        first = np.concatenate(([0], np.cumsum(counts[batch])[:-1]))
        _learn(values, moments, step, ids[rows], first, labels[batch])
    return step


def _learn(values: dict, moments: dict, step: int, ids: np.ndarray, first: np.ndarray,
           labels: np.ndarray) -> None:
    """One gradient step (Adam) on a batch of texts, in place. Only embeddings of its own words move."""
    rows, ids = np.unique(ids, return_inverse=True)
    own_words, ids = values["embed"][rows], ids.reshape(-1, 2)
    vectors = own_words[ids[:, 0]] + own_words[ids[:, 1]]
    ends = np.append(first[1:], len(vectors))
    same = [_same_text(ends - first, j)[:, None] for j in range(min(max(WIDTHS), len(vectors)))]
    tops, places = [], []
    for w in WIDTHS:
        made = vectors @ values[f"w{w}"][0]
        for j in range(1, min(w, len(vectors))):
            made[:len(made) - j] += (vectors[j:] @ values[f"w{w}"][j]) * same[j]
        top, place = _pooled(made, first)
        tops.append(top)
        places.append(place)
    top = np.concatenate(tops, 1) + values["bias"]
    active = np.maximum(top, 0)
    error = (1 / (1 + np.exp(-(active @ values["out"] + values["base"]))) - labels) / len(labels)
    back = np.outer(error, values["out"]) * (top > 0)
    grads = {"out": active.T @ error, "base": error.sum(keepdims=True), "bias": back.sum(0)}
    grads["embed"] = np.zeros_like(own_words)
    for i, w in enumerate(WIDTHS):
        own = back[:, i * FILTERS:(i + 1) * FILTERS]
        grads[f"w{w}"] = np.zeros_like(values[f"w{w}"])
        for j in range(w):
            at = places[i] + j
            inside = at < ends[:, None]
            at, pull = np.where(inside, at, 0), own * inside
            grads[f"w{w}"][j] = np.einsum("tfd,tf->df", vectors[at], pull)
            moved = np.einsum("tf,df->tfd", pull, values[f"w{w}"][j])
            for column in (0, 1):
                np.add.at(grads["embed"], ids[at, column], moved)
    grads["embed"][rows == 0] = 0
    for k, g in grads.items():
        at = rows if k == "embed" else slice(None)
        g = g + 1e-5 * values[k][at]
        mean, square = (m[at] for m in moments[k])
        mean = mean + 0.1 * (g - mean)
        square = square + 0.01 * (g * g - square)
        moments[k][0][at], moments[k][1][at] = mean, square
        values[k][at] -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def _words_in_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and stem of some texts, and in how many of them it is."""
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            whole, stems, first = word_features(*chunk)
            each = [_once_per_text(h, np.diff(first)) for h in (whole, stems)]
            keys, spread = np.unique(np.concatenate(each), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(spread)], ["word", "n"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Number, word rows, word counts and labels of each part; a part's rows follow each other.

    Word rows are gathered in one growing buffer, so that a part is in memory once.
    """
    part, ids, counts, labels = None, bytearray(), [], []
    for batch in batches:
        for now, text, toxic in zip(*(batch.column(c) for c in ("part", "ids", "toxic")), strict=True):
            if counts and now.as_py() != part:
                yield part, np.frombuffer(ids, "<i4").reshape(-1, 2), np.array(counts), np.array(labels, np.float32)
                ids, counts, labels = bytearray(), [], []
            part, words = now.as_py(), text.as_buffer()
            ids += words
            counts.append(words.size // 8)
            labels.append(toxic.as_py())
    if counts:
        yield part, np.frombuffer(ids, "<i4").reshape(-1, 2), np.array(counts), np.array(labels, np.float32)


def _word_runs(texts: pa.Array, words: int = SCORED_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word rows and word counts of whole texts, about ``words`` at a time, since scores take room for every word."""
    held, size = [], 0
    for text in texts:
        held.append(np.frombuffer(text.as_py(), "<i4").reshape(-1, 2))
        size += len(held[-1])
        if size >= words:
            yield np.concatenate(held), np.array([len(t) for t in held])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.array([len(t) for t in held])


def _packed(values: dict) -> np.ndarray:
    return np.concatenate([v.ravel() for v in values.values()])


def _unpacked(packed: np.ndarray, shapes: dict[str, tuple[int, ...]]) -> dict:
    parts = np.split(packed, np.cumsum([np.prod(s, dtype=int) for s in shapes.values()])[:-1])
    return {k: p.reshape(s).copy() for (k, s), p in zip(shapes.items(), parts, strict=True)}


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_part: int = ROWS_PER_PART, seed: int = 1) -> ToxicityModel | None:
    """Train on all of ``labels`` (``doc_id``, ``toxic``) joined to ``docs`` (``doc_id``, ``text``, ``lang``).

    Texts are dealt into parts of about ``rows_per_part``. In each pass every part goes on learning from
    the same values, and the mean of what the parts made of them starts the next pass. Known are
    words and stems in at least three texts, and in three of 4,000, so the model doesn't grow with the tables.
    None if there isn't at least one example of each class. Documents count once per id.
    """
    with passing_tables(docs.sparkSession) as keep, small_batches(docs.sparkSession):
        return _fit(docs, labels, rows_per_part, seed, keep)


def _fit(docs: DataFrame, labels: DataFrame, rows_per_part: int, seed: int,
         keep: Callable[[DataFrame, str], DataFrame]) -> ToxicityModel | None:
    """:func:`fit_toxicity`, with ``keep`` to write tables that are read several times."""
    spark = docs.sparkSession
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = keep(
        docs.select("doc_id", F.col("text").cast("binary").alias("text"), "lang").join(known, "doc_id").groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"), F.max("lang").alias("lang"))
        .select(F.xxhash64("doc_id", F.lit(3)).alias("place"), "toxic", "text", "lang"), "toxicity-texts")
    total, toxic = rows.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, total):
        return None
    words = rows.select("text").mapInArrow(_words_in_texts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = words.where(F.col("n") >= max(3, total * 3 // 4000)).select("word").toArrow()["word"].to_numpy()
    keys = np.append(np.sort(found.view(np.uint64)), np.uint64(2**64 - 1))
    shared_keys = spark.sparkContext.broadcast(keys)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for chunk in text_chunks(batch.column("text")):
                whole, stems, first = word_features(*chunk)
                both = np.stack([_known(shared_keys.value, h) for h in (whole, stems)], 1).astype("<i4")
                texts = batch.slice(begin, len(first) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*(texts.column(c) for c in ("part", "place", "toxic", "lang")),
                     pa.array([both[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())],
                    ["part", "place", "toxic", "lang", "ids"])
                begin += len(first) - 1

    parts = -(-total // rows_per_part)
    dealt = keep(
        rows.withColumn("part", F.pmod("place", F.lit(parts)).cast("int"))
        .mapInArrow(look_up, "part int, place long, toxic int, lang string, ids binary")
        .repartitionById(parts, "part").sortWithinPartitions("part", "place", "ids"), "toxicity-words")
    values = _start(len(keys), np.random.default_rng(seed))
    state, shapes = _packed(values), {k: v.shape for k, v in values.items()}
    for turn in range(EPOCHS):
        state = _mean_of_parts(dealt, spark.sparkContext.broadcast((state, shapes)), (seed, turn))
    model = _finished(keys, _unpacked(state, shapes))
    model.thresholds.update(_language_thresholds(dealt, spark.sparkContext.broadcast(tuple(model))))
    return model


def _mean_of_parts(dealt: DataFrame, shared, seed: tuple[int, int]) -> np.ndarray:
    """One pass over all parts. What they learn is averaged in pieces, so only the mean comes to the driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, counts, labels in _parts(batches):
            values = _unpacked(*shared.value)
            moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
            _learn_all(values, moments, 0, ids, counts, labels, np.random.default_rng((*seed, part)))
            del ids     # before the next part is read
            pieces = [p.tobytes() for p in np.array_split(_packed(values), PIECES)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(PIECES, part, np.int32)), pa.array(np.arange(PIECES, dtype=np.int32)), pa.array(pieces, pa.binary())],
                ["part", "piece", "learnt"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, int]] = {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            total, n = sums.get(row["piece"], (0.0, 0))
            sums[row["piece"]] = total + np.frombuffer(row["learnt"], np.float32).astype(np.float64), n + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([(t / n).astype(np.float32).tobytes() for t, n in sums.values()], pa.binary())],
            ["piece", "learnt"])

    learnt = dealt.select("part", "toxic", "ids").mapInArrow(learn, "part int, piece int, learnt binary")
    found = learnt.repartition(PIECES, "piece").sortWithinPartitions("piece", "part").mapInArrow(
        average, "piece int, learnt binary").toArrow().sort_by("piece")
    return np.frombuffer(b"".join(found["learnt"].to_pylist()), np.float32)


def _language_thresholds(dealt: DataFrame, shared) -> dict[str, float]:
    """Thresholds between all clean and toxic training texts of each language that has 20 of both."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*shared.value)
        for batch in batches:
            scores = [_score_words(model, (rows[:, 0], rows[:, 1]), counts) for rows, counts in _word_runs(batch.column("ids"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("toxic"), pa.array(np.concatenate([*scores, np.zeros(0)]).round(4))],
                ["lang", "toxic", "score"])

    scored = dealt.select("lang", "toxic", "ids").mapInArrow(score, "lang string, toxic int, score double")
    clean, toxic = (F.when(F.col("toxic") == y, F.col("score")) for y in (0, 1))
    found = scored.groupBy(F.coalesce("lang", F.lit("")).alias("lang")).agg(
        F.percentile(clean, F.lit(0.995)).alias("clean"), F.percentile(toxic, F.lit(0.05)).alias("toxic"),
        F.least(F.count(clean), F.count(toxic)).alias("n")).where("n >= 20").collect()
    return {r["lang"]: _threshold(r["clean"], r["toxic"]) for r in found}


def toxicity_score(model: ToxicityModel | None, text: Column, spark: SparkSession) -> Column:
    """Probability that a text is toxic; 0 for all without a model. Null and empty texts get the model's base rate."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(ToxicityModel(*shared.value), texts))

    return score(text.cast("binary"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         toxicity_score(model, F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filtering stage: documents at or above their language's threshold go, all others stay.

    Rows are judged by text and language alone, so those with null or repeated ids are
    treated like any other; a null text is empty. Kept rows keep all their columns.
    """
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    limits = model.thresholds if model else {}
    limit = F.lit(CUTOFF)
    for lang, value in limits.items():
        limit = F.when(F.col("lang") == lang, value).otherwise(limit)
    return docs.where(toxicity_score(model, F.col("text"), spark) < limit)
