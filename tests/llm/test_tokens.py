import base64
import math
import os
import random
import re
from array import array
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from starhouse.llm.bpe import ASCII_PATTERN, SPLIT_PATTERN, decode_ids, encode_text, merge_bytes
from starhouse.llm.common import tokenizer_file
from starhouse.llm.language_model import Subtrees, close_trees, pack, score_texts
from starhouse.llm.packing import pack_documents, plan_sequences
from starhouse.llm.token_counts import count_tokens

TEXTS = ["It's  two  blanks ", "", None, " ", "ÄÖ İstanbul ΑΣ é́ 日本語", "<|endoftext|> <s>", "a" * 5000, "x▁y\n\n z\t1234",
         "the end. The End, the end", "the end. The End, the end"]


@pytest.fixture
def docs(spark):
    ids = [*range(len(TEXTS) - 2), None, 0]
    return spark.createDataFrame(list(zip(ids, TEXTS, strict=True)), "doc_id long, text string").selectExpr("*", "1 as ids")


def test_bpe_equals_tiktoken_and_round_trips(docs):
    import tiktoken
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(1)
    long = bytes(random.choice(b"aeinst") for _ in range(3000))
    assert merge_bytes(long, ranks) == known._encode_single_piece(long)
    made = docs.select("text", encode_text(F.col("text"), path).alias("ids"))
    for text, ids, back in made.select("text", "ids", decode_ids(F.col("ids"), path)).collect():
        assert list(array("I", bytes(ids))) == known.encode_ordinary(text or "")
        assert bytes(back).decode() == (text or "")


def test_token_counts_equal_sentencepiece(docs):
    import sentencepiece
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t, _ in docs.collect())
    for buckets in (None, 1, 30):
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, buckets=buckets).collect()) == expected


def test_packed_pieces_hold_every_token_once(docs):
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    pieces = pack_documents(docs.where("doc_id > 0"), path, capacity=64).collect()
    by_document, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        by_document.setdefault(p.doc_id, []).extend(array("I", bytes(p.ids)))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert by_document == {i: [*model.encode(t or "", add_special_tokens=False).ids, 0]
                           for i, t, _ in docs.collect() if i}
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_plan_places_every_piece():
    rng = np.random.default_rng(4)
    histogram = dict(Counter(rng.integers(1, 101, 5000).tolist()))
    filled, placed = Counter(), Counter()
    for s in plan_sequences(histogram, 100):
        placed[s.length] += s.count
        for n in range(s.count):
            filled[s.first_sequence + n] += s.length
    total = sum(length * count for length, count in histogram.items())
    assert placed == histogram and max(filled.values()) <= 100
    assert len(filled) <= 1.02 * total / 100 + 1


def _plain_score(text, trained):
    """log10 probability of a text by recursion over the whole context tree; all texts here are made up."""
    def decisions(text):
        line = b"\xff" * 7 + text.encode().lower() + b"\xff"
        for i in range(7, len(line)):
            bits = f"{line[i]:08b}"
            for k in range(8):
                yield line[i - 7:i], bits[:k], int(bits[k])

    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for known in trained:
        for context, node, bit in decisions(known):
            for depth in range(8):
                counts[context[7 - depth:], node][bit] += 1
                if depth:
                    longer[context[8 - depth:], node].add(context[7 - depth:])

    def own(context, node):
        zero, one = counts[context, node]
        return math.lgamma(zero + 0.5) + math.lgamma(one + 0.5) - math.lgamma(zero + one + 1) - math.log(math.pi)

    @cache
    def weight(context, node):
        if len(context) == 7:
            return own(context, node)
        below = sum(weight(c, node) for c in longer[context, node])
        return float(np.logaddexp(own(context, node), below)) - math.log(2)

    def chance(context, node, bit, depth=0):
        here = context[7 - depth:]
        estimate = (counts[here, node][bit] + 0.5) / (sum(counts[here, node]) + 1)
        if depth == 7:
            return estimate
        share = math.exp(own(here, node) - math.log(2) - weight(here, node))
        return share * estimate + (1 - share) * chance(context, node, bit, depth + 1)

    return sum(math.log10(chance(*d)) for d in decisions(text))


def test_byte_model_equals_a_plain_recursion(spark):
    texts = ["the cat sat on the mat", "A cat,  the hat\n", "", "über the the", " that"]
    held = ["the hat sat ", "zebra Ünder", None]
    docs = spark.createDataFrame(list(enumerate(texts + held)), "doc_id long, text string")
    for buckets in (1, 5):
        found = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < len(texts), buckets=buckets).collect()}
        expected = [_plain_score(t or "", texts) for t in texts + held]
        assert np.allclose([found[n] for n in range(len(expected))], expected, rtol=1e-7)


def test_bytes_after_a_context_have_chances_that_sum_to_one(spark):
    context = int.from_bytes(b"tac eht", "big")
    grams = np.array([context << 8 | byte for byte in range(256)], np.uint64)
    times = np.array([5 if byte in (32, 115) else 0 for byte in range(256)])
    closing = close_trees(spark.createDataFrame([(pack(grams), pack(times))], "keys binary, n binary"))
    scores = Subtrees(grams, times).scores(*closing)
    assert len(scores) == 256 and abs(sum(10**scores) - 1) < 1e-9


def test_language_model_reads_the_word_before(spark):
    docs = spark.createDataFrame(
        [*((n, text) for n in range(20) for text in ("red cat", "big dog")), (100, "red cat"), (101, "red dog")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 100).collect() if r.doc_id >= 100}
    assert found[100].base_score == found[101].base_score and found[100].score > found[101].score + 1


def test_language_model_prefers_text_like_its_training(spark):
    rows = [(n, "the cat sat on the mat") for n in range(50)] + [(100, "the cat sat"), (101, "xq zvkj wqx"), (102, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 100).collect()}
    assert found[100].bits_per_byte < 1.5 < found[101].bits_per_byte
    assert (found[100].n_tokens, found[100].n_known, found[101].n_known, found[102].n_tokens) == (4, 4, 1, 1)
    assert found[100].train_tokens == 350
    expected = np.log10(101 / 357) + 2 * np.log10(51 / 357) + np.log10(51 / 357)
    assert abs(found[100].base_score - expected) < 1e-9


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
    assert tokenizer_file("x", "/models") == "/models/x"


def test_ascii_texts_are_cut_like_all_others():
    rng = random.Random(1)
    signs = [*map(chr, range(128)), *"    ''\n\t\x1c", *["'ll", "'s", "ab", "12"]]
    for _ in range(20_000):
        text = "".join(rng.choices(signs, k=12))
        assert re.findall(ASCII_PATTERN, text) == regex.findall(SPLIT_PATTERN, text)
