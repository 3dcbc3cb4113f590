"""The corpus pipeline on a few documents. Their texts, secrets included, are made up for the tests."""

import random
import re
import time

import corpus_pipeline
from pyspark.sql import functions as F

from starhouse.llm.secrets import STRONG, WEAK, find_addresses, find_parts

CLASHING = ("toxic", "fp", "row_number", "text_key", "parts", "row", "found")


def write_corpus(spark, folder):
    rng = random.Random(8)
    words = [f"word{n}" for n in range(200)]
    texts = [" ".join(rng.choices(words, k=30)) + (" vilestuff" if n % 4 == 0 else "") for n in range(400)]
    texts += [texts[1], texts[1] + "!", "password = hunter2x and more", None, "", "n" * 1_000_000 + ":"]
    rows = [(n, t, "en", "web", len(t or "")) for n, t in enumerate(texts)] + [(None, "without an id", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING}).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int(n % 4 == 0)) for n in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return texts


def test_stages_keep_clean_documents_and_clashing_columns(spark, tmp_path):
    texts = write_corpus(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = {r.doc_id: r for r in docs.collect()}
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *CLASHING]
    assert all(r[c] == f"{c}{i}" for i, r in kept.items() if i is not None for c in CLASHING)
    toxic = {n for n in range(400) if n % 4 == 0}
    assert len(toxic & set(kept)) < 5 and len(set(kept) - toxic) >= 300
    assert 1 in kept and 400 not in kept and len({403, 404} & set(kept)) == 1
    assert kept[402].text == "[secret] and more" and kept[402].n_chars == 17
    assert kept[405].text == texts[405] and kept[None].text == "without an id"


def test_whole_pipeline_packs_what_is_left(spark, tmp_path):
    write_corpus(spark, tmp_path)
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    used = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("used > 2048 or used <> end").count() == 0
    assert pieces.select("doc_id").distinct().count() >= 300


def test_scan_time_grows_with_the_text_only():
    begin = time.monotonic()
    for text in ("a" * 1_000_000 + ":", "a1.b-" * 200_000 + "://", "://" * 300_000, "password " * 100_000 + "="):
        find_parts(text, STRONG)
        find_parts(text, WEAK)
    assert time.monotonic() - begin < 10


def test_addresses_equal_a_plain_pattern():
    plain = re.compile(r"""[a-z][a-z0-9+.-]*://[^\s"'<>]+""", re.ASCII)
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choices(["://", "a", "9", ".", " ", "Z", "<", "b+c", "/", ":"], k=rng.randrange(16)))
        assert find_addresses(text) == [m.span() for m in plain.finditer(text)], text
