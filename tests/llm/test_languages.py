import random

from pyspark.sql import functions as F

from starhouse.llm.languages import identify_languages

# Invented words of two invented languages.
WORDS = {"xa": "tharin mosha helith orveth thesh".split(), "yb": "côlupa bramöt dulgopa zugu prégam".split()}


def text_of(rng, lang, words):
    return " ".join(rng.choices(WORDS[lang], k=words))


def test_mixtures_are_found_and_odd_texts_have_a_result(spark):
    rng = random.Random(5)
    taught = [(n, text_of(rng, lang, 30), lang) for n, lang in enumerate(["xa", "yb"] * 20)]
    asked = {100: text_of(rng, "xa", 5), 101: text_of(rng, "yb", 40) + ". " + text_of(rng, "xa", 20), 102: None, 103: "",
             104: "12 + 3 = 15! 。", 105: text_of(rng, "yb", 1), 106: text_of(rng, "xa", 200_000), 107: "Ω"}
    docs = spark.createDataFrame([*taught, *((i, t, None) for i, t in asked.items()), (None, "tharin", None), (1, "tharin", None)],
                                 "doc_id long, text string, lang string").selectExpr("*", "1 as training", "2 as languages")
    rows = identify_languages(docs, F.col("doc_id") < 100).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r for r in rows if r.doc_id is None or r.doc_id >= 100}
    assert [found[i].lang_pred for i in (100, 101, 102, 103, 104, 105, 106, None)] == ["xa", "yb", "und", "und", "und", "yb", "xa", "xa"]
    assert found[107].lang_pred in WORDS
    assert [x.lang for x in found[101].languages] == ["yb", "xa"] and abs(found[101].score - 2 / 3) < 0.02
    assert len(found[106].languages) == 1 and found[102].score == 0


def test_equal_texts_get_equal_scores_in_any_company(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(n, text_of(rng, "xa" if n % 3 else "yb", n % 7 + 1), "xa" if n % 3 else "yb") for n in range(300)],
                                 "doc_id long, text string, lang string")
    twice = docs.unionByName(docs.orderBy(F.desc("doc_id")).withColumn("lang", F.lit(None).cast("string")))
    found = identify_languages(twice, F.lit(True)).groupBy("doc_id").agg(F.countDistinct("lang_pred", F.round("score", 9)).alias("n"))
    assert found.where("n <> 1").count() == 0


def test_nothing_learnt_gives_und(spark):
    docs = spark.createDataFrame([(1, "tharin", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, F.lit(True)).first()[2:4] == ("und", 0.0)
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0
