"""How toxicity training deals out its texts. They are made up for the tests."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

from starhouse.llm import toxicity
from starhouse.llm.common import small_batches
from starhouse.session import checkpoint_root


def test_training_parts_are_apart_and_gone_afterwards(spark, monkeypatch):
    rows = [(n, f"word{n % 7} and more{' badword' if n % 2 else ''}", "en", n % 2) for n in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    parts_in_file, learn = [], toxicity._mean_of_parts

    def watched(dealt, *rest):
        files = dealt.groupBy(F.input_file_name()).agg(F.countDistinct("part").alias("n"))
        parts_in_file.append([r.n for r in files.collect()])
        return learn(dealt, *rest)

    monkeypatch.setattr(toxicity, "_mean_of_parts", watched)
    monkeypatch.setattr(toxicity, "EPOCHS", 1)
    assert toxicity.fit_toxicity(table, table, rows_per_part=50).thresholds.keys() == {"en"}
    assert parts_in_file == [[1] * 8]
    root = checkpoint_root(spark).removeprefix("file:")
    assert not [*os.listdir(f"{root}/starhouse-toxicity-texts"), *os.listdir(f"{root}/starhouse-toxicity-words")]


def test_long_rows_come_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    with small_batches(spark):
        rows = spark.range(0, 32, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
        found = [r.n for r in rows.mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 32 and max(found) <= 5
    assert spark.conf.get(name) == before
