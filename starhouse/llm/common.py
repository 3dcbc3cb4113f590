"""Small helpers that the training-data operators share."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starhouse.session import new_output_dir

T = TypeVar("T")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    It keeps an expensive Python stage from running again for each later use, and a lost
    executor costs one file read instead of the whole lineage.
    """
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a form of :func:`materialize` whose tables last until the end of the block.

    For work that ends with a result on the driver; its tables would take disk for nothing later.
    """
    made = []

    def write(df: DataFrame, purpose: str) -> DataFrame:
        made.append(new_output_dir(spark, purpose))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield write
    finally:
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Spark actions inside hand rows to Python in Arrow batches of about ``size``.

    Batches are otherwise limited by their rows, so long rows make large ones, and each is in
    memory several times while it is built, sent and read.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, the unit in which keyed work is dealt out."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept_in_worker(name: str, make: Callable[[], T]) -> T:
    """An object that lives as long as the Python worker, so that its later tasks find it again.

    Memory of it counts for the executor for good: keep it small, or clear it now and then.
    """
    store = vars(sys).setdefault("_starhouse_worker_objects", {})
    if name not in store:
        store[name] = make()
    return store[name]


def text_runs(batch: pa.RecordBatch, column: str, characters: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch in runs of about ``characters``, with the place of each run; null is empty."""
    run, size, start = [], 0, 0
    for i, value in enumerate(batch.column(column)):
        text = value.as_py() or ""
        run.append(text)
        size += len(text)
        if size >= characters:
            yield start, run
            run, size, start = [], 0, i + 1
    if run:
        yield start, run
