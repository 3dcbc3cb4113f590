"""Keyed tables in hash buckets, so that an update rewrites only the buckets it touches.

Files never change. A table is a list that names the folder of each bucket; an update
writes the touched buckets into a new place and gives a new list, which shares all other
folders with the old one. Both versions stay readable.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.session import child_folders

BUCKET = "bucket"
LIST_SCHEMA = "table_name string, keys string, buckets int, schema string, bucket int, folder string"


@dataclass(frozen=True)
class KeyedTable:
    """A table whose rows lie in ``buckets`` folders by the hash of their ``keys``."""

    spark: SparkSession
    keys: tuple[str, ...]
    buckets: int
    schema: T.StructType
    folders: dict[int, str]

    @classmethod
    def create(cls, rows: DataFrame, keys: Sequence[str], buckets: int, path: str) -> KeyedTable:
        """Write ``rows`` under ``path``. A table of one bucket keeps the rows' partitions."""
        table = cls(rows.sparkSession, tuple(keys), buckets, rows.schema, {})
        return table.update(rows, path)

    def bucket_of(self) -> Column:
        """The bucket of a row that has the key columns; equal keys of other types get the same."""
        keys = [F.col(k).cast(self.schema[k].dataType) for k in self.keys]
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets. Columns that older files lack are NULL."""
        folders = [f for b, f in sorted(self.folders.items()) if buckets is None or b in buckets]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def changed_since(self, earlier: KeyedTable) -> set[int]:
        """The buckets that were written after ``earlier``, an older version of the table."""
        return {b for b, folder in self.folders.items() if earlier.folders.get(b) != folder}

    def touched_by(self, changes: DataFrame) -> DataFrame:
        """The rows of all buckets that the keys of ``changes`` belong to. No others are read."""
        if self.buckets == 1:
            return self.read()
        found = changes.select(self.bucket_of().alias(BUCKET)).distinct().collect()
        return self.read({r[BUCKET] for r in found})

    def update(self, rows: DataFrame, path: str) -> KeyedTable:
        """The table in which ``rows`` are the whole content of their buckets, written under ``path``."""
        table = KeyedTable(self.spark, self.keys, self.buckets, rows.schema, self.folders)
        if self.buckets == 1:
            rows.write.mode("errorifexists").parquet(f"{path}/{BUCKET}=0")
            written = [f"{path}/{BUCKET}=0"]
        else:
            (rows.withColumn(BUCKET, table.bucket_of()).repartition(BUCKET)
             .write.mode("errorifexists").partitionBy(BUCKET).parquet(path))
            written = child_folders(self.spark, path)
        fresh = {int(folder.rsplit("=", 1)[1]): folder for folder in written}
        return KeyedTable(self.spark, self.keys, self.buckets, rows.schema, self.folders | fresh)


def save_tables(tables: dict[str, KeyedTable], path: str) -> None:
    """Write the bucket lists of some tables to the folder ``path``: one row per bucket."""
    rows = [(name, ",".join(t.keys), t.buckets, t.schema.json(), bucket, folder)
            for name, t in tables.items() for bucket, folder in t.folders.items()]
    rows += [(name, ",".join(t.keys), t.buckets, t.schema.json(), None, None) for name, t in tables.items() if not t.folders]
    spark = next(iter(tables.values())).spark
    spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.parquet(path)


def saved_tables(spark: SparkSession, path: str) -> dict[str, KeyedTable]:
    """The tables whose bucket lists :func:`save_tables` wrote to ``path``."""
    tables: dict[str, KeyedTable] = {}
    for r in spark.read.schema(LIST_SCHEMA).parquet(path).collect():
        if r["table_name"] not in tables:
            tables[r["table_name"]] = KeyedTable(spark, tuple(r["keys"].split(",")), r["buckets"],
                                                 T.StructType.fromJson(json.loads(r["schema"])), {})
        if r["folder"] is not None:
            tables[r["table_name"]].folders[r["bucket"]] = r["folder"]
    return tables
