import tempfile

import pytest
from pyspark.sql import functions as F

from starhouse.sources.export import export_csv, read_exported_csv
from starhouse.sources.ingest import read_raw_csv


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_commas_quotes_and_nulls(spark):
    # made-up names with a comma, quotes and an empty string
    rows = [("DON1", 'Mbeki, Stroud "and" Sons', None), ("DON2", "", "2024-01-02"), ("DON3", " Ann ", None)]
    df = spark.createDataFrame(rows, "donor_id string, donor_name string, since string") \
        .withColumn("since", F.to_date("since"))
    path = _root() + "/out"
    export_csv(df, path)
    back = read_exported_csv(spark, path, df.columns).collect()
    assert sorted(tuple(r) for r in back) == [
        ("DON1", 'Mbeki, Stroud "and" Sons', None), ("DON2", "", "2024-01-02"), ("DON3", " Ann ", None)]
    raw = {r.donor_id: r.donor_name for r in read_raw_csv(spark, path).collect()}
    # a raw feed reader treats an empty cell as missing
    assert raw == {"DON1": 'Mbeki, Stroud "and" Sons', "DON2": None, "DON3": " Ann "}
