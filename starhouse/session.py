"""Session settings and the shared folder that durable intermediate tables live in."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time, ANSI casts, adaptive execution with
# skew-join splitting (one donor can hold a large share of all gifts). Parquet and shuffle
# files of these tables are far smaller than their rows: a file's size counts 50 times before it
# decides on a broadcast, larger tables are broadcast by measured size only, and tasks read
# 16 MB of shuffled files, so that a task's memory doesn't grow with the tables.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.sources.fileCompressionFactor": "50",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "starhouse") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, the unit in which keyed work is dealt out."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and durable intermediates.

    It comes from ``spark.checkpoint.dir`` (or an already set checkpoint directory). A
    session without one gets a folder in its warehouse directory, the other place that all
    executors of a cluster share.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", f"{warehouse}/checkpoints"))
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/starhouse-{purpose}/{uuid.uuid4().hex}"


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly inside ``path``, without hidden ones, on whatever file system it is."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = sorted(f.getPath().getName() for f in found if f.isDirectory())
    return [f"{path}/{name}" for name in names if not name.startswith(("_", "."))]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
