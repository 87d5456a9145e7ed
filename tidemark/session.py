"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. Shuffle partitions start high and adaptive
# execution merges them towards the advisory size, so partitions stay a few
# hundred MB at any scale; skewed join partitions are split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "tidemark",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on (AQE, skew join, Snappy).

    On a cluster set ``shuffle_partitions`` to about the largest shuffle's size
    divided by 256 MB (for 100 TB of input, tens of thousands) and
    ``checkpoint_dir`` to shared storage.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and job output: ``spark.checkpoint.dir``.

    A folder set with ``setCheckpointDir`` comes before it.

    On a cluster this must be set (it names storage every executor can reach).
    Only a local-mode session without it gets a fresh folder of its own.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, the path as an object of it, and the JVM."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    store, found, _ = file_system(spark, path)
    return store.exists(found)


def stable(df: DataFrame) -> DataFrame:
    """Materialises a DataFrame in the shared checkpoint folder and cuts its lineage.

    Used where later steps must see exactly one evaluation of a plan (positions,
    draws over a sort); a lost executor then recomputes nothing upstream.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
