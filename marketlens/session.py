"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Scratch folders of this process, for ``remove_scratch``.
_made: list[str] = []


def build_session(app_name: str = "marketlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job here assumes (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and intermediate tables.

    That is the folder ``spark.checkpoint.dir`` names. A session with a local master may do
    without the setting and then uses its warehouse folder; on a cluster, where executors could
    not read a folder of the driver's machine, its absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_marketlens_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it writes to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder on shared storage for one run of one job; see ``remove_scratch``."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def remove_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders that this process has made, once their results are used."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    removed = 0
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        removed += bool(path.getFileSystem(conf).delete(path, True))
    return removed


def stored(df, name: str):
    """Write ``df`` once as a Parquet table in a scratch folder and return a frame reading it.

    Cuts the lineage, survives lost executors, lets later steps read only the columns they
    need, and tells Spark the true size, so that it broadcasts only what is small enough.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialized(df):
    """Compute ``df`` once into the shared checkpoint folder and return a frame reading it.

    Used for intermediates that several later steps read: unlike ``persist()``, the lineage is
    cut (later plans stay small) and the data survives the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def bucketed(df, key: str, name: str):
    """Write ``df`` once, bucketed by ``key``, as an external table on shared storage.

    Iterative jobs join the same large table with a changing vertex state every step; read
    back from buckets of ``spark.sql.shuffle.partitions``, that table keeps its hash layout,
    so a step shuffles only the state and the step's partial sums, never the table. Returns
    ``(frame, table_name)``; the caller drops the table (its files stay in the scratch folder).
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    df.write.option("path", scratch_path(spark, name)).bucketBy(buckets, key).sortBy(key) \
        .saveAsTable(table)
    return spark.table(table), table
