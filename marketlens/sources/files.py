"""File sinks and readers: CSV exports, JSON Lines, category folders, run-date snapshots and
published tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep text exactly: quotes escaped by doubling, NULL distinct from '',
# no trimming, records may span lines.
CSV_WRITE_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "quoteAll": "false",
    "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "nullValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST", "enforceSchema": "false",
}
# The reader maps both an unquoted empty field and a quoted "" to NULL when they share one
# marker, so a quoted "" is read as this marker and turned back into '' afterwards.
_EMPTY_MARK = "\u0001"
BOM = "\ufeff"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging output only)."""
    fs, hpath = _hadoop_fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def replace_folder(spark: SparkSession, new: str, live: str) -> None:
    """Put the complete folder ``new`` in the place of ``live``; the old one moves to ``_previous``."""
    fs, target = _hadoop_fs(spark, live)
    source = _hadoop_fs(spark, new)[1]
    root, _, name = live.rpartition("/")
    old = _hadoop_fs(spark, f"{root}/_previous/{name}-{uuid.uuid4().hex[:12]}")[1]
    fs.mkdirs(old.getParent())
    replaced = fs.exists(target)
    if replaced and not fs.rename(target, old):
        raise OSError(f"can't move {live}")
    if not fs.rename(source, target):
        if replaced:
            fs.rename(old, target)
        raise OSError(f"can't move {new} to {live}")


def write_csv(df: DataFrame, path: str, bom: bool = False) -> None:
    """Overwrite a CSV folder with a header; ``bom`` prefixes the first header name with U+FEFF,
    so the file starts with a byte-order mark."""
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv`, every column as text, BOM removed."""
    df = spark.read.options(**CSV_READ_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    renamed = [c[1:] if c.startswith(BOM) else c for c in df.columns]
    df = df.toDF(*renamed)
    restored = [F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                for c in (columns or renamed)]
    return df.select(*restored)


def write_main_csv(df: DataFrame, path: str) -> None:
    """The flat export: UTF-8 CSV with a header and no index column, overwriting."""
    write_csv(df, path)


def write_bridges(bridges: DataFrame, root: str, fields: tuple[str, ...]) -> dict[str, str]:
    """One CSV folder per field with header ``article_id,<field>`` and a byte-order mark.

    The bridge table is persisted once and each field is a filter over it, so the source is
    scanned once for all fields; an empty bridge still gets its header line.
    """
    cached = bridges.persist()
    paths = {}
    try:
        for field in fields:
            one = cached.where(F.col("field") == field).select(
                "article_id", F.col("value").alias(field))
            path = f"{root.rstrip('/')}/{field}"
            write_csv(one, path, bom=True)
            paths[field] = path
    finally:
        cached.unpersist()
    return paths


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite a JSON Lines folder, writing NULL fields out explicitly."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_by_category(df: DataFrame, path: str, column: str = "category") -> None:
    """One folder per lower-cased category (``folder=<name>``), overwriting earlier output."""
    df.withColumn("folder", F.lower(F.col(column))).write.mode("overwrite") \
        .partitionBy("folder").parquet(path)


def write_snapshot(df: DataFrame, path: str, run_date: str) -> None:
    """Write rows under ``run_date=<day>``; rewriting a day replaces that day only."""
    (df.withColumn("run_date", F.lit(run_date).cast("date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path))


def published_folder(root: str, name: str) -> str:
    """Where ``publish_tables`` puts the table of a display name."""
    return f"{root.rstrip('/')}/{name.lower().replace(' ', '_')}"


def publish_tables(spark: SparkSession, tables: list[tuple[str, Callable[[], DataFrame] | None]],
                   root: str, staging_root: str) -> DataFrame:
    """Publish named tables under ``root``; returns ``(name, status, n_rows)`` per name.

    Each table is first written to a staging folder of this run, so a failing computation never
    touches the published copy; the complete staged table then takes its place by a rename, and the
    copy before it stays under ``_previous`` for the operator to delete. A missing input is
    ``skipped``; an error is ``failed`` and does not stop the remaining tables.
    """
    results = []
    for name, build in tables:
        if build is None:
            results.append((name, "skipped", None))
            continue
        staged = published_folder(staging_root, name)
        try:
            build().write.mode("overwrite").parquet(staged)
            n_rows = spark.read.parquet(staged).count()
            replace_folder(spark, staged, published_folder(root, name))
            results.append((name, "written", n_rows))
        except Exception:  # a failed table is reported and the others continue
            results.append((name, "failed", None))
        finally:
            remove_own_folder(spark, staged)
    return spark.createDataFrame(results, "name string, status string, n_rows bigint")
