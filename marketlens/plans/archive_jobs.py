"""Taking over what earlier crawls and extraction runs stored as JSON array files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.labels import INSIGHT_FIELDS
from marketlens.operators.answers import flat_fields
from marketlens.sources.articles_json import ARTICLE_SCHEMA
from marketlens.sources.files import write_main_csv
from marketlens.sources.json_arrays import read_json_arrays


def import_crawl_archive(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Merge overlapping article files under ``path`` into one table of distinct records.

    Writes ``<out>/articles`` and ``<out>/quarantine`` (unreadable files and elements, with a
    reason) and returns the articles as stored. A field that is absent reads as NULL.
    """
    objects, quarantine = read_json_arrays(spark, path)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    articles = objects.select(F.from_json("answer", ARTICLE_SCHEMA).alias("a")).select("a.*").distinct()
    articles.write.mode("overwrite").parquet(f"{out}/articles")
    return spark.read.schema(articles.schema).parquet(f"{out}/articles")


def import_insight_archive(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Flatten the answers of stored insight files under ``path`` as the flat export has them.

    Writes the CSV export ``<out>/main`` and ``<out>/quarantine``; equal answers stay separate rows.
    """
    objects, quarantine = read_json_arrays(spark, path)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    flat = flat_fields(objects).select(*INSIGHT_FIELDS)
    write_main_csv(flat, f"{out}/main")
    return flat
