"""Loading the stored input tables of the crawl and insight stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "category_seeds", "listing_pages", "article_pages", "scraped_articles",
    "model_responses", "main_export", "article_labels", "lexicon_terms", "entity_aliases",
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
