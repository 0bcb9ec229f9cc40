"""Article records stored as JSON Lines: typed reading with a quarantine for bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import materialized

ARTICLE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("date_extracted", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()), T.StructField("publication_date", T.StringType()),
    T.StructField("content", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("date", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("images", T.ArrayType(T.StringType())),
])

_CORRUPT = "_corrupt_record"


def read_articles_json(spark: SparkSession, path: str,
                       schema: T.StructType = ARTICLE_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Read JSON Lines article files with a declared schema.

    Returns ``(articles, quarantine)``: every well-formed line as a typed row, and every
    malformed line (cut short, not JSON, or not matching the schema) with its file and text.
    One bad line never costs the good lines of its file. A missing path raises.
    """
    full = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    raw = (spark.read.schema(full).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", _CORRUPT).json(path)
           .withColumn("file", F.input_file_name()))
    raw = materialized(raw)
    articles = raw.where(F.col(_CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    quarantine = raw.where(F.col(_CORRUPT).isNotNull()).select(
        "file", F.col(_CORRUPT).alias("line"), F.lit("malformed_json").alias("reason"))
    return articles, quarantine


def write_articles_json(df: DataFrame, path: str) -> None:
    """Write article records as JSON Lines with NULL fields written out, overwriting."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
