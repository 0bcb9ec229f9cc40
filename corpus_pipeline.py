"""A corpus of documents made ready for training: filtered, de-duplicated, decontaminated, encoded.

Each stage takes the session, the documents kept so far and the folder of stored tables, and
returns the documents it keeps, with their columns; the last returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import decontamination, language_id, near_duplicates, piece_codec, quality_classifier
from marketlens.llm.piece_matching import default_model
from marketlens.session import stored
from marketlens.sources.tables import load


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier holds for low quality."""
    model = quality_classifier.learn_quality(docs, load(spark, folder, "labels"))
    return quality_classifier.keep_good(docs, model)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the corpus's languages, such as random letters or signs."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs, default_model()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontamination.without_benchmark(docs, load(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the documents into ids of a public vocabulary."""
    return piece_codec.encode_texts(docs, default_model())


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_language),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, storing the result of each."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name.replace(' ', '_')}")
    return docs


