"""Jobs of the corpus operators over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    decontamination, language_id, language_model, license_scan, near_duplicates, neighbour_graph, page_text, piece_codec,
    quality_classifier, sharding, warc_bundles,
)
from marketlens.llm.piece_matching import default_model
from marketlens.llm.sampling import held_out
from marketlens.session import scratch_path
from marketlens.sources.tables import load


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document, on pairs of words."""
    return near_duplicates.near_duplicate_groups(load(spark, folder, "documents"), shingle_words=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark questions."""
    return decontamination.benchmark_matches(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with equal row counts and the same mixture of sources."""
    dealt = sharding.interleaved_shards(load(spark, folder, "documents"), shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")


def page_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive all pages as WARC bundles (in ``out`` or a scratch folder) and read them back."""
    out = out or scratch_path(spark, "warc")
    index = warc_bundles.write_bundles(load(spark, folder, "pages"), out)
    return warc_bundles.read_bundles(spark, index, payload=False).drop("payload")


def document_languages(spark: SparkSession, folder: str, pieces: str | None = None) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = load(spark, folder, "documents")
    model = language_id.learn_languages(docs.where(~held_out(F.col("doc_id"))), pieces or default_model())
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs = load(spark, folder, "documents")
    model = quality_classifier.learn_quality(docs.where(~held_out(F.col("doc_id"))), load(spark, folder, "labels"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str, pieces: str | None = None) -> DataFrame:
    """All documents as ids of a public SentencePiece vocabulary, and whether these decode to the same text."""
    return piece_codec.encode_and_restore(load(spark, folder, "documents"), pieces or default_model())


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored page."""
    return page_text.extract_main_text(load(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_scan.license_notices(load(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = neighbour_graph.usable(load(spark, folder, "embeddings"))
    graph = neighbour_graph.build_graph(vectors, ids=11)
    queries = vectors.where("vec_id % 100 = 0").select(F.col("vec_id").alias("query_id"), "embedding")
    return neighbour_graph.search(graph, queries)


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = load(spark, folder, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.learn_language_model(docs.where(~apart))
    return language_model.score_texts(docs, model).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
