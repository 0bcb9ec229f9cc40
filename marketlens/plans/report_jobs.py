"""Dashboard and network reports over the current answers and the article keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import graphs as G
from marketlens.operators import reports as R
from marketlens.operators.answers import conform_answers
from marketlens.operators.answers import current_answers as pick_current
from marketlens.operators.articles import article_identity
from marketlens.operators.text_matches import gap_ideas
from marketlens.plans.answer_jobs import current_answers, typed_answers
from marketlens.session import materialized, scratch_path
from marketlens.sources.tables import load


def market_gaps_by_sector(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return R.market_gaps_by_sector(current_answers(
        spark, folder, "article_id", "sectors", "severity_score", "market_gaps"), k)


def weekly_trend_change(spark: SparkSession, folder: str) -> DataFrame:
    return R.weekly_trend_change(current_answers(
        spark, folder, "article_id", "publication_date", "trends"))


def emerging_trends(spark: SparkSession, folder: str, as_of: str = "2025-06-30",
                    days: int = 28) -> DataFrame:
    return R.emerging_trends(current_answers(
        spark, folder, "article_id", "publication_date", "trends"), as_of, days)


def gap_idea_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For each market gap, the innovations from other coverage that could fill it."""
    return gap_ideas(current_answers(spark, folder, "article_id", "market_gaps", "innovations"))


def investor_coinvestment_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.investor_coinvestment_pairs(current_answers(
        spark, folder, "article_id", "publication_date", "investors"))


def investor_sector_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return R.investor_sector_matrix(current_answers(
        spark, folder, "article_id", "sectors", "funding_rounds", "investors"))


def sector_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.sector_sentiment_summary(current_answers(
        spark, folder, "sectors", "sentiment_analysis", "sentiment_score", "relevance_score"))


def organization_monthly_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return R.organization_monthly_leaderboard(current_answers(
        spark, folder, "article_id", "publication_date", "organizations"))


def funding_amount_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return R.funding_amount_by_stage(current_answers(
        spark, folder, "article_id", "funding_rounds", "financial_metrics"))


def investor_funding_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Who leads which funding stage in which month."""
    return R.investor_funding_timeline(current_answers(
        spark, folder, "publication_date", "funding_rounds", "investors", "financial_metrics"))


def answer_grounding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Names in the current answers that their articles never mention."""
    current = current_answers(spark, folder, "response_id", "article_id", *R.NAME_FIELDS)
    return R.answer_grounding_audit(current, article_identity(load(spark, folder, "scraped_articles")))


def model_answer_evaluation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each model's answers against the human labels.

    Writes ``<out>/answers`` and, as the short report, the share of agreeing answers per model and
    field to ``<out>/agreement``; returns the former.
    """
    out = out or scratch_path(spark, "model_evaluation")
    typed = conform_answers(load(spark, folder, "model_responses"), keep=("response_id", "requested_at", "model"))
    R.model_answer_evaluation(typed, load(spark, folder, "article_labels")).write.mode("overwrite").parquet(f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")
    R.model_agreement(answers).write.mode("overwrite").parquet(f"{out}/agreement")
    return answers


def approx_daily_distinct_organizations(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_daily_distinct_organizations(typed_answers(spark, folder))


def investor_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of investors linked through co-investments (transitively)."""
    current = materialized(pick_current(typed_answers(spark, folder), ("article_id", "investors")))
    nodes = current.select(F.explode("investors").alias("node")).distinct()
    pairs = R.article_pairs(current, "investors", "src", "dst").select("src", "dst").distinct()
    comps = G.connected_components(nodes, pairs)
    return comps.select(F.col("node").alias("investor"), "component", "size")


def organization_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of organizations in the article co-mention network."""
    current = materialized(pick_current(typed_answers(spark, folder), ("article_id", "organizations")))
    nodes = current.select(F.explode("organizations").alias("node")).distinct()
    edges = R.article_pairs(current, "organizations", "src", "dst").groupBy("src", "dst").agg(
        F.count_distinct("article_id").cast("double").alias("weight"))
    ranks = G.pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("organization"), "rank", "degree")


def keyword_cooccurrence_components(spark: SparkSession, folder: str, k: int = 3,
                                    min_support: int = 3) -> DataFrame:
    """Clusters of keywords that are top terms of the same articles at least ``min_support`` times."""
    from marketlens.operators.enrich import top_keywords
    docs = article_identity(load(spark, folder, "scraped_articles")).select("article_id", "text")
    kw = materialized(top_keywords(docs, k))
    a, b = kw.alias("a"), kw.alias("b")
    links = a.join(b, (F.col("a.article_id") == F.col("b.article_id"))
                   & (F.col("a.term") < F.col("b.term"))).groupBy(
        F.col("a.term").alias("src"), F.col("b.term").alias("dst")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_support).select("src", "dst").transform(materialized)
    nodes = links.select(F.col("src").alias("node")).unionByName(
        links.select(F.col("dst").alias("node"))).distinct()
    comps = G.connected_components(nodes, links)
    return comps.select(F.col("node").alias("term"), "component", "size")
