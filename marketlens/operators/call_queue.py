"""Which articles need a model call now, judged from the stored fetches and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.answers import parse_responses
from marketlens.operators.as_of import as_of_join
from marketlens.operators.crawl import good_fetches, parse_fetches
from marketlens.session import stored


def reanalysis_queue(article_pages: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per article that was never asked about, never usably answered, or has changed since.

    ``reason`` is ``new``, ``failed`` or ``changed``; ``fetch_id`` is the fetch to send. An answer was based
    on the latest good fetch up to its request, or on the first one if all are later. Which fetches
    matter is found on narrow columns; only those are parsed, at most two per article. Articles
    whose latest text is empty are never sent.
    """
    fetches = stored(good_fetches(article_pages), "good_fetches")
    asked = parse_responses(responses.select("url", "requested_at", "raw", "error")).groupBy("url").agg(
        F.max(F.when(F.col("reason").isNull(), F.col("requested_at"))).alias("answered_at"))
    ends = fetches.groupBy("url").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"),
        F.min_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("first_id"))
    articles = stored(ends.join(asked.withColumn("asked", F.lit(True)), "url", "left"), "asked_articles")
    answered = as_of_join(articles.where("answered_at IS NOT NULL").withColumn("at", F.col("answered_at")),
                          fetches.select("url", F.col("fetched_at").alias("at"), F.col("fetch_id").alias("read_id")),
                          key="url", at="at", state="read_id")
    articles = stored(articles.where("answered_at IS NULL").withColumn("read_id", F.col("fetch_id")).unionByName(
        answered.drop("at").withColumn("read_id", F.coalesce("read_id", "first_id"))), "read_articles")

    chosen = articles.select(F.explode(F.array("fetch_id", "read_id")).alias("fetch_id"))
    texts = stored(parse_fetches(article_pages, chosen).select(
        "fetch_id", (F.col("content") == "").alias("empty"), F.sha2(F.to_json(F.struct("title", "content")), 256).alias("text")), "texts")
    read = texts.select(F.col("fetch_id").alias("read_id"), F.col("text").alias("read_text"))
    reason = F.when(F.col("asked").isNull(), "new").when(F.col("answered_at").isNull(), "failed") \
        .when(F.col("text") != F.col("read_text"), "changed")
    return articles.join(texts, "fetch_id").join(read, "read_id").where(~F.coalesce("empty", F.lit(False))) \
        .select("url", "fetch_id", reason.alias("reason"), "answered_at").where("reason IS NOT NULL")
