"""Jobs over scraped article records (``scraped_articles``) and the dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import LIST_FIELDS
from marketlens.functions.text import py_strip
from marketlens.operators import articles as AR
from marketlens.operators import enrich as EN
from marketlens.operators import sketches
from marketlens.operators.answers import field_entry, parse_responses, accepted
from marketlens.operators.bridges import typed_bridges
from marketlens.operators.completion import completed_insights
from marketlens.plans.answer_jobs import current_answers
from marketlens.plans.export_jobs import publish_typed
from marketlens.session import materialized, scratch_path, stored
from marketlens.sources import files
from marketlens.sources.tables import load


def _scraped(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "scraped_articles")


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return AR.article_identity(_scraped(spark, folder)).select("article_id", "text")


def content_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Text to analyse per scraped record; records without any are dropped."""
    return AR.content_selection(_scraped(spark, folder))


def article_identity(spark: SparkSession, folder: str) -> DataFrame:
    """One record per article URL with a stable id and its categories."""
    return AR.article_identity(_scraped(spark, folder))


def url_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Publication date, slug and source per distinct URL."""
    return AR.url_metadata(_scraped(spark, folder))


def prompt_content_clean(spark: SparkSession, folder: str, max_length: int = 12000) -> DataFrame:
    return AR.prompt_content_clean(AR.article_identity(_scraped(spark, folder)), max_length)


def prompt_texts(spark: SparkSession, folder: str, template: str = AR.DEFAULT_TEMPLATE) -> DataFrame:
    return AR.prompt_texts(AR.article_identity(_scraped(spark, folder)), template)


def top_keywords(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return EN.top_keywords(_docs(spark, folder), k)


def lexicon_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return EN.lexicon_sentiment(_docs(spark, folder), load(spark, folder, "lexicon_terms"))


def gazetteer_entities(spark: SparkSession, folder: str) -> DataFrame:
    return EN.gazetteer_entities(_docs(spark, folder), load(spark, folder, "entity_aliases"))


def funding_round_extract(spark: SparkSession, folder: str) -> DataFrame:
    docs = _docs(spark, folder)
    return docs.select("article_id", EN.funding_rounds(F.col("text")).alias("rounds"))


def money_usd_millions(spark: SparkSession, folder: str) -> DataFrame:
    docs = _docs(spark, folder)
    return docs.select("article_id", EN.money_amounts(F.col("text")).alias("amounts"))


def sector_vote(spark: SparkSession, folder: str) -> DataFrame:
    return EN.sector_vote(_docs(spark, folder), load(spark, folder, "entity_aliases"))


def business_vote(spark: SparkSession, folder: str) -> DataFrame:
    return EN.business_vote(_docs(spark, folder), load(spark, folder, "entity_aliases"))


def answer_sector_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Model sector answers mapped onto the 30 labels through the synonym list."""
    parsed = accepted(parse_responses(load(spark, folder, "model_responses").select(
        "response_id", "raw", "error")))
    entry = field_entry("sectors")
    answers = parsed.select("response_id", F.when(entry["type"] == "string", entry["text"])
                            .alias("answer_sector"))
    synonyms = load(spark, folder, "entity_aliases").where(F.col("field") == "sectors").select(
        F.lower(py_strip(F.col("alias"))).alias("key"), "canonical") \
        .groupBy("key").agg(F.min("canonical").alias("sector"))
    joined = answers.join(synonyms,
                          F.lower(py_strip(F.col("answer_sector"))) == F.col("key"), "left")
    return joined.select("response_id", "answer_sector", "sector")


def model_free_enrichment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed main table from scraped articles, the lexicon and the gazetteer alone.

    Writes ``<out>/main``, one CSV bridge per list field under ``<out>/bridges``, and publishes both
    under ``<out>/published``. Returns the main table as stored.
    """
    out = out or scratch_path(spark, "model_free")
    identity = AR.article_identity(_scraped(spark, folder))
    made = model_free_main(identity, load(spark, folder, "lexicon_terms"), load(spark, folder, "entity_aliases"))
    made.write.mode("overwrite").parquet(f"{out}/main")
    main = spark.read.schema(made.schema).parquet(f"{out}/main")
    fields = tuple(f for f in LIST_FIELDS if f in main.columns)
    bridges = stored(typed_bridges(main, fields, keys=("article_id",)), "model_free_bridges")
    files.write_bridges(bridges, f"{out}/bridges", fields)
    publish_typed(main, bridges, fields, f"{out}/published")
    return main


def model_free_main(identity: DataFrame, lexicon: DataFrame, aliases: DataFrame) -> DataFrame:
    """Assemble the typed main table of the model-free path (one row per article)."""
    docs = materialized(identity.select("article_id", "text"))
    # One alias match over the whole dictionary serves entities, sector and business votes.
    matches = materialized(EN.match_aliases(docs, aliases))
    kw = EN.top_keywords(docs).groupBy("article_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda x: x["term"])
        .alias("keywords"))
    sent = EN.lexicon_sentiment(docs, lexicon).select(
        "article_id", F.col("score").alias("sentiment_score"),
        F.col("percentage").alias("sentiment_percentage"), F.col("label").alias("sentiment_analysis"))
    ents = EN.gazetteer_entities(docs, aliases, matches).groupBy("article_id").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("field") == f, F.col("canonical")))).alias(f)
        for f in EN.ENTITY_FIELDS])
    sector = EN.sector_vote(docs, aliases, matches).select("article_id", F.col("sector").alias("sectors"))
    business = EN.business_vote(docs, aliases, matches).select("article_id", "business")
    u = F.col("url")
    from marketlens.functions.urls import url_pub_date, url_source
    base = identity.select(
        "article_id", "title", u.alias("link"), "author",
        url_pub_date(u).alias("publication_date"), url_source(u).alias("source"),
        EN.funding_rounds(F.col("text")).alias("funding_rounds"),
        EN.money_amounts(F.col("text")).alias("financial_metrics"))
    out = base.join(kw, "article_id", "left").join(sent, "article_id", "left") \
        .join(ents, "article_id", "left").join(sector, "article_id", "left") \
        .join(business, "article_id", "left")
    entity_cols = [F.when(F.size(F.col(f)) > 0, F.col(f)).alias(f) for f in EN.ENTITY_FIELDS]
    return out.select(
        "article_id", "title", "link", "author", "publication_date", "source", "keywords",
        "sentiment_score", "sentiment_percentage", "sentiment_analysis", *entity_cols,
        "funding_rounds", "financial_metrics", "sectors", "business",
        F.lit(None).cast("string").alias("summary"),
        F.lit(None).cast("double").alias("relevance_score"))


def complete_insight_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A full insight row for every article; writes ``<out>/main`` and returns it as stored."""
    out = out or scratch_path(spark, "complete_insights")
    identity = AR.article_identity(_scraped(spark, folder))
    made = model_free_main(identity, load(spark, folder, "lexicon_terms"), load(spark, folder, "entity_aliases"))
    full = completed_insights(made, current_answers(spark, folder))
    full.write.mode("overwrite").parquet(f"{out}/main")
    return spark.read.schema(full.schema).parquet(f"{out}/main")


def author_output_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Articles, categories and active period per author name."""
    from marketlens.functions.text import split_list_text
    from marketlens.functions.urls import url_pub_date
    scraped = _scraped(spark, folder)
    rows = scraped.select("url", "category", F.explode(split_list_text(F.col("author"))).alias("author"))
    return rows.groupBy("author").agg(
        F.count_distinct("url").alias("n_articles"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("category").alias("n_categories"),
        F.min(url_pub_date(F.col("url"))).alias("first_date"),
        F.max(url_pub_date(F.col("url"))).alias("last_date"))


def category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Articles shared by each pair of categories.

    Categories per URL come from a fixed, small set, so the per-URL pairs are bounded.
    """
    pairs = _scraped(spark, folder).select("url", "category").distinct()
    a, b = pairs.alias("a"), pairs.alias("b")
    joined = a.join(b, (F.col("a.url") == F.col("b.url")) & (F.col("a.category") < F.col("b.category")))
    return joined.groupBy(F.col("a.category").alias("category_a"),
                          F.col("b.category").alias("category_b")).agg(
        F.count(F.lit(1)).alias("n_shared"))


def source_sector_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sector mix of each publication's coverage."""
    from marketlens.functions.urls import url_source
    identity = AR.article_identity(_scraped(spark, folder))
    votes = EN.sector_vote(identity.select("article_id", "text"), load(spark, folder, "entity_aliases"))
    per = identity.select("article_id", url_source(F.col("url")).alias("source")) \
        .join(votes, "article_id").groupBy("source", "sector").agg(
            F.count(F.lit(1)).alias("n_articles"))
    total = F.sum("n_articles").over(Window.partitionBy("source"))
    return per.withColumn("share", F.col("n_articles") / total)


def content_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    rows = AR.content_selection(_scraped(spark, folder)).select(
        "category", F.char_length("text").alias("length"))
    return sketches.length_quantiles(rows, "category", "length")



def category_folders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every scraped record under its lower-cased category folder and read them back."""
    out = out or scratch_path(spark, "by_category")
    rows = _scraped(spark, folder).select("url", "category", "title", "content")
    files.write_by_category(rows, out)
    named = rows.withColumn("folder", F.lit("")).schema  # else a folder of digits reads as a number
    return spark.read.schema(named).parquet(out).select("folder", "url", "category", "title", "content")


def model_only_fields(spark: SparkSession, folder: str, model_factory=None,
                      out: str | None = None) -> DataFrame:
    """Summary, innovations, market gaps, competitor and customer insights, relevance and severity.

    With a ``model_factory`` the extraction job asks the model (answers are stored under ``out``)
    and the fields come from the typed answers; without one, extractive stand-ins are computed
    from the article text.
    """
    fields = ["summary", "innovations", "market_gaps", "competitor_analysis",
              "customer_insights", "relevance_score", "severity_score"]
    if model_factory is None:
        return EN.extractive_fields(_docs(spark, folder))
    from marketlens.operators.answers import conform_answers
    from marketlens.plans.refresh import answers_as_responses, extract_insights
    out = out or scratch_path(spark, "model_fields")
    outcomes = extract_insights(spark, folder, model_factory, out)
    typed = conform_answers(answers_as_responses(outcomes.withColumn(
        "requested_at", F.current_timestamp())))
    return typed.select("article_id", *fields)


# The same results in DuckDB SQL (tables as views under their names), an independent check.

CATEGORY_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT url, category FROM scraped_articles)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_shared
FROM p a JOIN p b ON a.url = b.url AND a.category < b.category
GROUP BY ALL
"""
