"""Scraped article records: text choice, one identity per URL, URL metadata and prompts."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import clean_prompt_text
from marketlens.functions.urls import url_date, url_pub_date, url_slug, url_source


def content_selection(scraped: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose ``content`` or ``body`` has text; ``text`` prefers ``content``."""
    text = F.coalesce(F.nullif(F.col("content"), F.lit("")), F.nullif(F.col("body"), F.lit("")))
    return scraped.select("url", "category", "title", "author", text.alias("text"), *extra) \
        .where(F.col("text").isNotNull())


def _date_order_key(col: Column) -> Column:
    """Numeric key that sorts the fixed-format ISO extraction time; NULL when absent."""
    return F.regexp_replace(col, "[^0-9]", "").try_cast("decimal(24,0)")


def article_identity(scraped: DataFrame) -> DataFrame:
    """One record per URL: ``md5(url)`` as id, sorted categories, and one representative row.

    The representative row has the least category, then the latest ``date_extracted`` (NULL
    last), then the least text. It is chosen with ``min_by`` inside one aggregation, so a URL
    repeated many times (a live blog) is reduced map-side rather than sorted in one task.
    """
    rows = content_selection(scraped, extra=("date_extracted",))
    key = F.struct(
        F.col("category"),
        F.col("date_extracted").isNull(),
        -_date_order_key(F.col("date_extracted")),
        F.col("text"),
    )
    agg = rows.groupBy("url").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(F.struct("title", "author", "text"), key).alias("kept"),
    )
    return agg.select(F.md5(F.col("url")).alias("article_id"), "url", "categories", "n_rows",
                      "kept.title", "kept.author", "kept.text")


def url_metadata(urls: DataFrame) -> DataFrame:
    """Date text, date, slug and source of each distinct URL."""
    u = F.col("url")
    return urls.select("url").distinct().select(
        "url", url_date(u).alias("url_date"), url_pub_date(u).alias("pub_date"),
        url_slug(u).alias("slug"), url_source(u).alias("source"))


def prompt_content_clean(identity: DataFrame, max_length: int = 12000) -> DataFrame:
    """Model-ready text: stripped, one line, no backslashes, cut to ``max_length`` code points."""
    clean = clean_prompt_text(F.col("text"), max_length)
    return identity.select("article_id", clean.alias("clean_text")) \
        .withColumn("n_chars", F.char_length("clean_text").cast("int"))


DEFAULT_TEMPLATE = (
    "You are an analyst of technology news. Read the article below and answer with one flat "
    "JSON object and nothing else. Use these keys: article_id, title, link, author, "
    "publication_date, source, summary, keywords, sentiment_score, sentiment_percentage, "
    "sentiment_analysis, topics, people, organizations, locations, products, events, Business, "
    "funding_rounds, investors, financial_metrics, sectors, sub_sectors, innovations, trends, "
    "market_gaps, competitor_analysis, customer_insights, relevance_score, severity_score. "
    "Copy the metadata fields as given. Give lists as JSON arrays, scores as numbers "
    "(sentiment_score from -1 to 1, sentiment_percentage from 0 to 100, relevance_score and "
    "severity_score from 1 to 10), sentiment_analysis as Positive, Neutral or Negative, "
    "Business as B2B, B2C or None, funding stages such as Seed or Series A, monetary amounts "
    "in millions of US dollars, and exactly one sector from the fixed sector list. "
    "Write \"None\" for anything the article does not state."
)

_META_KEYS = ("article_id", "title", "link", "author", "publication_date", "source")


@F.pandas_udf(T.StringType())
def _metadata_json(article_id: pd.Series, title: pd.Series, link: pd.Series, author: pd.Series,
                   publication_date: pd.Series, source: pd.Series) -> pd.Series:
    out = []
    for values in zip(article_id, title, link, author, publication_date, source):
        out.append(json.dumps(dict(zip(_META_KEYS, values)), indent=2, ensure_ascii=True))
    return pd.Series(out)


def prompt_texts(identity: DataFrame, template: str = DEFAULT_TEMPLATE,
                 max_length: int = 12000) -> DataFrame:
    """Full model prompt per article: instructions, metadata JSON and the cleaned text.

    Everything except the JSON rendering of the six metadata fields (indented, with non-ASCII
    escaped as the model client expects) is built with Spark expressions.
    """
    u = F.col("url")
    meta = _metadata_json(url_slug(u), F.coalesce(F.col("title"), F.lit("")), u,
                          F.coalesce(F.col("author"), F.lit("None")), url_date(u), url_source(u))
    prompt = F.concat(
        F.lit(template), F.lit("\n\nArticle Metadata:\n"), meta,
        F.lit('\n\nArticle Content:\n"""\n'), clean_prompt_text(F.col("text"), max_length),
        F.lit('\n"""'))
    return identity.select("article_id", "url", prompt.alias("prompt"))


# The same results in DuckDB SQL (tables as views under their names), an independent check.

CONTENT_SELECTION_SQL = """
SELECT url, category, title, author, coalesce(nullif(content, ''), nullif(body, '')) AS text
FROM scraped_articles WHERE coalesce(nullif(content, ''), nullif(body, '')) IS NOT NULL
"""

URL_METADATA_SQL = """
WITH u AS (SELECT DISTINCT url FROM scraped_articles),
d AS (SELECT url, regexp_extract(url, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/', ['y', 'm', 'd']) AS p,
             regexp_extract(regexp_replace(regexp_extract(url, '://([^/]*)', 1), 'www\\.', '', 'g'),
                            '^[^.]*') AS label
      FROM u)
SELECT url,
       CASE WHEN p.y = '' THEN 'Unknown' ELSE p.y || '-' || p.m || '-' || p.d END AS url_date,
       CASE WHEN p.y = '' THEN NULL ELSE try_strptime(p.y || '-' || p.m || '-' || p.d, '%Y-%m-%d')::DATE END AS pub_date,
       regexp_extract(url, '[^/]*$') AS slug,
       upper(substr(label, 1, 1)) || lower(substr(label, 2)) AS source
FROM d
"""
