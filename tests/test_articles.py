"""Scraped records: text choice, identity, URL metadata, prompt text and file round trips."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from marketlens.functions.text import clean_prompt_text
from marketlens.operators import articles as AR
from marketlens.sources.articles_json import read_articles_json, write_articles_json
from marketlens.sources import files

SCRAPED = ("url string, category string, date_extracted string, title string, author string, "
           "content string, body string")


def test_content_selection(spark):
    df = spark.createDataFrame([("u1", "A", None, "t", None, "", "b"), ("u2", "A", None, "t", None, None, None),
                                ("u3", "A", None, "t", None, " ", "b")], SCRAPED)
    got = sorted((r.url, r.text) for r in AR.content_selection(df).collect())
    assert got == [("u1", "b"), ("u3", " ")]


def test_identity_keeps_one_row_and_all_categories(spark):
    rows = [("u", "Venture", "2025-01-02T00:00:00.000000", "t2", None, "x", None),
            ("u", "AI", None, "t1", None, "y", None),
            ("u", "AI", "2025-01-01T00:00:00.000000", "t0", None, "z", None)]
    r = AR.article_identity(spark.createDataFrame(rows, SCRAPED)).first()
    assert r.categories == ["AI", "Venture"] and r.n_rows == 3 and r.title == "t0"
    assert r.article_id == hashlib.md5(b"u").hexdigest()


def test_url_metadata(spark):
    urls = ["https://www.myNews.example/2025/04/16/a/", "https://blog.n.example/podcast/a?x=1",
            "https://n.example/2025/13/45/b/"]
    got = {r.url: r for r in AR.url_metadata(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    a = got[urls[0]]
    assert (a.url_date, str(a.pub_date), a.slug, a.source) == ("2025-04-16", "2025-04-16", "", "Mynews")
    b = got[urls[1]]
    assert (b.url_date, b.pub_date, b.slug, b.source) == ("Unknown", None, "a?x=1", "Blog")
    assert got[urls[2]].url_date == "2025-13-45" and got[urls[2]].pub_date is None


def test_clean_prompt_text(spark):
    df = spark.createDataFrame([("\ta\nb\\c \x1f",), ("😀" * 12001,)], "t string")
    got = [r[0] for r in df.select(clean_prompt_text(F.col("t"))).collect()]
    assert got[0] == "a bc" and len(got[1]) == 12000


def test_prompt_metadata_json(spark):
    ident = spark.createDataFrame([("id", "https://n.example/2025/01/02/é-x", None, None, "text")],
                                  "article_id string, url string, title string, author string, text string")
    prompt = AR.prompt_texts(ident, template="T").first().prompt
    meta = prompt.split("Article Metadata:\n", 1)[1].split("\n\nArticle Content:", 1)[0]
    assert json.loads(meta) == {"article_id": "é-x", "title": "", "link": "https://n.example/2025/01/02/é-x",
                                "author": "None", "publication_date": "2025-01-02", "source": "N"}
    assert "\\u00e9" in meta and meta.startswith('{\n  "article_id"')
    assert prompt.endswith('Article Content:\n"""\ntext\n"""')


def test_json_ingest_quarantines_bad_lines(spark, scratch, sf001):
    scraped = spark.read.parquet(f"{sf001}/scraped_articles.parquet")
    write_articles_json(scraped, f"{scratch}/ok")
    good, bad = read_articles_json(spark, f"{scratch}/ok")
    assert bad.count() == 0
    assert sorted(map(repr, good.collect())) == sorted(map(repr, scraped.select(*good.columns).collect()))
    # Made-up damaged lines: one cut short, one not JSON.
    spark.createDataFrame([('{"url": "x", "cat',), ("not json",)], "value string").write.text(f"{scratch}/bad")
    good2, bad2 = read_articles_json(spark, f"{scratch}/bad")
    assert good2.count() == 0 and bad2.count() == 2
    with pytest.raises(Exception):
        read_articles_json(spark, f"{scratch}/missing")[0].count()


def test_snapshot_rerun_replaces_only_that_day(spark, scratch):
    day1 = spark.createDataFrame([("a",)], "url string")
    files.write_snapshot(day1, scratch, "2025-06-01")
    files.write_snapshot(spark.createDataFrame([("b",)], "url string"), scratch, "2025-06-02")
    files.write_snapshot(spark.createDataFrame([("c",)], "url string"), scratch, "2025-06-02")
    got = sorted((str(r.run_date), r.url) for r in spark.read.parquet(scratch).collect())
    assert got == [("2025-06-01", "a"), ("2025-06-02", "c")]


def test_category_folders(spark, scratch):
    df = spark.createDataFrame([("u", "AI"), ("v", "Venture"), ("w", "ai")], "url string, category string")
    files.write_by_category(df, scratch)
    got = sorted((r.folder, r.category) for r in spark.read.parquet(scratch).collect())
    assert got == [("ai", "AI"), ("ai", "ai"), ("venture", "Venture")]
