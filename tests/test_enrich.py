"""Model-free enrichment: keywords, lexicon sentiment, alias matching, rounds and money."""

from __future__ import annotations

import math
import re
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import enrich as EN
from marketlens.plans import article_jobs

DOC_DDL = "article_id string, text string"


def docs(spark, rows):
    return spark.createDataFrame(rows, DOC_DDL)


def test_keyword_ties_break_by_term(spark):
    d = docs(spark, [("1", "dd cc bb aa"), ("2", "zz")])
    got = [(r.rank, r.term) for r in EN.top_keywords(d).where(F.col("article_id") == "1").orderBy("rank").collect()]
    assert got == [(1, "aa"), (2, "bb"), (3, "cc")]


def test_keywords_match_brute_force(spark, sf001):
    ident = article_jobs.article_identity(spark, sf001).select("article_id", "text").collect()
    words = {r.article_id: re.findall(r"[^\W_]+", r.text.lower()) for r in ident}
    n = len(words)
    df = Counter(t for ws in words.values() for t in set(w for w in ws if re.search(r"[^\W\d_]", w)))
    want = {}
    for aid, ws in words.items():
        counts = Counter(w for w in ws if re.search(r"[^\W\d_]", w))
        scored = sorted(((-round(c / len(ws) * math.log(n / df[t]), 6), t) for t, c in counts.items()))
        want[aid] = [t for _, t in scored[:3]]
    got = {}
    for r in article_jobs.top_keywords(spark, sf001).orderBy("article_id", "rank").collect():
        got.setdefault(r.article_id, []).append(r.term)
    assert got == {k: v for k, v in want.items() if v}


def test_lexicon_score(spark):
    d = docs(spark, [("1", "Good, bad. good"), ("2", "nothing here")])
    lex = spark.createDataFrame([(" GOOD ", 1.0), ("bad", -0.5), ("good", 1.0)], "term string, weight double")
    rows = {r.article_id: r for r in EN.lexicon_sentiment(d, lex).collect()}
    assert abs(rows["1"].score - 0.5) < 1e-12 and rows["1"].n_hits == 3 and rows["1"].label == "Positive"
    assert rows["2"].score == 0.0 and rows["2"].percentage == 0.0 and rows["2"].label == "Neutral"
    d2 = docs(spark, [("3", "good bad")])
    r = EN.lexicon_sentiment(d2, lex).first()
    assert abs(r.score - 0.25) < 1e-12 and abs(r.percentage - 25) < 1e-9


def test_alias_matching(spark):
    d = docs(spark, [("1", "Acme Labs met ACME-labs; acmelabs and Acme.")])
    aliases = spark.createDataFrame(
        [("organizations", "Acme Labs", "Acme Labs Inc"), ("organizations", " acme labs ", "Acme Labs Inc"),
         ("organizations", "Acme", "Acme Co"), ("organizations", "Acme", "Acme Corp"),
         ("sectors", "labs", "Edtech"), ("organizations", "!!", "Nothing")],
        "field string, alias string, canonical string")
    got = sorted((r.canonical, r.n_mentions) for r in EN.gazetteer_entities(d, aliases).collect())
    assert got == [("Acme Co", 3), ("Acme Corp", 3), ("Acme Labs Inc", 2)]


def test_sector_and_business_votes_ties(spark):
    d = docs(spark, [("1", "alpha beta"), ("2", "none of them"), ("3", "shops firms")])
    aliases = spark.createDataFrame(
        [("sectors", "alpha", "Fintech AI"), ("sectors", "beta", "Edtech"),
         ("business", "shops", "B2C"), ("business", "firms", "B2B")],
        "field string, alias string, canonical string")
    votes = {r.article_id: (r.sector, r.n_votes) for r in EN.sector_vote(d, aliases).collect()}
    assert votes == {"1": ("Edtech", 1), "2": (None, 0), "3": (None, 0)}
    biz = {r.article_id: r.business for r in EN.business_vote(d, aliases).collect()}
    assert biz == {"1": None, "2": None, "3": None}


def test_funding_rounds(spark):
    d = docs(spark, [("1", "pre-seed, Pre-Series A, series b, Series Funding, seedling, pre seed, SEED")])
    assert d.select(EN.funding_rounds(F.col("text"))).first()[0] == ["Pre-Seed", "Pre-Series A", "Series B", "Seed"]


def test_money(spark):
    d = docs(spark, [("1", "$1.5B then $750K, $2 million, $1,250,000 and $5 more; €3M and $7Bn")])
    got = d.select(EN.money_amounts(F.col("text"))).first()[0]
    assert got == [Decimal("1500"), Decimal("0.75"), Decimal("2"), Decimal("1.25"),
                   Decimal("0.000005"), Decimal("0.000007")]


def test_words_are_counted_where_their_text_is(spark):
    """A row per word is far more than the text itself, so only texts may be shuffled."""
    docs = spark.createDataFrame([("1", "made up words"), ("2", "made up")], "article_id string, text string")
    plan = EN.counted_terms(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning(article_id" in plan
