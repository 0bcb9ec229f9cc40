"""Reports that compare answers with articles, labels and each other, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from marketlens.operators import reports as R


def test_funding_timeline_places_by_largest_amount(spark):
    day = dt.date(2025, 3, 9)
    current = spark.createDataFrame([
        (day, ["series b", "Series Funding"], ["Oak", "Elm", "Oak"], [Decimal(5), Decimal(9)]),
        (day, ["Series B", "seed"], ["Oak"], None),
        (day, ["Series B"], ["Ash"], [Decimal(9)]),
        (day, ["Series B"], ["Fir"], []),
        (None, ["Series B"], ["Fir"], [Decimal(99)]),
    ], "publication_date date, funding_rounds array<string>, investors array<string>, "
       "financial_metrics array<decimal(20,6)>")
    got = {(r.investor, r.stage): (r.month.day, r.n_articles, r.max_amount, r.place)
           for r in R.investor_funding_timeline(current).collect()}
    assert got == {("Oak", "Series B"): (1, 2, 9, 1), ("Elm", "Series B"): (1, 1, 9, 1),
                   ("Ash", "Series B"): (1, 1, 9, 1), ("Fir", "Series B"): (1, 1, None, None),
                   ("Oak", "Seed"): (1, 1, None, None)}


def test_names_missing_from_the_article(spark):
    empty = "array<string>"
    current = spark.createDataFrame(
        [(1, "a", ["Ann Lee", "ann  lee!", "Lee Bo", "--"], ["Acme"], None, [], ["--"], ["Ac"]),
         (2, "gone", ["Ann Lee"], None, None, None, None, None)],
        "response_id long, article_id string, " + ", ".join(f"{f} {empty}" for f in R.NAME_FIELDS))
    articles = spark.createDataFrame([("a", "Meet Ann Lee", "Bo joins ACME's board")],
                                     "article_id string, title string, text string")
    got = {r.field: (r.response_id, r.n_values, r.n_found, r.missing)
           for r in R.answer_grounding_audit(current, articles).collect()}
    assert got == {"people": (1, 3, 2, ["Lee Bo"]), "organizations": (1, 1, 1, []), "investors": (1, 1, 0, ["Ac"])}


def test_evaluation_uses_newest_answer_and_label(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    typed = spark.createDataFrame(
        [(1, early, "m", "u", None, "B2C", "Positive"), (2, late, "m", "u", None, "B2B", None),
         (3, early, "m", "v", None, "B2C", "Positive"), (4, early, "m", "unlabelled", None, "B2C", None)],
        "response_id long, requested_at timestamp, model string, link string, sectors string, "
        "business string, sentiment_analysis string")
    labels = spark.createDataFrame(
        [("u", early, "x", None, "B2C", "Negative"), ("u", late, "y", "no such sector", None, "Positive"),
         ("u", late, "y", "no such sector", "B2B", "Positive"), ("v", late, "x", None, "B2B", "Positive")],
        "url string, labeled_at timestamp, annotator string, sector string, business string, sentiment string")
    result = R.model_answer_evaluation(typed, labels)
    assert {tuple(r) for r in result.collect()} == {
        ("m", "business", "B2B", "B2B", 1, 0.5), ("m", "business", "B2B", "B2C", 1, 0.5),
        ("m", "sentiment_analysis", "Positive", "None", 1, 0.5),
        ("m", "sentiment_analysis", "Positive", "Positive", 1, 0.5)}
    assert {r.field: r.agreement for r in R.model_agreement(result).collect()} == {
        "business": 0.5, "sentiment_analysis": 0.5}


def test_pairs_within_an_article(spark):
    current = spark.createDataFrame([("1", ["c", "a", "b", "a"]), ("2", ["a"]), ("3", []), ("4", None)],
                                    "article_id string, investors array<string>")
    got = sorted(tuple(r) for r in R.article_pairs(current, "investors", "x", "y").collect())
    assert got == [("1", "a", "b"), ("1", "a", "c"), ("1", "b", "c")]
