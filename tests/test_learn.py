"""Classifiers and topics on small made-up articles whose right answers are known."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.operators import learn

THEMES = {"Positive": "growth record profit wins", "Negative": "layoffs fraud losses lawsuit", "Neutral": "meeting schedule office report"}


def made_articles(spark, n: int = 90):
    """Articles of common words with two words of their theme each, and their labels."""
    draw = random.Random(5)
    rows = []
    for i in range(n):
        label = list(THEMES)[i % 3]
        words = draw.choices([f"common{j}" for j in range(40)], k=20) + draw.sample(THEMES[label].split(), 2)
        draw.shuffle(words)
        rows.append((f"http://example.com/{i}", str(i), " ".join(words), label))
    return spark.createDataFrame(rows, "url string, article_id string, text string, sentiment string")


def test_held_out_labels_change_no_prediction(spark):
    made = made_articles(spark)
    articles, labels = made.drop("sentiment"), made.select("url", "sentiment")
    turned = labels.withColumn("sentiment", F.when(learn.is_held_out(F.col("url")), "Neutral").otherwise(F.col("sentiment")))
    first, second = (learn.train_classifier(articles, known, "sentiment") for known in (labels, turned))
    label, _ = learn.argmax_class(F.col("probs"), first.classes)
    found = first.probabilities(articles)
    assert learn.held_out_accuracy(found.withColumn("p", label), labels, "sentiment", "p").first().accuracy >= 0.8
    assert {r.url: r.probs for r in found.collect()} == {r.url: r.probs for r in second.probabilities(articles).collect()}


def test_hints_are_zero_without_a_match(spark):
    articles = spark.createDataFrame([("1", "a"), ("2", "b")], "article_id string, text string")
    sector = learn.SECTOR_LABELS[3]
    votes = spark.createDataFrame([("1", sector, 3), ("1", learn.SECTOR_LABELS[0], 1)], "article_id string, canonical string, n_mentions long")
    rows, names = learn.sector_hints(articles, votes)
    found = {r.article_id: [r[name] for name in names] for r in rows.collect()}
    assert found["1"][3] == 0.75 and sum(found["1"]) == 1 and not any(found["2"])
    rows, names = learn.tone_hints(articles, spark.createDataFrame([("1", -0.5)], "article_id string, score double"))
    assert sorted((r.article_id, r.praise, r.blame) for r in rows.collect()) == [("1", 0, 0.5), ("2", 0, 0)]


def test_made_up_themes_are_found_again(spark):
    draw = random.Random(1)
    themes = [[f"{name}{i}" for i in range(12)] for name in ("solar", "bank", "robot")]
    docs = spark.createDataFrame([(str(i), " ".join(draw.choices(themes[i % 3], k=40))) for i in range(90)], "article_id string, text string")
    found = learn.discover_topics(docs, k=3, top_terms=8).collect()
    assert sorted(r.n_articles for r in found) == [30, 30, 30]
    assert sorted({term.rstrip("0123456789") for term in r.terms}.pop() for r in found) == ["bank", "robot", "solar"]
    assert all(len({term.rstrip("0123456789") for term in r.terms}) == 1 for r in found)
