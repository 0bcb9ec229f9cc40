"""Learned article labels and topics.

Text features are hashed TF-IDF of the article words (no vocabulary to collect), models are
trained with distributed L-BFGS, and predictions are a narrow map over all articles.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import (
    IDF, ElementwiseProduct, HashingTF, Normalizer, RegexTokenizer, StopWordsRemover,
    StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import SECTOR_LABELS
from marketlens.functions.text import WORD_PATTERN
from marketlens.operators.topic_model import count_by_topic, learn_topics
from marketlens.session import stored

HELD_OUT_PREFIXES = ("e", "f")


def is_held_out(url: Column) -> Column:
    """Articles kept out of training: the MD5 of the URL begins with ``e`` or ``f``."""
    return F.substring(F.md5(url), 1, 1).isin(*HELD_OUT_PREFIXES)


def latest_labels(labels: DataFrame) -> DataFrame:
    """Per URL, the label row with the latest ``labeled_at`` (ties: least annotator).

    A ``min_by`` per URL, combined map-side.
    """
    key = F.struct(-F.unix_micros("labeled_at"), F.col("annotator"))
    return labels.groupBy("url").agg(F.min_by(
        F.struct("sector", "business", "sentiment", "relevance", "annotator"), key).alias("l")) \
        .select("url", "l.*")


def canonical_sector(col: Column) -> Column:
    """A sector label matched case-insensitively to the 30 names; NULL otherwise."""
    out = F.lit(None).cast("string")
    key = F.lower(F.trim(col))
    for label in reversed(SECTOR_LABELS):
        out = F.when(key == label.lower(), F.lit(label)).otherwise(out)
    return out


def text_pipeline(hints: Sequence[str] = (), dimensions: int = 1 << 12) -> Pipeline:
    """Words as hashed TF-IDF of unit length, followed by the number columns ``hints``."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WORD_PATTERN, gaps=False),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=dimensions),
        IDF(inputCol="tf", outputCol="idf"),
        Normalizer(inputCol="idf", outputCol="unit"),
        VectorAssembler(inputCols=["unit", *hints], outputCol="known"),
    ])


def association_weights(rows: DataFrame) -> np.ndarray:
    """How well each feature of ``known`` tells the values of ``label`` apart, at least 0.

    That is the variance between labels over the variance within them. The mean variance is added
    to the latter, so that a rare word isn't trusted for a chance hit. The weights leave the rows
    with a mean squared length of 1. One aggregate per label, combined before the shuffle.
    """
    found = rows.groupBy("label").agg(
        Summarizer.metrics("count", "mean", "variance").summary(F.col("known")).alias("s")).select("s.*").collect()
    n = np.array([[row["count"]] for row in found], float)
    mean, variance = (np.array([row[name].toArray() for row in found]) for name in ("mean", "variance"))
    overall = (n * mean).sum(0) / n.sum()
    between = (n * (mean - overall) ** 2).sum(0) / max(len(n) - 1, 1)
    within = ((n - 1) * variance).sum(0) / max(n.sum() - len(n), 1)
    weights = between / np.maximum(within + within.mean(), 1e-12)
    squares = (((n - 1) * variance + n * mean ** 2).sum(0) / n.sum() * weights ** 2).sum()
    return weights / np.sqrt(squares) if squares > 0 else np.ones_like(weights)


class TextClassifier:
    """A fitted label index plus feature-and-model pipeline."""

    def __init__(self, classes: list[str], model: PipelineModel):
        self.classes = classes
        self.model = model

    def save(self, path: str) -> None:
        """Store the pipeline and the class names (in index order) under ``path``."""
        self.model.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(i, c) for i, c in enumerate(self.classes)],
                              "index int, class string").write.mode("overwrite").parquet(f"{path}/classes")

    def probabilities(self, articles: DataFrame) -> DataFrame:
        """``url``, ``article_id`` and ``probs`` (array<double>, in ``classes`` order)."""
        return self.model.transform(articles).select("url", "article_id", vector_to_array("probability").alias("probs"))


def train_classifier(articles: DataFrame, labelled: DataFrame, label_col: str, hints: Sequence[str] = (),
                     steps: int = 10) -> TextClassifier:
    """Fit on labelled articles that are not held out. ``articles``: url, article_id, text and ``hints``.

    All words count. Features that go with the label weigh more, so that a few hundred labelled
    articles are enough for a regression over thousands of features. Few ``steps`` keep it from
    learning those articles by heart.
    """
    train = articles.join(labelled.where(F.col(label_col).isNotNull() & ~is_held_out(F.col("url"))), "url")
    indexer = StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc").fit(train)
    train = indexer.transform(train)
    features = text_pipeline(hints).fit(train)
    rows = stored(features.transform(train).select("label", "known"), "training_rows")
    weights = association_weights(rows)
    weigh = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="known", outputCol="features")
    # Softmax regression as a network of one layer: LogisticRegression would scale all features alike again.
    model = MultilayerPerceptronClassifier(layers=[len(weights), len(indexer.labels)], maxIter=steps, seed=7).fit(weigh.transform(rows))
    return TextClassifier(list(indexer.labels), PipelineModel([*features.stages, weigh, model]))


def sector_hints(articles: DataFrame, votes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add each sector's share of an article's matched synonyms, as number columns.

    ``votes`` has ``article_id``, ``canonical`` and ``n_mentions``. Without a match all are 0.
    """
    names = [f"synonyms_{i}" for i in range(len(SECTOR_LABELS))]
    shares = votes.groupBy("article_id").agg(*[
        (F.sum(F.when(F.col("canonical") == label, F.col("n_mentions")).otherwise(0)) / F.sum("n_mentions")).alias(name)
        for name, label in zip(names, SECTOR_LABELS)])
    return articles.join(shares, "article_id", "left").fillna(0.0, names), names


def tone_hints(articles: DataFrame, tones: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the positive and the negative part of an article's lexicon score, as number columns."""
    parts = tones.select("article_id", F.greatest("score", F.lit(0.0)).alias("praise"),
                         F.greatest(-F.col("score"), F.lit(0.0)).alias("blame"))
    return articles.join(parts, "article_id", "left").fillna(0.0, ["praise", "blame"]), ["praise", "blame"]


def argmax_class(probs: Column, classes: list[str]) -> tuple[Column, Column]:
    """(class name, its probability) of the most likely class (first on ties)."""
    best = F.array_max(probs)
    idx = F.array_position(probs, best) - 1
    names = F.array(*[F.lit(c) for c in classes])
    return F.element_at(names, (idx + 1).cast("int")), best


def held_out_accuracy(predicted: DataFrame, labelled: DataFrame, label_col: str,
                      pred_col: str) -> DataFrame:
    """``(n_held_out, accuracy, majority_share)`` over labelled held-out articles."""
    held = predicted.join(labelled.where(F.col(label_col).isNotNull()), "url").where(
        is_held_out(F.col("url")))
    majority = held.groupBy(label_col).count().agg(F.max("count").alias("m"))
    stats = held.agg(F.count(F.lit(1)).alias("n_held_out"),
                     F.avg((F.col(pred_col) == F.col(label_col)).cast("double")).alias("accuracy"))
    return stats.join(majority, how="left").select(
        "n_held_out", "accuracy", (F.col("m") / F.col("n_held_out")).alias("majority_share"))


def sentiment_score(probs: Column, classes: list[str]) -> Column:
    """Score in [-1, 1] whose thresholds (±0.05) reproduce the most likely label."""
    def p(name: str) -> Column:
        return probs[classes.index(name)] if name in classes else F.lit(0.0)
    label, _ = argmax_class(probs, classes)
    return (F.when(label == "Positive", F.lit(0.05) + F.lit(0.95) * p("Positive"))
            .when(label == "Negative", -(F.lit(0.05) + F.lit(0.95) * p("Negative")))
            .otherwise(F.lit(0.05) * (p("Positive") - p("Negative"))))


# ---- topics ------------------------------------------------------------------------------------

def discover_topics(docs: DataFrame, k: int = 12, top_terms: int = 10, buckets: int = 1 << 16,
                    seed: int = 7) -> DataFrame:
    """LDA topics over article words: ``(topic, n_articles, terms, weights)``.

    ``n_articles`` counts the articles whose most likely topic it is. Every word but stop words
    counts: words are hashed into ``buckets``, so the model's size doesn't grow with the
    vocabulary, and a bucket is shown as its most frequent word. Words of most articles weigh
    little, so that they don't lead every topic.
    """
    tokens = RegexTokenizer(inputCol="text", outputCol="raw", pattern=WORD_PATTERN, gaps=False)
    stop = StopWordsRemover(inputCol="raw", outputCol="tokens")

    def bucket(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")
    # Inference costs far more than reading, so also a small table is spread over all cores. Articles
    # have a fixed order, so that equal articles give equal topics on every run.
    spark = docs.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = docs.select("text").repartition(tasks, F.xxhash64("text")).sortWithinPartitions("text")
    read = stored(stop.transform(tokens.transform(spread)).select(
        "tokens", F.array_sort(F.transform("tokens", bucket)).alias("words")), "words")
    found = read.select(F.explode(F.array_distinct("words")).alias("bucket")).groupBy("bucket").count().toPandas().sort_values("bucket")
    if found.empty:
        return spark.createDataFrame([], "topic int, n_articles long, terms array<string>, weights array<double>")
    known = found["bucket"].to_numpy()
    rarity = np.log((read.count() + 1) / (found["count"].to_numpy() + 1))
    model, prior = learn_topics(read, known, rarity, k, seed=seed)
    shares = model / model.sum(1, keepdims=True)
    described = [(topic, place, int(known[index]), float(shares[topic, index])) for topic in range(k)
                 for place, index in enumerate(np.argsort(-shares[topic], kind="stable")[:top_terms])]
    leading = spark.createDataFrame(described, "topic int, place int, bucket int, weight double")
    shown = read.select(F.explode("tokens").alias("word")).withColumn("bucket", bucket(F.col("word"))) \
        .join(F.broadcast(leading.select("bucket").distinct()), "bucket").groupBy("bucket", "word").count() \
        .groupBy("bucket").agg(F.max_by("word", F.struct("count", "word")).alias("word"))
    topics = leading.join(shown, "bucket").groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("place", "word", "weight"))).alias("t")).select(
        "topic", F.col("t.word").alias("terms"), F.col("t.weight").alias("weights"))
    return topics.join(count_by_topic(read, known, rarity, model, prior), "topic").select("topic", "n_articles", "terms", "weights")
