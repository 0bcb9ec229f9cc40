"""Latent Dirichlet allocation over word counts, by variational Bayes in passes over all texts.

A pass is one Spark job: each task fits the topic shares of its own texts, and only sums for each
topic and word leave it. Plain variational updates need up to thousands of steps for one text while
topics are still alike; here each pair of steps is extrapolated, which ends at the same shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 14  # at most so many words are fitted together, unless one text has more


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the log gamma function for positive numbers, to 8 digits: a series at ``x + 6``."""
    y = x + 6
    z = 1 / (y * y)
    pairs = x * (x + 5)
    return np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - (2 * x + 5) * (1 / pairs + 1 / (pairs + 4) + 1 / (pairs + 6))


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ``digamma``."""
    y = x + 6
    z = 1 / (y * y)
    return 1 / y + z / 2 + z / y * (1 / 6 - z * (1 / 30 - z / 42)) + sum(1 / (x + i) ** 2 for i in range(6))


def fit_shares(likely: np.ndarray, weights: np.ndarray, prior: np.ndarray, tolerance: float = 1e-3) -> np.ndarray:
    """The topic weights of each text (texts x topics), from those of its words.

    ``likely`` (texts x topics x words) says how likely each topic gives a word, ``weights`` (texts x
    words) how much it counts. A text is done when a step changes its topics by less than ``tolerance``
    on average. The reach of the extrapolation grows slowly, so that no text leaps to other topics than
    plain steps lead to; after 200 leaps only plain steps follow, which always come to an end.
    """
    def step(now: np.ndarray) -> np.ndarray:
        level = digamma(now)
        share = np.exp(level - level.max(1, keepdims=True))
        ratio = weights / (np.matmul(share[:, None], likely)[:, 0] + 1e-100)
        return share * np.matmul(likely, ratio[:, :, None])[:, :, 0] + prior

    fitted = np.empty((len(weights), len(prior)))
    now = step(step(prior + weights.sum(1, keepdims=True) / len(prior)))
    texts, open_, reach = np.arange(len(weights)), np.ones(len(weights), bool), np.full((len(weights), 1), 4.0)
    for leaps in count():
        once = step(now)
        twice = step(once)
        first, second = once - now, twice - once
        done = open_ & (np.abs(second).mean(1) < tolerance)
        fitted[texts[done]] = twice[done]
        open_ &= ~done
        if not open_.any():
            return fitted
        bend = second - first
        leap = np.sqrt((first * first).sum(1, keepdims=True) / np.maximum((bend * bend).sum(1, keepdims=True), 1e-300))
        leap, reach = np.clip(leap, 1, reach if leaps < 200 else 1), np.where(leap >= reach, 4 * reach, reach)
        now = np.maximum(now + 2 * leap * first + leap * leap * bend, prior)
        if open_.mean() < 0.75:
            texts, likely, weights, now, reach = (rows[open_] for rows in (texts, likely, weights, now, reach))
            open_ = open_[open_]


def weigh_words(texts: pa.ListArray, known: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of texts: where each text begins, the words' places in ``known``, and their count times ``rarity``."""
    ends = texts.offsets.to_numpy()
    read, ends = texts.values.to_numpy()[ends[0]:ends[-1]], ends - ends[0]
    new = np.append(True, read[1:] != read[:-1])[:len(read)]
    new[ends[ends < len(read)]] = True
    first = np.flatnonzero(new)
    words = np.searchsorted(known, read[first])
    return np.searchsorted(first, ends), words, np.diff(first, append=len(read)) * rarity[words]


def fit_texts(starts: np.ndarray, words: np.ndarray, weights: np.ndarray, likely: np.ndarray,
              prior: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its topic weights and topic shares, for each word its weight over its chance in the text."""
    sizes = np.diff(starts)
    fitted, ratios = np.tile(prior, (len(sizes), 1)), np.zeros(len(words))
    left = np.argsort(sizes, kind="stable")
    left = left[sizes[left] > 0]
    while len(left):
        # Texts of about the same length share a block, so that little of it stays empty.
        fits = np.searchsorted(sizes[left] * np.arange(1, len(left) + 1), BLOCK, "right")
        block, left = np.split(left, [max(fits, 1)])
        place = np.arange(sizes[block[-1]])
        used = place < sizes[block][:, None]
        at = np.where(used, starts[block][:, None] + place, 0)
        known, counted = np.ascontiguousarray(likely[:, words[at]].transpose(1, 0, 2)), np.where(used, weights[at], 0)
        fitted[block] = fit_shares(known, counted, prior)
        share = np.exp(digamma(fitted[block]) - digamma(fitted[block].sum(1, keepdims=True)))
        ratios[at[used]] = (counted / (np.matmul(share[:, None], known)[:, 0] + 1e-100))[used]
    return fitted, digamma(fitted) - digamma(fitted.sum(1, keepdims=True)), ratios


def word_chances(topics: np.ndarray) -> np.ndarray:
    return np.exp(digamma(topics) - digamma(topics.sum(1, keepdims=True)))


def learn_topics(texts: DataFrame, known: np.ndarray, rarity: np.ndarray, k: int, passes: int = 10,
                 seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each word in each of ``k`` topics, and that of each topic in a text without words.

    ``texts`` has ``words``, an ascending array of word numbers. All of them are in ``known``, also
    ascending; ``rarity`` says how much each counts. Every pass reads every text once; later passes
    change the topics less.
    """
    topics = np.random.default_rng(seed).gamma(100, 1 / 100, (k, len(rarity)))
    prior = np.full(k, 1 / k)
    for turn in range(passes):
        likely = word_chances(topics)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """One row per topic: the sums for all words, then that of the log shares, then the number of texts."""
            sums = np.zeros((k, len(rarity) + 2))
            for batch in batches:
                starts, words, weights = weigh_words(batch.column(0), known, rarity)
                _, logs, ratios = fit_texts(starts, words, weights, likely, prior)
                text = np.repeat(np.arange(len(logs)), np.diff(starts))
                filled = np.bincount(text, weights, len(logs)) > 0
                for topic in range(k):
                    sums[topic, :-2] += np.bincount(words, np.exp(logs[:, topic])[text] * ratios, len(rarity))
                sums[:, -2] += logs[filled].sum(0)
                sums[:, -1] += filled.sum()
            yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(list(sums))], names=["topic", "sums"])
        added = texts.select("words").mapInArrow(add_up, "topic int, sums array<double>").groupBy("topic") \
            .agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).select("topic", vector_to_array("sums").alias("sums"))
        sums = np.stack(added.toPandas().sort_values("topic")["sums"].to_list())
        n = sums[0, -1]
        if not n:
            break
        pace = (turn + 2) ** -0.51
        topics = (1 - pace) * topics + pace * (likely * sums[:, :-2] + 1 / k)
        # One Newton step towards the prior under which the texts' shares are likeliest.
        slope = sums[:, -2] / n - digamma(prior) + digamma(prior.sum())
        curve = -trigamma(prior)
        shift = (slope / curve).sum() / (1 / trigamma(prior.sum()) + (1 / curve).sum())
        moved = prior - pace * (slope - shift) / curve
        prior = moved if (moved > 0).all() else prior
    return topics, prior


def count_by_topic(texts: DataFrame, known: np.ndarray, rarity: np.ndarray, topics: np.ndarray, prior: np.ndarray) -> DataFrame:
    """``(topic, n_articles)``: how many texts have it as their main topic. Texts without a word that counts go to topic 0."""
    likely = word_chances(topics)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, words, weights = weigh_words(batch.column(0), known, rarity)
            fitted, _, _ = fit_texts(starts, words, weights, likely, prior)
            filled = np.bincount(np.repeat(np.arange(len(fitted)), np.diff(starts)), weights, len(fitted)) > 0
            n = np.bincount(np.where(filled, fitted.argmax(1), 0), minlength=len(prior))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(n)), pa.int32()), pa.array(n, pa.int64())], names=["topic", "n_articles"])
    return texts.select("words").mapInArrow(tally, "topic int, n_articles long") \
        .groupBy("topic").agg(F.sum("n_articles").alias("n_articles"))
