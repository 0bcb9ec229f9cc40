"""The topic model on made-up words, against plain one-by-one computation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketlens.operators import learn, topic_model


def plain_shares(likely, weights, prior):
    """Variational updates of one text until a step changes little, and how many steps that took."""
    now, steps = prior + weights.sum() / len(prior), 0
    while True:
        share = np.exp(topic_model.digamma(now))
        then = prior + share * (likely @ (weights / (share @ likely)))
        steps += 1
        if np.abs(then - now).mean() < 1e-6:
            return then, steps
        now = then


def test_topics_that_are_still_alike_take_few_steps(monkeypatch):
    draw = np.random.default_rng(3)
    prior, weights = np.full(4, 0.25), draw.uniform(1, 8, (6, 80))
    likely = np.broadcast_to(draw.gamma(100, 1 / 100, (4, 80)), (6, 4, 80))
    expected = [plain_shares(likely[i], weights[i], prior) for i in range(6)]
    calls, digamma = [], topic_model.digamma
    monkeypatch.setattr(topic_model, "digamma", lambda x: calls.append(1) or digamma(x))
    found = topic_model.fit_shares(likely, weights, prior, tolerance=1e-6)
    assert np.allclose(found, [shares for shares, _ in expected], atol=0.01)
    assert max(steps for _, steps in expected) > 500 and len(calls) < 100


def test_words_are_counted_text_by_text():
    texts = pa.array([[9], [], [2, 2, 5], [5, 9, 9, 9], []], pa.list_(pa.int32())).slice(1)
    starts, words, weights = topic_model.weigh_words(texts, np.array([2, 5, 9]), np.array([1.0, 10.0, 100.0]))
    assert starts.tolist() == [0, 0, 2, 4, 4]
    assert words.tolist() == [0, 1, 1, 2] and weights.tolist() == [2, 10, 10, 300]


def test_long_and_empty_texts_are_fitted_as_if_alone(monkeypatch):
    monkeypatch.setattr(topic_model, "BLOCK", 30)
    draw = np.random.default_rng(4)
    sizes = [3, 0, 50, 7, 7, 0, 12]
    starts, prior = np.cumsum([0, *sizes]), np.array([0.2, 0.1, 0.4])
    words, weights, likely = draw.integers(0, 60, sum(sizes)), draw.uniform(1, 5, sum(sizes)), draw.uniform(0.1, 1, (3, 60)) ** 3
    fitted, logs, ratios = topic_model.fit_texts(starts, words, weights, likely, prior)
    for i, (a, b) in enumerate(zip(starts, starts[1:])):
        alone = plain_shares(likely[:, words[a:b]], weights[a:b], prior)[0] if b > a else prior
        assert np.allclose(fitted[i], alone, atol=0.02)
        assert np.allclose(ratios[a:b], weights[a:b] / (np.exp(logs[i]) @ likely[:, words[a:b]]))


def test_every_article_is_counted(spark):
    docs = spark.createDataFrame([("1", "solar panel"), ("2", "solar roof"), ("3", "bank loan"), ("4", "the"), ("5", "")], "article_id string, text string")
    found = learn.discover_topics(docs, k=2, top_terms=3).collect()
    assert sorted(r.topic for r in found) == [0, 1] and sum(r.n_articles for r in found) == 5
    assert all(len(r.terms) == 3 and r.weights == sorted(r.weights, reverse=True) for r in found)
    nothing = learn.discover_topics(docs.where("article_id > '3'"), k=2)
    assert nothing.columns == ["topic", "n_articles", "terms", "weights"] and not nothing.count()
