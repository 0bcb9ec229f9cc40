"""Text probabilities: counts by brute force, a sum of one over all next words, and held-out texts."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from marketlens.llm import language_model
from marketlens.llm.language_model import learn_language_model, score_texts

DOC = "doc_id long, text string, score int"


def texts(seed: int, count: int) -> list[str]:
    """Two made-up languages whose words follow only words of the same language."""
    draw = random.Random(seed)
    words = [[f"{part}{i}" for i in range(300)] for part in ("ka", "lu")]
    weights = [1 / (i + 1) for i in range(300)]
    return [" ".join(draw.choices(words[i % 2], weights, k=40)) for i in range(count)]


def split(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")), "\n"]


@pytest.fixture(scope="module")
def learned(spark):
    rows = [*texts(1, 400), None, "", "KA1 lu1\xa0x", "ka1 " * 3000]
    return rows, learn_language_model(spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], DOC))


def test_counts_and_base_scores(spark, learned):
    rows, model = learned
    count = collections.Counter(word for text in rows for word in split(text))
    total = sum(count.values()) + len(count) + 1
    asked = [None, "", "new words KA1", "lu2 " * 5000, "new new", rows[3], rows[3]]
    found = score_texts(spark.createDataFrame([(i, t, 0) for i, t in enumerate(asked)] + [(None, "ka1", 0)], DOC), model).collect()
    assert len(found) == 8
    for row in found:
        words = split("ka1" if row.doc_id is None else asked[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(words), sum(word in count for word in words))
        assert row.base_score == pytest.approx(sum(math.log10((count[word] + 1) / total) for word in words))
        assert row.score < 0


def test_chances_of_all_next_words_sum_to_one(spark, learned):
    rows, model = learned
    known = sorted({word for text in rows for word in split(text)} - {"\n"})
    asked = ["lu5 lu7", *(f"lu5 lu7 {word}" for word in [*known, "unseen"])]

    last = model.vocabulary
    share, inside = last.shares()

    def chance(text: str, back: int, rare: float) -> float:  # of the token ``back`` places from the end
        said, owner = language_model.tokens(language_model.pa.array([text]))
        place, past = last.places(said), language_model._past(said, owner)
        kind = last.classes[place]
        classes = language_model._class_chances(model.weights, share, language_model._features(past))
        words = language_model._word_chances(model.tree, model.word_weights, past, place)
        return classes[-back, kind[-back]] * math.exp(words[-back] if place[-back] else rare)
    total = sum(chance(text, 2, inside[0] if text.endswith("unseen") else last.rare_word()) for text in asked[1:]) \
        + chance(asked[0], 1, inside[0])
    assert total == pytest.approx(1, abs=0.001)


def test_unseen_texts_score_above_single_words(spark, learned):
    found = score_texts(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts(2, 50))], DOC), learned[1]).toPandas()
    assert (found["score"] - found["base_score"]).sum() / found["n_tokens"].sum() > 0.1


def test_words_of_a_class_depend_on_the_words_before(spark):
    """Of words that stand equally often beside all others, each follows its own one in these made-up texts."""
    draw = random.Random(5)
    rows = [(i, " ".join(f"a{j} b{j}" for j in draw.choices(range(100), k=30)), 0) for i in range(600)]
    model = learn_language_model(spark.createDataFrame(rows, DOC))
    asked = [(0, " ".join(f"a{j} b{j}" for j in range(100)), 0), (1, " ".join(f"a{j} b{(j + 50) % 100}" for j in range(100)), 0)]
    right, wrong = (row.score for row in score_texts(spark.createDataFrame(asked, DOC), model).orderBy("doc_id").collect())
    assert right > wrong + 80


def test_model_of_no_texts(spark):
    model = learn_language_model(spark.createDataFrame([], DOC))
    row = score_texts(spark.createDataFrame([(1, "some words", 0)], DOC), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and np.isclose(row.score, 0)


def test_common_words_are_found_by_their_first_bits():
    """Also where many words share these bits, and for words before the first and after the last."""
    draw = random.Random(3)
    words = np.unique(np.array([1, *(draw.getrandbits(64) for _ in range(500)), *((7 << 44) + i for i in range(40))], np.uint64))
    place = np.array(draw.sample(range(1, len(words) + 1), len(words)))
    known = language_model.Vocabulary(words, place, np.ones(len(words) + 1, int), np.zeros(len(words) + 1, int), 0, 0)
    others = np.array([0, (7 << 44) + 40, 2 ** 64 - 1], np.uint64)
    assert known.places(words).tolist() == place.tolist() and not known.places(others).any()
