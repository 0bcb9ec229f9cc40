"""Neighbours within many separate clusters, and article words that markup must not cost. All data is made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm.neighbour_graph import build_graph, search, usable
from marketlens.llm.page_text import main_text

LONG = "The new engine runs on heat alone, and it was shown to the public for the first time this week. It is quiet."


def test_every_separate_cluster_is_reached(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(400, 16)) * 20
    points = (np.repeat(centres, 25, axis=0) + draw.normal(size=(10_000, 16))).astype(np.float32)
    rows = [(i, point.tolist()) for i, point in enumerate(points)] + [(20_000, [1.0, 2.0]), (20_001, [])]
    vectors = usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = search(build_graph(vectors, ids=11), vectors.where("vec_id % 100 = 0").selectExpr("vec_id AS query_id", "embedding"))
    near: dict[int, set] = {}
    for row in found.collect():
        near.setdefault(row.query_id, set()).add(row.vec_id)
    right = 0
    for query in range(0, 10_000, 100):
        gaps = ((points - points[query]) ** 2).sum(axis=1)
        gaps[query] = np.inf
        right += len(near[query] & set(np.argsort(gaps)[:10].tolist()))
    assert right / 1000 >= 0.9


@pytest.mark.parametrize(("page", "text"), [
    (f"<body><form action=x><div><p>{LONG}</p><p>{LONG}</p></div><input name=q></form></body>", f"{LONG}\n{LONG}"),
    (f"<body><article><p>{LONG}</p></article><form><p>Your mail address</p></form></body>", LONG),
    (f'<article><p>See <a class="related" href=x>the new engine</a> and read on. {LONG}</p></article>',
     f"See the new engine and read on. {LONG}"),
    (f'<article><p>He <span class="social">met <span>many</span> people</span> there. {LONG}</p></article>',
     f"He met many people there. {LONG}"),
    (f'<article><p>{LONG}</p><div><span class="share">Share <b>this</b></span> <a class="social">Like</a></div></article>', LONG),
    (f'<article><p class="social">{LONG}</p><h2 class="search">On search</h2><p>{LONG}</p></article>', f"{LONG}\nOn search\n{LONG}"),
])
def test_marked_elements_keep_article_words(page, text):
    assert main_text(page) == text
