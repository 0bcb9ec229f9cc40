"""The queue of model calls, as-of matches, matching of gaps and ideas, and completed rows, against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
import re

from marketlens.operators import text_matches
from marketlens.operators.as_of import as_of_join
from marketlens.operators.completion import completed_insights
from marketlens.operators.text_matches import covering_texts, gap_ideas


def test_as_of_takes_the_latest_earlier_state(spark):
    draw = random.Random(2)
    start = dt.datetime(2025, 1, 1)

    def at() -> dt.datetime:
        return start + dt.timedelta(hours=draw.randint(0, 200))
    keys = ["hot"] * 8 + ["a", "b", None]
    states = [(draw.choice(keys), at(), i) for i in range(150)] + [("a", start, None), ("b", None, 999)]
    events = [(draw.choice([*keys, "unknown"]), at(), f"e{i}") for i in range(150)] + [("hot", None, "no time")]
    found = as_of_join(spark.createDataFrame(events, "k string, at timestamp, name string"),
                       spark.createDataFrame(states, "k string, at timestamp, v long"), "k", "at", "v").collect()
    assert len(found) == len(events)
    wanted = {}
    for key, when, name in events:
        held = [(t, v) for k, t, v in states if key and when and k == key and v is not None and t and t <= when]
        wanted[name] = max(held)[1] if held else None
    assert {row.name: row.v for row in found} == wanted


def test_covering_texts_equal_all_pairs(spark):
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(40)]
    asked = [" ".join(draw.choices(vocabulary, range(40, 0, -1), k=draw.randint(1, 7))) for _ in range(60)] + [None, "", "..."]
    offered = [" ".join(draw.choices(vocabulary, range(40, 0, -1), k=draw.randint(1, 7))).upper() for _ in range(60)] + [None, "!"]

    def words(text: str | None) -> frozenset:
        return frozenset(re.findall(r"\w+", (text or "").lower()))
    texts = [words(t) for side in (asked, offered) for t in set(side) if words(t)]
    count = collections.Counter(word for text in texts for word in text)
    weight = {word: math.log(1 + len(texts) / n) for word, n in count.items()}
    wanted = {}
    for a, b in itertools.product({t for t in asked if words(t)}, {t for t in offered if words(t)}):
        score = sum(weight[w] for w in words(a) & words(b)) / sum(weight[w] for w in words(a))
        if score >= 0.3:
            wanted[a, b] = round(score, 9)
    found = covering_texts(spark.createDataFrame([(t,) for t in asked], "text string"),
                           spark.createDataFrame([(t,) for t in offered], "text string"), 0.3).collect()
    assert {(row.asked, row.offered): round(row.score, 9) for row in found} == wanted and len(found) == len(wanted)


def test_texts_are_compared_block_by_block(spark, monkeypatch):
    """The best offers are the same however few texts a task compares at a time."""
    draw = random.Random(8)
    asked, offered = ([(" ".join(draw.choices("abcdefghijkl", k=4)), i % 3) for i in range(150)] for _ in range(2))
    favour = {text: max(n for other, n in offered if other == text) for text, _ in offered}
    asked, offered = (spark.createDataFrame(side, "text string, favour long") for side in (asked, offered))
    apart = covering_texts(asked, offered, 0.3, 1).select("asked", "offered")
    every = collections.defaultdict(list)
    never = {tuple(row) for row in apart.collect()}
    for row in covering_texts(asked, offered, 0.3).collect():
        if (row.asked, row.offered) not in never:
            every[row.asked].append((-row.score, -favour[row.offered], row.offered))
    monkeypatch.setattr(text_matches, "BLOCK", 20)
    found = collections.defaultdict(list)
    for row in covering_texts(asked, offered, 0.3, 3, apart).collect():
        found[row.asked].append((-row.score, -favour[row.offered], row.offered))
    assert {text: sorted(best) for text, best in found.items()} == {text: sorted(best)[:3] for text, best in every.items()}


def test_ideas_for_gaps_come_from_other_articles(spark):
    rows = [(1, ["no cheap battery recycling"], ["battery recycling robots"]), (2, ["no cheap battery recycling", "no quiet drones"], None),
            (3, None, ["cheap battery recycling plant"]), (4, [], ["battery"]), (5, None, ["cheap battery recycling plant", None])]
    found = gap_ideas(spark.createDataFrame(rows, "article_id long, market_gaps array<string>, innovations array<string>")).collect()
    assert {(r.gap, r.n_articles, r["rank"], r.idea, r.n_idea_articles) for r in found if r["rank"] < 2} == {
        ("no cheap battery recycling", 2, 1, "cheap battery recycling plant", 2), ("no quiet drones", 1, 0, None, None)}
    assert "battery recycling robots" not in {r.idea for r in found}


def test_missing_insights_come_from_the_text(spark):
    from marketlens.functions.labels import INSIGHT_FIELDS, LIST_FIELDS, SCORE_RANGES
    kind = {name: "array<string>" if name in LIST_FIELDS else "double" if name in SCORE_RANGES else "string" for name in INSIGHT_FIELDS}

    def table(rows: list[dict], names) -> object:
        return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows],
                                     ", ".join(f"{name} {kind[name]}" for name in names))
    made = table([{"article_id": "1", "link": "a", "title": "T", "keywords": ["x"], "sentiment_score": 0.0, "sentiment_analysis": "Neutral",
                   "topics": ["t"]}, {"article_id": "2", "link": "b", "sectors": "Edtech", "people": []}],
                 [name for name in INSIGHT_FIELDS if name not in ("innovations", "market_gaps")])
    answers = table([{"link": "a", "title": "other", "keywords": [], "topics": ["m"], "sentiment_analysis": "Positive", "innovations": ["i"]},
                     {"link": "elsewhere"}], INSIGHT_FIELDS)
    one, two = sorted(completed_insights(made, answers).collect(), key=lambda row: row.article_id)
    assert (one.title, one.keywords, one.topics, one.sentiment_analysis, one.innovations, one.answered) == \
        ("T", ["x"], ["m"], "Neutral", ["i"], True)
    assert one.from_text == ["keywords", "sentiment_analysis", "sentiment_score"]
    assert (two.sectors, two.answered, two.from_text) == ("Edtech", False, ["sectors"])
