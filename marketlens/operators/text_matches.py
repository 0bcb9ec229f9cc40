"""Short texts that say much of what another one says, found by their rare words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions.text import words
from marketlens.session import stored

# Texts of each side that one task compares at a time, and the scores it holds at once.
BLOCK, HELD = 1 << 14, 1 << 21


def _rarity(texts: DataFrame) -> DataFrame:
    """``word`` and ``weight``: the log of how few of all texts have the word."""
    count = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    total = texts.agg(F.count("*").alias("total"))
    return count.crossJoin(F.broadcast(total)).select("word", F.log(1 + F.col("total") / F.col("n")).alias("weight"))


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column in a row, and how many each list has."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def _compare(asked: pa.Table, offered: pa.Table, apart: pa.Table, least: float, top: int | None) -> pa.Table:
    """The pairs of two blocks of texts that score at least ``least``; with ``top``, the best of each asked text."""
    offered = offered.sort_by([("favour", "descending"), ("offered", "ascending")])
    have, size = _lists(offered["words"])
    order = np.argsort(have, kind="stable")
    have, owner, n = have[order], np.repeat(np.arange(len(size)), size)[order], len(size)
    word, size = _lists(asked["words"])
    weight, text = _lists(asked["weights"])[0], np.repeat(np.arange(len(size)), size)
    whole = np.bincount(text, weight, minlength=len(size))
    start = np.searchsorted(have, word)
    shared = np.searchsorted(have, word, side="right") - start
    bounds = np.append(0, np.cumsum(size))
    never = [pc.fill_null(pc.index_in(apart[name], side[name].combine_chunks()), -1).to_numpy().astype(np.int64)
             for name, side in (("asked", asked), ("offered", offered))]
    never = np.sort((never[0] * n + never[1])[(never[0] >= 0) & (never[1] >= 0)])
    found, step = [], max(HELD // n, 1)
    for first in range(0, len(size), step):
        last = min(first + step, len(size))
        part = slice(bounds[first], bounds[last])
        times = shared[part]
        at = np.arange(times.sum()) + np.repeat(start[part] - np.cumsum(times) + times, times)
        score = np.bincount(np.repeat(text[part] - first, times) * n + owner[at], np.repeat(weight[part], times), minlength=(last - first) * n)
        pair = np.flatnonzero(score.reshape(-1, n) >= whole[first:last, None] * (least - 1e-9))
        score = score[pair] / whole[first + pair // n]
        pair += first * n
        good = (score >= least) & ~np.isin(pair, never[slice(*np.searchsorted(never, (first * n, last * n)))])
        pair, score = pair[good], score[good]
        if top is not None:
            best = np.lexsort((pair, -score, pair // n))
            pair, score = pair[best], score[best]
            row = pair // n
            good = np.arange(len(row)) - np.searchsorted(row, row) < top
            pair, score = pair[good], score[good]
        found.append((pair, score))
    pair, score = (np.concatenate(side) for side in zip(*found, strict=True))
    return pa.table({"asked": asked["asked"].take(pair // n), "offered": offered["offered"].take(pair % n),
                     "favour": offered["favour"].take(pair % n), "score": score})


def covering_texts(asked: DataFrame, offered: DataFrame, least: float = 0.3, top: int | None = None,
                   apart: DataFrame | None = None) -> DataFrame:
    """Pairs of texts (``asked``, ``offered``) that share enough rare words, with their ``score``.

    Both inputs have a column ``text``; repeated texts count once. ``score`` is the share of the words of
    the asked text that the offered one also has, each word weighing by its rarity over both tables, and
    at least ``least``. No such pair is lost, except those listed in ``apart``. With ``top``, only so many are
    returned for each asked text: the best by score, then by the larger ``favour`` (a number that
    ``offered`` then has), then by text.

    Every text is compared with every other, as common words link most of them. Both sides are cut into blocks
    of about ``BLOCK`` texts, and each pair of blocks is compared on its own, so that a task needs the same memory
    however many texts there are.
    """
    def cut(texts: DataFrame, name: str) -> DataFrame:
        favour = F.max("favour") if "favour" in texts.columns else F.lit(0)
        return stored(texts.where("text IS NOT NULL").groupBy("text").agg(favour.cast("long").alias("favour"))
                      .select("text", "favour", F.array_distinct(words(F.col("text"))).alias("words")).where(F.size("words") > 0), name)
    asked, offered = cut(asked, "asked_texts"), cut(offered, "offered_texts")
    weights = stored(_rarity(asked.unionByName(offered)), "word_weights")
    blocks = [side.count() // BLOCK + 1 for side in (asked, offered)]

    def block(text: str, side: int):
        return F.pmod(F.xxhash64(text), F.lit(blocks[side])).alias("ab"[side])

    def every(side: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[side] - 1).cast("long"))).alias("ab"[side])
    weighed = asked.select("text", F.explode("words").alias("word")).join(weights, "word") \
        .groupBy("text").agg(F.array_sort(F.collect_list(F.struct("weight", "word"))).alias("words"))
    rows = weighed.select(
        block("text", 0), every(1), F.col("text").alias("asked"), F.lit(None).cast("string").alias("offered"), F.lit(0).cast("long").alias("favour"),
        F.transform("words", lambda x: F.xxhash64(x["word"])).alias("words"), F.col("words.weight").alias("weights")) \
        .unionByName(offered.select(every(0), block("text", 1), F.col("text").alias("offered"), "favour", F.transform("words", lambda x: F.xxhash64(x)).alias("words")),
                     allowMissingColumns=True)
    if apart is not None:
        rows = rows.unionByName(apart.select(block("asked", 0), block("offered", 1), "asked", "offered"), allowMissingColumns=True)

    def compare(rows: pa.Table) -> pa.Table:
        sides = pc.is_valid(rows["asked"]), pc.is_valid(rows["offered"])
        parts = [rows.filter(pc.and_not(*sides)), rows.filter(pc.and_not(*reversed(sides))), rows.filter(pc.and_(*sides))]
        return _compare(*parts, least, top) if len(parts[0]) and len(parts[1]) else empty
    empty = pa.table({"asked": pa.array([], pa.string()), "offered": pa.array([], pa.string()), "favour": pa.array([], pa.int64()),
                      "score": pa.array([], pa.float64())})
    # Spark would put many pairs of blocks into one task, as they are few bytes for much work.
    found = rows.repartition(min(blocks[0] * blocks[1], 4096), "a", "b").groupBy("a", "b") \
        .applyInArrow(compare, "asked string, offered string, favour long, score double")
    if top is not None:
        order = Window.partitionBy("asked").orderBy(F.desc("score"), F.desc("favour"), "offered")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select("asked", "offered", "score")


def gap_ideas(answers: DataFrame, top: int = 3, least: float = 0.3) -> DataFrame:
    """The innovations that best fit each market gap; a gap without any has one row with rank 0.

    ``answers`` has ``article_id``, ``market_gaps`` and ``innovations``. Returns ``gap``, ``n_articles`` naming
    it, ``rank`` (from 1, by score, then by more articles, then by text), ``idea``, ``n_idea_articles`` and ``score``
    (see ``covering_texts``). Ideas that only articles naming the same gap report are left out: they aren't
    other coverage.
    """
    answers = stored(answers.select("article_id", "market_gaps", "innovations"), "gaps_and_ideas")

    def named(field: str) -> DataFrame:
        value = F.explode(F.array_distinct(field)).alias("text")
        return stored(answers.select("article_id", value).where("text IS NOT NULL").distinct(), field)
    gaps, ideas = named("market_gaps"), named("innovations")
    sizes = [side.groupBy("text").agg(F.count("*").alias("favour")) for side in (gaps, ideas)]
    idea_sizes = sizes[1].select(F.col("text").alias("offered"), F.col("favour").alias("n_idea_articles"))
    same = gaps.withColumnRenamed("text", "asked").join(ideas.withColumnRenamed("text", "offered"), "article_id") \
        .groupBy("asked", "offered").agg(F.count("*").alias("together")).join(idea_sizes, "offered") \
        .where(F.col("together") >= F.col("n_idea_articles"))
    found = stored(covering_texts(gaps, sizes[1], least, top, same), "gap_ideas").join(idea_sizes, "offered")
    order = Window.partitionBy("asked").orderBy(F.desc("score"), F.desc("n_idea_articles"), "offered")
    best = found.withColumn("rank", F.row_number().over(order))
    return sizes[0].select(F.col("text").alias("asked"), F.col("favour").alias("n_articles")).join(best, "asked", "left").select(
        F.col("asked").alias("gap"), "n_articles", F.coalesce("rank", F.lit(0)).alias("rank"), F.col("offered").alias("idea"),
        "n_idea_articles", "score")
