"""Log probabilities of whole texts under a hashed maximum-entropy model.

The next word is chosen in two steps, both by hashed features of the words before it: its class, by a
softmax (features are the last word, the last two together, and each of the second and third last alone),
then the word within its class, by yes-or-no decisions down a binary tree (features are the last word and
the last two together, each with the place in the tree). Tasks take gradient steps on their own texts,
and rounds of these are averaged, each feature by how often a task has seen it.

Words are counted over all texts learned from. Only the commonest go to every task; the counts of
all others stay a table that is joined with the rare words of the scored texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.text_arrays import chunks, mix, span_hashes, text_bytes, word_spans
from marketlens.session import stored

# Words that make up at least one in so many tokens are known to all tasks; so there can't be more of them.
# The classes are that of all other words and one per leader.
COMMON, CLASSES = 2 ** 20, 16
# Rows of the weight table (a power of two), and rounds of averaging.
ROWS, ROUNDS = 2 ** 16, 2
# Weights of all decisions between words (a power of two).
CELLS = 2 ** 19
# Tokens of a gradient step, and its rate.
STEP, RATE = 4096, 0.5
# Counted words that a task holds before it hands them on; parts that the weight table is averaged in.
HELD, PARTS = 2_000_000, 256

END = np.uint64(0)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text in lower case, each text closed by ``END``, and the text each belongs to."""
    data, bounds = text_bytes(texts)
    starts, ends, owner = word_spans(data, bounds)
    size = np.bincount(owner, minlength=len(texts)) + 1
    said = np.full(size.sum(), END)
    said[np.arange(len(owner)) + owner] = span_hashes(data, starts, ends)
    return said, np.repeat(np.arange(len(texts)), size)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word hash (``word``, ``n``) occurs in the ``text`` of all rows; every text ends with one ``END``."""
    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, n = (np.concatenate(side) for side in zip(*parts, strict=True))
        order = np.argsort(words)
        words, n = words[order], n[order]
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        return pa.RecordBatch.from_arrays([pa.array(words[first].view(np.int64)), pa.array(np.add.reduceat(n, first))],
                                          names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in chunks(batches):
            if batch.num_rows:
                parts.append(np.unique(tokens(batch.column("text"))[0], return_counts=True))
                held += len(parts[-1][0])
            if held > HELD:
                yield summed(parts)
                parts, held = [], 0
        if parts:
            yield summed(parts)
    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordTree:
    """A binary tree over the common words of each class that halves their counts at every node.

    The words stand in a row, class by class; a node is known by where it parts its stretch of that row.
    ``odds`` holds the log odds of each node's right side by counts alone. The decisions that lead to the
    word at ``place`` are ``size[place]`` entries of ``nodes`` and ``right``, from ``start[place]`` on.
    """

    def __init__(self, classes: np.ndarray, counts: np.ndarray):
        row = np.argsort(classes[1:], kind="stable")
        total = np.append(0, np.cumsum(counts[1:][row]))
        self.odds = np.zeros(len(classes), np.float32)
        ends = np.searchsorted(classes[1:][row], np.arange(CLASSES + 1))
        at, low, high = np.arange(len(row)), ends[:-1][classes[1:][row]], ends[1:][classes[1:][row]]
        steps = [(at[:0], at[:0], at[:0] > 0)]
        while (more := high - low > 1).any():
            at, low, high = at[more], low[more], high[more]
            node = np.clip(np.searchsorted(total, (total[low] + total[high]) / 2), low + 1, high - 1)
            self.odds[node] = np.log((total[high] - total[node]) / (total[node] - total[low]))
            right = at >= node
            steps.append((row[at] + 1, node, right))
            low, high = np.where(right, node, low), np.where(right, high, node)
        place, node, right = (np.concatenate(side) for side in zip(*steps, strict=True))
        order = np.argsort(place, kind="stable")
        self.nodes, self.right = node[order].astype(np.int32), right[order]
        self.size = np.bincount(place, minlength=len(classes))
        self.start = np.cumsum(self.size) - self.size

    def decisions(self, weights: np.ndarray, past: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """Of all decisions that lead to the given tokens: the token, the weight cells, the log odds of the right side, and if it is right."""
        size = self.size[place]
        token = np.repeat(np.arange(len(place)), size)
        step = np.arange(len(token)) + np.repeat(self.start[place] - np.cumsum(size) + size, size)
        node = self.nodes[step]
        key = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        cells = [(((group[token] ^ key) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(65 - CELLS.bit_length())).astype(np.int64)
                 for group in past[:2]]
        odds = self.odds[node]
        for cell in cells:
            odds += weights[cell]
        return token, cells, np.clip(odds, -30, 30, out=odds), self.right[step]


@dataclass
class Vocabulary:
    """The commonest words, by hash: ``place`` in order of frequency (from 1; others have 0), class and count."""

    words: np.ndarray
    place: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    train_tokens: int
    train_words: int

    def places(self, said: np.ndarray) -> np.ndarray:
        """Place of each word, 0 for those that aren't common."""
        if not len(self.words):
            return np.zeros(len(said), np.int64)
        starts, most = self.slots
        at = starts.take((said >> np.uint64(44)).astype(np.int64))
        for _ in range(most):
            at += self.words.take(at, mode="clip") < said
        return np.where(self.words.take(at, mode="clip") == said, self.place.take(at, mode="clip"), 0)

    @cached_property
    def slots(self) -> tuple[np.ndarray, int]:
        """For each value of the first 20 bits, where its words start in ``words``, and how many words share one at most."""
        starts = np.searchsorted(self.words, np.arange(2 ** 20 + 1, dtype=np.uint64) << np.uint64(44))
        starts[-1] = len(self.words)
        return starts[:-1], int(np.diff(starts).max())

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Share of each class in all tokens, and log share of each word in its class; place 0 is that of a new word."""
        rare, kinds = self.train_tokens - self.counts.sum(), self.train_words - len(self.words)
        total = np.bincount(self.classes, self.counts, minlength=CLASSES)
        total[0] = rare + 1
        inside = np.log(self.counts / total[self.classes], where=self.counts > 0, out=np.zeros(len(self.counts)))
        inside[0] = np.log((kinds + 1) / (rare + kinds + 1))
        return (total / (self.train_tokens + 1)).astype(np.float32), inside

    def rare_word(self) -> float:
        """Log share in class 0 of each occurrence of a rare word."""
        rare, kinds = self.train_tokens - self.counts.sum(), self.train_words - len(self.words)
        return float(np.log(max(rare, 1) / (rare + kinds + 1) / max(rare, 1)))


@dataclass
class LanguageModel:
    """A vocabulary, the weights of hashed features for classes and for words within them, and the table of all word counts."""

    vocabulary: Vocabulary
    tree: WordTree
    weights: np.ndarray
    word_weights: np.ndarray
    counts: DataFrame


def _learn_vocabulary(docs: DataFrame, counts: DataFrame) -> Vocabulary:
    """Take the common words seen twice or more, and class each by the very common word it most stands beside."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(f"n > 1 AND n >= {total[0] / COMMON}").toPandas().sort_values(["n", "word"], ascending=[False, True])
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    number = np.append(0, common["n"].to_numpy(np.int64))
    vocabulary = Vocabulary(words[order], order + 1, number, np.zeros(len(number), np.int64), total[0], total[1])

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(number) * CLASSES, np.int64)
        for batch in chunks(batches):
            said, owner = tokens(batch.column("text"))
            place = vocabulary.places(said)
            cells = []
            for away in (1, 2):
                near = owner[away:] == owner[:-away]
                for word, other in ((place[away:], place[:-away]), (place[:-away], place[away:])):
                    pick = near & (word > 0) & (other > 0) & (other < CLASSES)
                    cells.append(word[pick] * CLASSES + other[pick])
            seen += np.bincount(np.concatenate(cells), minlength=len(seen))
        cells = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(seen[cells])], names=["cell", "n"])
    cell = F.col("cell")
    pairs = stored(docs.select("text").mapInArrow(beside, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).select(
        F.floor(cell / CLASSES).alias("place"), (cell % CLASSES).alias("leader"), "n"), "neighbours")
    leaders = pairs.groupBy("leader").agg(F.sum("n").alias("leads")).withColumn("pairs", F.sum("leads").over(Window.partitionBy()))
    bond = F.expr("n * ln(n * double(pairs) / leads / whole)")
    closest = pairs.join(F.broadcast(leaders), "leader").withColumn("whole", F.sum("n").over(Window.partitionBy("place"))) \
        .groupBy("place").agg(F.max_by("leader", F.struct(bond, -F.col("leader"))).alias("leader")).toPandas()
    vocabulary.classes[1:] = 1
    vocabulary.classes[closest["place"]] = closest["leader"]
    return vocabulary


def _past(said: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes of each group of earlier words, for each token; before a text stands ``END``."""
    def before(away: int) -> np.ndarray:
        word = np.full(len(said), END)
        same = owner[away:] == owner[:-away]
        word[away:][same] = said[:-away][same]
        return word
    one, two, three = before(1), before(2), before(3)
    return np.stack([mix(group) for group in (one, one * np.uint64(3) + two, two + np.uint64(1), three + np.uint64(2))])


def _features(past: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each token, one per group of earlier words."""
    return (past % np.uint64(ROWS)).astype(np.int64)


def _class_chances(weights: np.ndarray, share: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Chance of every class (columns) for each token."""
    score = weights.take(rows[0], 0)
    for row in rows[1:]:
        score += weights.take(row, 0)
    np.clip(score, -30, 30, out=score)
    np.exp(score, out=score)
    score *= share
    score /= (score @ np.ones(CLASSES, np.float32))[:, None]
    return score


def _word_chances(tree: WordTree, weights: np.ndarray, past: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Log chance of each common token within its class; 0 for others."""
    token, _, odds, right = tree.decisions(weights, past, place)
    return -np.bincount(token, np.log1p(np.exp(np.where(right, -odds, odds))), minlength=len(place))


def _learn_classes(weights: np.ndarray, steps: np.ndarray, rows: np.ndarray, slope: np.ndarray) -> None:
    """One gradient step on the classes of tokens with the given features."""
    # Weights are added two at a time, as the parts of a complex number, which halves the work.
    pairs, columns = weights.view(np.complex64).reshape(-1), np.arange(CLASSES // 2)
    for row in rows:
        seen = np.bincount(row, minlength=ROWS)
        steps += seen
        slower = (-RATE / np.sqrt(steps.take(row) * seen.take(row))).astype(np.float32)
        np.add.at(pairs, (row[:, None] * (CLASSES // 2) + columns).ravel(), (slope * slower[:, None]).view(np.complex64).ravel())


def _learn_words(tree: WordTree, weights: np.ndarray, steps: np.ndarray, past: np.ndarray, place: np.ndarray) -> None:
    """One gradient step on the decisions that lead to the given tokens."""
    _, cells, odds, right = tree.decisions(weights, past, place)
    slope = -RATE * (1 / (1 + np.exp(-odds)) - right)
    for cell in cells:
        before = steps[cell]
        np.add.at(steps, cell, np.float32(1))
        now = steps[cell]
        np.add.at(weights, cell, (slope / np.sqrt(now * (now - before))).astype(np.float32))


def _learn_weights(docs: DataFrame, vocabulary: Vocabulary, tree: WordTree) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights of classes and words: each round learns from its own part of the texts, all of them in total."""
    spark = docs.sparkSession
    share = vocabulary.shares()[0]
    weights, word_weights = np.zeros((ROWS, CLASSES), np.float32), np.zeros(CELLS, np.float32)
    size, cells = ROWS // PARTS, CELLS // PARTS
    for turn in range(ROUNDS):
        known = spark.sparkContext.broadcast((vocabulary, tree, weights, word_weights))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, tree, *start = known.value
            own, own_words = (table.copy() for table in start)
            steps, word_steps = np.zeros(ROWS, np.int64), np.zeros(CELLS, np.float32)
            for batch in chunks(batches):
                said, owner = tokens(batch.column("text"))
                place, past = words.places(said), _past(said, owner)
                kind, features = words.classes[place], _features(past)
                for at in range(0, len(said), STEP):
                    _learn_words(tree, own_words, word_steps, past[:, at:at + STEP], place[at:at + STEP])
                    rows = features[:, at:at + STEP]
                    slope = _class_chances(own, share, rows)
                    slope[np.arange(rows.shape[1]), kind[at:at + STEP]] -= 1
                    _learn_classes(own, steps, rows, slope)
            if steps.any():
                table = np.hstack([np.column_stack([own * steps[:, None], steps]).astype(np.float32).reshape(PARTS, -1),
                                   np.column_stack([own_words * word_steps, word_steps]).astype(np.float32).reshape(PARTS, -1)])
                yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in table])],
                                                 names=["part", "weights"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for part, table in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    sums[part] = sums.get(part, 0) + np.frombuffer(table, np.float32).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                             names=["part", "weights"])
        own_part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        learned = own_part.mapInArrow(learn, "part int, weights binary").repartition(PARTS // 8, "part") \
            .mapInArrow(add, "part int, weights binary").toArrow().to_pylist()
        for part in learned:
            whole = np.frombuffer(part["weights"])
            table, words = whole[:-2 * cells].reshape(size, CLASSES + 1), whole[-2 * cells:].reshape(cells, 2)
            seen = table[:, -1] > 0
            weights[part["part"] * size:][:size][seen] = table[seen, :-1] / table[seen, -1:]
            seen = words[:, 1] > 0
            word_weights[part["part"] * cells:][:cells][seen] = words[seen, 0] / words[seen, 1]
    return weights, word_weights


def learn_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the whole ``text`` of every row of ``docs``; null texts count as empty."""
    counts = stored(count_words(docs), "word_counts")
    vocabulary = _learn_vocabulary(docs, counts)
    tree = WordTree(vocabulary.classes, vocabulary.counts)
    return LanguageModel(vocabulary, tree, *_learn_weights(docs, vocabulary, tree), counts)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of the whole ``text`` of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (of these seen in learning),
    ``base_score`` (by single words, each count raised by one, with room for one new word) and ``score``
    (by the model, whose outcomes are also all learned words and one new word). Null texts count as
    empty, repeated rows are each scored, and other columns are ignored. A model that learned from no
    text expects new words only.
    """
    known = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.tree, model.weights, model.word_weights))
    rare_schema = "array<struct<word: bigint, times: bigint>>"
    sums = ("common_known", "common_counts", "common_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tree, weights, word_weights = known.value
        share, inside = words.shares()
        number = TaskContext.get().partitionId() << 40
        for batch in chunks(batches):
            n = batch.num_rows
            said, owner = tokens(batch.column("text"))
            place, score, past = words.places(said), np.zeros(len(said)), _past(said, owner)
            kind, features = words.classes[place], _features(past)
            for at in range(0, len(said), STEP):
                chance = _class_chances(weights, share, features[:, at:at + STEP])
                score[at:at + STEP] = np.log(np.maximum(chance[np.arange(len(chance)), kind[at:at + STEP]], 1e-30)) \
                    + _word_chances(tree, word_weights, past[:, at:at + STEP], place[at:at + STEP])
            score += np.where(place > 0, 0, inside[0])
            other = np.flatnonzero(place == 0)
            other = other[np.lexsort((said[other], owner[other]))]
            word, text = said[other], owner[other]
            first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))) if len(other) else other
            times = np.diff(np.append(first, len(other)))
            rare = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text[first], np.arange(n + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(word[first].view(np.int64)), pa.array(times)], names=["word", "times"]))
            yield pa.RecordBatch.from_arrays([
                pa.array(number + np.arange(n)), batch.column("doc_id"), pa.array(np.bincount(owner, minlength=n)),
                *(pa.array(np.bincount(owner, x, minlength=n)) for x in (place > 0, np.where(place > 0, np.log(words.counts[place] + 1), 0), score)),
                rare], names=["row", "doc_id", "n_tokens", *sums, "rare"])
            number += n

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        run, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
             f"{' double, '.join(sums)} double, rare {rare_schema}"), "scored_texts")
    vocabulary = model.vocabulary
    # The task took every rare word for a new one; those that were counted get their own share instead.
    better = vocabulary.rare_word() - vocabulary.shares()[1][0]
    found = scored.select("row", F.inline("rare")).join(model.counts, "word") \
        .groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log(F.col("n") + 1)).alias("counts"),
                            F.sum(F.col("times") * (F.log("n") + better)).alias("gain"))
    known_rare, counts, gain = (F.coalesce(name, F.lit(0)) for name in ("known", "counts", "gain"))
    room = float(np.log(vocabulary.train_tokens + vocabulary.train_words + 1))
    ten = float(np.log(10))
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common_known") + known_rare).cast("long").alias("n_known"),
        ((F.col("common_counts") + counts - F.col("n_tokens") * room) / ten).alias("base_score"),
        ((F.col("common_score") + gain) / ten).alias("score"))
