"""Quality scores of whole texts by boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.sampling import bounded_sample
from marketlens.llm.text_arrays import chunks, span_hashes, text_bytes, word_spans
from marketlens.session import stored

TREES, DEPTH, BINS, RATE = 80, 4, 64, 0.15
_PENALTY, _LEAST = 1.0, 5.0

# Byte classes whose share of a text is a statistic.
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "line": b"\n", "blank": b" \t\r",
    "stop": b".,;:?'\"()-", "bang": b"!", "bar": b"|<>[]{}\\/=_", "sign": b"#$%&*+@^~`", "wide": bytes(range(128, 256)),
}
STATISTICS = (*_CLASSES, "bytes", "words", "word_bytes", "long_words", "distinct", "repeated", "capital_words",
              "sentence_words")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty or null text has zeros."""
    data, bounds = text_bytes(texts)
    n, size = len(texts), np.diff(bounds)
    text = np.repeat(np.arange(n), size)
    kind = np.full(256, len(_CLASSES))
    for number, members in enumerate(_CLASSES.values()):
        kind[list(members)] = number
    counts = np.bincount(text * (len(_CLASSES) + 1) + kind[data], minlength=n * (len(_CLASSES) + 1))
    counts = counts.reshape(n, -1)
    starts, ends, owner = word_spans(data, bounds)
    words = np.bincount(owner, minlength=n)
    hashes = span_hashes(data, starts, ends)
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    upper = np.append(0, np.cumsum(kind[data] == 0))
    per_word = np.maximum(words, 1)

    def share(mask: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(of[mask], minlength=n) / per_word
    columns = [*(counts[:, :-1] / np.maximum(size, 1)[:, None]).T, np.log1p(size), np.log1p(words),
               np.bincount(owner, ends - starts, minlength=n) / per_word, share(ends - starts > 12, owner),
               1 - share(same, owner[order][1:]), share(again, owner[1:]),
               share(upper[ends] - upper[starts] > 1, owner),
               words / (1 + np.bincount(text[data == 46], minlength=n))]
    return np.where((size > 0)[:, None], np.stack(columns, axis=1), 0.0)


@dataclass
class Trees:
    """Complete trees as arrays: node ``i`` leads to ``2i + 1`` (value at most the bound) or ``2i + 2``."""

    start: float
    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 of each row of statistics, all rows going down a tree together."""
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > bound[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees on the logistic loss, choosing splits from histograms of binned statistics."""
    inner, width = 2 ** DEPTH - 1, rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(rows) else np.zeros((width, BINS - 1))
    binned = np.stack([np.searchsorted(edges[k], rows[:, k]) for k in range(width)], axis=1)
    rate = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = Trees(float(np.log(rate / (1 - rate))), np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                  np.zeros((TREES, inner + 1)))
    total = np.full(len(rows), model.start)
    cell = np.arange(width) * BINS + binned
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * (width * BINS) + cell).ravel()
            g, h = (np.bincount(place, np.repeat(x, width), minlength=nodes * width * BINS).reshape(nodes, width, BINS)
                    .cumsum(axis=2) for x in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + _PENALTY) + (all_g - g) ** 2 / (all_h - h + _PENALTY) - all_g ** 2 / (all_h + _PENALTY)
            gain = np.where((h >= _LEAST) & (all_h - h >= _LEAST), gain, 0.0)[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            found = gain[np.arange(nodes), best] > 1e-9
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            model.feature[tree, first:first + nodes] = feature
            model.bound[tree, first:first + nodes] = np.where(found, edges[feature, cut], np.inf)
            at = node - first
            right = found[at] & (binned[np.arange(len(rows)), feature[at]] > cut[at])
            node = 2 * node + 1 + right
        at = node - inner
        g, h = (np.bincount(at, x, minlength=inner + 1) for x in (slope, curve))
        model.leaf[tree] = RATE * g / (h + _PENALTY)
        total += model.leaf[tree][at]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 10_000) -> Trees:
    """Fit trees to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs``, on a bounded sample.

    Spark computes the statistics of the sampled texts; only those numbers come to the driver.
    Labels that are null, or whose document is missing, are ignored. Without any label every
    document scores 0.5.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(
                    pa.list_(pa.float64()))], names=["quality", "statistics"])

    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = stored(bounded_sample(known, "quality", per_label, by="doc_id"), "label_sample")
    found = docs.select("doc_id", "text").join(sample, "doc_id").select("quality", "text") \
        .mapInArrow(measure, "quality int, statistics array<double>").toPandas()
    rows = np.array(found["statistics"].tolist()).reshape(-1, len(STATISTICS))
    order = np.lexsort((found["quality"], *rows.T))
    return fit_trees(rows[order], found["quality"].to_numpy(float)[order])


def keep_good(docs: DataFrame, model: Trees, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(model.score(statistics(batch.column("text"))) >= least))
    return docs.mapInArrow(run, docs.schema)


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (chance of quality 1) of every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts are scored by zero statistics; repeated rows are each scored; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(statistics(batch.column("text"))))],
                                             names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
