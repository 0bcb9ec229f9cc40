"""Language of whole texts by unigram models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The probability of a
word is the sum over all ways to cut it into pieces, which a forward pass gives; a text's is the
product over its words. Words are lower-cased runs of letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.piece_codec import merge
from marketlens.llm.piece_matching import SPACE, Pieces, WordMemory, word_characters
from marketlens.llm.sampling import bounded_sample
from marketlens.llm.text_arrays import chunks, span_hashes, text_bytes, word_spans

UNKNOWN = "und"
# Probability of a character that the vocabulary lacks, the same in all languages.
RARE = 1e-7
# How far a text's log probability per character may lie below that of its language, and how much
# further it may for one character; that share falls with the root of the length.
FAR, LOOSE = 2.5, 5.0
# Longer runs of letters are scored in parts of this many bytes.
PART = 60
# Keeps forward sums of long words within the range of doubles.
_SCALE = 16.0
_BATCH_CHARS = 200_000

_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class LanguageModel:
    """Languages, the vocabulary's path, the piece probabilities (pieces by languages) and what is usual.

    ``usual`` is the log probability per character of the texts that each language was learned from.
    """

    languages: list[str]
    pieces: str
    probabilities: np.ndarray
    usual: np.ndarray


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of the texts; start, end and text of each word or part of a long one."""
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    starts, ends, owner = word_spans(data, bounds, _NOT_LETTER)
    if (ends - starts > PART).any():
        parts = (ends - starts + PART - 1) // PART
        word = np.repeat(np.arange(len(starts)), parts)
        number = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
        cut = starts[word] + number * PART
        for _ in range(3):  # never within a character
            cut = np.where((number > 0) & ((data[cut] & 0xC0) == 0x80), cut - 1, cut)
        last = np.append(word[1:] != word[:-1], True)
        starts, ends, owner = cut, np.where(last, ends[word], np.append(cut[1:], 0)), owner[word]
    return data, starts, ends, owner


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the words, each after the blank that pieces at a word's start have."""
    chars, at = word_characters(data, starts, ends)
    return np.insert(chars, at, ord(SPACE)), at + np.arange(len(at))


def _batches(starts: np.ndarray, ends: np.ndarray) -> list[slice]:
    group = np.cumsum(ends - starts) // _BATCH_CHARS
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    return [slice(a, b) for a, b in zip(edges, np.append(edges[1:], len(starts)), strict=True)] if len(starts) else []


def learn_languages(docs: DataFrame, pieces: str, per_language: int = 3000) -> LanguageModel:
    """Piece probabilities from rows with ``text`` and ``lang``, on a sample of each language.

    Pieces are counted in the vocabulary's own segmentation of the sampled texts; the counts of
    all partitions are summed by Spark. Rows without text or language teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, totals = Pieces(pieces), {}
        for batch in chunks(batches):
            codes, names = pd.factorize(batch.column("lang").to_pandas())
            data, starts, ends, owner = _words(batch.column("text"))
            for part in _batches(starts, ends):
                chars, at = _characters(data, starts[part], ends[part])
                left, ids = merge(matcher, chars, at)
                lang = codes[owner[part]][np.searchsorted(at, left, side="right") - 1]
                for code, name in enumerate(names):
                    found = np.bincount(ids[(lang == code) & (ids >= 0)], minlength=len(matcher.texts))
                    totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(found[used])],
                                             names=["lang", "piece", "n"])

    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sample = bounded_sample(rows, "lang", per_language, by="text").select("text", "lang")
    counts = sample.mapInArrow(count, "lang string, piece long, n long") \
        .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()  # at most vocabulary by languages
    languages = sorted(counts["lang"].unique())
    letters = np.array([len(p.replace(SPACE, "")) for p in Pieces(pieces).texts])
    found = np.zeros((len(letters), len(languages)))
    found[counts["piece"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    chances = (found + 0.1) / (found + 0.1).sum(axis=0, keepdims=True)
    return LanguageModel(languages, pieces, chances, (found * np.log(chances)).sum(axis=0) / np.maximum(letters @ found, 1))


def word_scores(matcher: Pieces, chances: np.ndarray, chars: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations."""
    table = matcher.matches(chars)
    ends = np.append(at[1:], len(chars)) - 1
    lengths = ends - at
    by_length = np.argsort(-lengths, kind="stable")
    start, size = at[by_length], lengths[by_length]
    total = np.zeros((len(chars) + 1, chances.shape[1]))
    total[at] = 1.0
    for step in range(int(size.max(initial=0))):
        here = start[:np.searchsorted(-size, -step, side="left")] + step
        rows = table[here]
        rows[:, 1] = np.where(rows[:, 1] < 0, len(chances) - 1, rows[:, 1])
        which, length = np.nonzero(rows >= 0)
        source = here[which]
        total[source + length] += total[source] * chances[rows[which, length]]
    return np.log(np.maximum(total[ends], 1e-300)) - lengths[:, None] * np.log(_SCALE)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the chance of the best language, all being equally likely beforehand. Null texts
    and texts without a letter are ``und`` with score 0, as is everything if the model has learned
    no language. Repeated rows are each scored; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, names, scores, _ in _identified(batches, model):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` in a learned language, with all their columns; all if none was learned.

    Texts without a letter go, as do those far less probable in their best language than its own texts
    are: random letters, and languages that the model has not learned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, names, _, likely in _identified(batches, model):
            yield batch.filter(pa.array((names != UNKNOWN) & likely))
    return docs.mapInArrow(run, docs.schema) if model.languages else docs


def _identified(batches: Iterator[pa.RecordBatch],
                model: LanguageModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each chunk of the batches with the language and score of its texts, and whether they read like it."""
    matcher, memory = Pieces(model.pieces), WordMemory()
    long = np.array([len(p) for p in matcher.texts])
    chances = np.append(model.probabilities * _SCALE ** long[:, None],
                        np.full((1, len(model.languages)), RARE * _SCALE), axis=0)
    values = [np.zeros((0, len(model.languages)))]
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in chunks(batches):
        data, starts, ends, owner = _words(batch.column("text"))
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new, fresh = memory.new(hashes)
        values = [np.zeros((0, len(model.languages)))] if fresh else values
        known = len(values[0])
        new_starts, new_ends = starts[first[new]], ends[first[new]]
        for part in _batches(new_starts, new_ends):
            values.append(word_scores(matcher, chances, *_characters(data, new_starts[part], new_ends[part])))
        values = [np.concatenate(values)]
        memory.add(hashes[new], known + np.arange(new.sum()))
        scores = values[0][memory.find(hashes)[which]] if len(hashes) else np.zeros((0, len(model.languages)))
        sums = np.stack([np.bincount(owner, scores[:, k], minlength=batch.num_rows)
                         for k in range(len(model.languages))], axis=1)
        best = sums.argmax(axis=1)
        chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        lettered = np.bincount(owner, ~_outside_ascii(data, starts, ends), minlength=batch.num_rows) > 0
        for row in np.flatnonzero(~lettered):
            lettered[row] = any(map(str.isalpha, batch.column("text")[row].as_py() or ""))
        begun = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        length = np.maximum(np.bincount(owner, begun[ends] - begun[starts], minlength=batch.num_rows), 1)
        likely = sums.max(axis=1) / length >= model.usual[best] - FAR - LOOSE / np.sqrt(length)
        yield (batch, names[np.where(lettered, best, len(names) - 1)], np.where(lettered, chance, 0.0), likely)


def _outside_ascii(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words without an ASCII letter, which may be signs rather than letters."""
    plain = np.append(0, np.cumsum(data < 128))
    return plain[ends] == plain[starts]
