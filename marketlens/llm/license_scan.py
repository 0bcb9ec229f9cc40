"""Licence notices in texts, also slightly altered ones.

Every text is covered by overlapping windows of about each notice's length. Windows and notices get
MinHash values; a window that shares one value with a notice retrieves it, and the notice counts if
enough of its word triples stand in the window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.license_notices import NOTICES
from marketlens.llm.text_arrays import chunks, mix, span_hashes, text_bytes, word_spans

# Share of a notice's word triples that must stand in one window.
CONTAINED = 0.8
# Bands of one value each. A window starts at every triple and holds at most 4/3 of a notice's triples, so
# one that contains 0.8 of them is at least 0.52 similar and is missed with probability 0.48 ** 24 = 2e-8.
BANDS = 24

_SPLIT = np.ones(256, bool)
_SPLIT[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every three words in a row (case and punctuation apart), and the text it is in."""
    data, bounds = text_bytes(texts)
    starts, ends, owner = word_spans(data, bounds, _SPLIT)
    words = span_hashes(data, starts, ends)
    same = owner[2:] == owner[:-2]
    return mix(mix(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(3) + words[2:])[same], owner[:-2][same]


def _window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Least value of the ``size`` values from each place on; windows shrink at the end."""
    least, width = values.copy(), 1
    while width < min(size, len(values)):
        step = min(width, size - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    return least


class Notices:
    """The notices' word triples, window sizes and MinHash values."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        triples, owner = _triples(pa.array([text for _, text in notices]))
        self.names = [name for name, _ in notices]
        self.sets = [np.unique(triples[owner == k]) for k in range(len(notices))]
        self.sizes = [next((s for s in _SIZES if s >= (owner == k).sum()), 0) for k in range(len(notices))]
        # Word triples that give a notice its value in some band, with the bands and notices.
        self.least: dict[int, list[tuple[int, int]]] = {}
        for number, found in enumerate(self.sets):
            for band, seed in enumerate(_SEEDS if len(found) else ()):
                self.least.setdefault(int(found[mix(found ^ seed).argmin()]), []).append((band, number))
        self.filter = np.zeros(1 << 16, bool)
        self.filter[[triple & 0xFFFF for triple in self.least]] = True

    def find(self, triples: np.ndarray, owner: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Text, notice, first word triple and containment of all notices in the texts.

        A window can only share a notice's value where the triple behind that value stands, so minima
        are worked out for the windows around those places.
        """
        near: set[tuple[int, int]] = set()
        for place in np.flatnonzero(self.filter[triples & np.uint64(0xFFFF)]):
            for band, number in self.least.get(int(triples[place]), ()):
                size = self.sizes[number]
                around = np.arange(max(0, place - size + 1), min(len(triples), place + size))
                around = around[owner[around] == owner[place]]
                values = mix(triples[around] ^ _SEEDS[band])
                least = _window_minima(values, size)[:place - around[0] + 1]
                near.update((int(at), number) for at in around[:len(least)][least == values[place - around[0]]])
        sizes = self.sizes
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for at, number in sorted(near):
            window = triples[at:at + sizes[number]][owner[at:at + sizes[number]] == owner[at]]
            part = len(np.intersect1d(window, self.sets[number])) / len(self.sets[number])
            if part >= CONTAINED:
                key = (int(owner[at]), number)
                best[key] = max(best.get(key, (0.0, 0)), (part, at))
        return [(text, number, at, part) for (text, number), (part, at) in best.items()]


# Window sizes, each at most a third above the one before.
_SIZES = [1]
while _SIZES[-1] < 10_000:
    _SIZES.append(_SIZES[-1] + max(1, _SIZES[-1] // 3))


def license_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document and licence whose notice it holds.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``license`` (the name that ``notices``
    gives) and ``containment`` (share of the notice's word triples found). Where similar notices match
    the same place, only the one stays that has most triples found over those missing. Null and empty texts give no row, repeated
    documents are reported once each, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(notices)
        for batch in chunks(batches):
            rows: dict[tuple[int, str], float] = {}
            taken: dict[int, list[tuple[int, int]]] = {}
            found = known.find(*_triples(batch.column("text")))
            for text, number, at, part in sorted(found, key=lambda f: (f[0], (1 - 2 * f[3]) * len(known.sets[f[1]]), f[1])):
                span = (at, at + len(known.sets[number]))
                if all(span[1] <= a or b <= span[0] for a, b in taken.setdefault(text, [])):
                    taken[text].append(span)
                    key = (text, known.names[number])
                    rows[key] = max(part, rows.get(key, 0.0))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array([text for text, _ in rows], pa.int64())),
                pa.array([name for _, name in rows], pa.string()), pa.array(list(rows.values()), pa.float64())],
                names=["doc_id", "license", "containment"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, license string, containment double")
