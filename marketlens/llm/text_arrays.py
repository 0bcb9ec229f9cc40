"""Words of many texts at once, as numpy arrays over Arrow's UTF-8 buffers.

No Python string is made for a text or a word: a batch of texts is one byte array with bounds,
its words are positions in that array, and each word is known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text bytes handled at once; a longer single text is handled alone.
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[65:91] = _BYTE_VALUE[97:123]
_powers: list[np.ndarray] = []


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the next batch."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))])
                      for b in (_BASE, _INVERSE)]
    return _powers[0], _powers[1]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold at most ``size`` bytes, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the bounds of each text; a null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray,
               outside: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of bytes that are not ``outside``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~outside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = True) -> np.ndarray:
    """64-bit hash of each span's bytes; ``lower`` reads A-Z as a-z."""
    up, down = _powers_to(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_VALUE_LOWER if lower else _BYTE_VALUE)[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` words in a row, with the text each belongs to, in text order.

    A text of fewer words gives one shingle of all its words; one without words gives none.
    """
    if not len(words):
        return words, owner
    joined, whole = words.copy(), np.ones(len(words), bool)
    for k in range(1, size):
        same = np.zeros(len(words), bool)
        same[:-k] = owner[k:] == owner[:-k]
        following = np.zeros(len(words), np.uint64)
        following[:-k] = words[k:]
        joined = np.where(same, mix(joined * np.uint64(_BASE) + following), joined)
        whole = same
    first = np.ones(len(words), bool)
    first[1:] = owner[1:] != owner[:-1]
    keep = whole | first
    joined, owner = joined[keep], owner[keep]
    order = np.lexsort((joined, owner))
    joined, owner = joined[order], owner[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (owner[1:] != owner[:-1])
    return joined[new], owner[new]


def text_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text; see ``shingles``."""
    data, bounds = text_bytes(texts)
    starts, ends, owner = word_spans(data, bounds)
    return shingles(span_hashes(data, starts, ends), owner, size)
