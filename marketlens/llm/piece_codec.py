"""Encoding texts as SentencePiece ids, and decoding them, for models of merged pairs (BPE).

Every distinct word of a batch is encoded once. The matches of all pieces (see
``piece_matching``) are the edges over its characters; they are relaxed in the order in which the
model merges, the best pair of each word at a time, in all words at once. That gives the ids that
the SentencePiece library gives.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.piece_matching import NUL, SPACE, Pieces, WordMemory, word_characters
from marketlens.llm.text_arrays import chunks, span_hashes, text_bytes

# Characters matched at once, and the length from which a word is merged by itself.
BATCH_CHARS, LONG_WORD = 400_000, 200
_NEVER = np.iinfo(np.int32).max


def merge(pieces: Pieces, chars: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the symbols left when no pair of any word can be merged."""
    table = pieces.matches(chars)
    order = np.append(pieces.order, _NEVER).astype(np.int32)  # -1 reads the last
    ends = np.append(starts[1:], len(chars)) - 1
    done = [_merge_long(table, order, a, b) for a, b in zip(starts, ends, strict=True) if b - a > LONG_WORD]
    left = np.flatnonzero(chars != 0)
    word = np.searchsorted(starts, left, side="right") - 1
    short = (ends - starts)[word] <= LONG_WORD
    left, word = left[short], word[short]
    right = left + 1
    finished = []
    while len(left):
        length = np.full(len(left), pieces.longest + 1)
        length[:-1] = np.where(word[1:] == word[:-1], right[1:] - left[:-1], pieces.longest + 1)
        rank = np.where(length <= pieces.longest, order[table[left, np.minimum(length, pieces.longest)]], _NEVER)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        size = np.diff(np.append(first, len(left)))
        best = np.minimum.reduceat(rank, first)
        hit = np.flatnonzero((rank == np.repeat(best, size)) & (rank != _NEVER))
        hit = hit[np.append(True, word[hit][1:] != word[hit][:-1])] if len(hit) else hit  # leftmost of equals
        right[hit] = right[hit + 1]
        keep = np.ones(len(left), bool)
        keep[hit + 1] = False
        over = np.repeat(best == _NEVER, size)
        finished.append((left[over], right[over]))
        keep &= ~over
        left, right, word = left[keep], right[keep], word[keep]
    done += finished
    left, right = (np.concatenate([d[k] for d in done]) for k in (0, 1)) if done else (left, left)
    sort = np.argsort(left)
    return left[sort], table[left[sort], np.minimum(right - left, pieces.longest)[sort]]


def _merge_long(table: np.ndarray, order: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for one long word, with its pairs in a heap."""
    after, before = {i: i + 1 for i in range(start, end)}, {i: i - 1 for i in range(start, end + 1)}
    heap: list[tuple[int, int, int, int]] = []

    def offer(a: int) -> None:
        b = after.get(a, end) if a >= start else end
        if b < end and after[b] - a < table.shape[1] and (rank := order[table[a, after[b] - a]]) != _NEVER:
            heapq.heappush(heap, (rank, a, b, after[b]))

    for i in range(start, end):
        offer(i)
    while heap:
        _, a, b, c = heapq.heappop(heap)
        if after.get(a) == b and after.get(b) == c:
            after[a], before[c] = c, a
            del after[b]
            offer(a)
            offer(before[a])
    left = np.array(sorted(after))
    return left, np.append(left[1:], end)


class Encoder:
    """Encodes batches of texts; keeps the ids of words it has met."""

    def __init__(self, model: str):
        self.pieces, self.memory = Pieces(model), WordMemory()
        self.flat, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """A list of ids per text; null for null."""
        data, bounds = text_bytes(pc.replace_substring(texts.cast(pa.large_string()), SPACE, " "))
        filled = np.flatnonzero(np.diff(bounds))
        data = np.insert(data, bounds[filled], 0x20)  # the model puts a blank before every text
        bounds = bounds + np.searchsorted(filled, np.arange(len(bounds)))
        blank = data == 0x20
        cut = blank.copy()
        cut[1:] &= ~blank[:-1]
        cut[bounds[filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        if not len(starts):
            empty = pa.ListArray.from_arrays(np.zeros(len(texts) + 1, np.int32), pa.array([], pa.int32()))
            return pc.if_else(pc.is_valid(texts), empty, None)
        hashes, first, which = np.unique(span_hashes(data, starts, ends, lower=False), return_index=True, return_inverse=True)
        new, fresh = self.memory.new(hashes)
        if fresh:
            self.flat, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self._learn(data, hashes[new], starts[first[new]], ends[first[new]])
        row = self.memory.find(hashes)[which]
        size = self.starts[row + 1] - self.starts[row]
        at = np.cumsum(size) - size
        ids = self.flat[np.arange(size.sum()) + np.repeat(self.starts[row] - at, size)]
        offsets = np.append(at, size.sum())[np.searchsorted(starts, bounds)].astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, pa.array(ids))
        return pc.if_else(pc.is_valid(texts), lists, None) if texts.null_count else lists

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        flat, sizes = [self.flat], []
        group = np.cumsum(ends - starts) // BATCH_CHARS
        for g in np.unique(group):
            mine = group == g
            chars, at = word_characters(data, starts[mine], ends[mine])
            chars = np.where(chars == 0x20, ord(SPACE), chars)
            left, ids = merge(self.pieces, chars, at)
            unknown = np.flatnonzero(ids < 0)
            if len(unknown):  # characters without a piece are written as bytes
                raw = [[self.pieces.bytes[b] for b in chr(c % NUL).encode()] for c in chars[left[unknown]]]
                extra = np.ones(len(ids), np.int64)
                extra[unknown] = [len(r) for r in raw]
                spread = np.repeat(ids, extra)
                spread[spread < 0] = [i for r in raw for i in r]
                left, ids = np.repeat(left, extra), spread
            flat.append(ids.astype(np.int32))
            sizes.append(np.diff(np.append(np.searchsorted(left, at), len(left))))
        if sizes:
            rows = len(self.starts) - 1 + np.arange(len(hashes))
            self.memory.add(hashes, rows)
            self.flat = np.concatenate(flat)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``n_pieces`` and ``piece_ids``.

    ``model`` is the path of a SentencePiece file of the BPE kind with byte fallback that every
    executor can read. Empty texts have no ids, null texts null ids; repeated rows stay. Other
    columns are ignored. A literal U+2581 in a text reads as a blank, as in the library.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in chunks(batches, size=1_000_000):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), encoder.encode(batch.column("text"))],
                                             names=["doc_id", "piece_ids"])

    coded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece_ids array<int>")
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids")


class Decoder:
    """Turns lists of ids back into texts."""

    def __init__(self, model: str):
        pieces = Pieces(model)
        as_bytes = [p.replace(SPACE, " ").encode() for p in pieces.texts]
        for value, i in pieces.bytes.items():
            as_bytes[i] = bytes([value])
        self.as_bytes = pa.array(as_bytes, pa.large_binary())

    def decode(self, lists: pa.ListArray) -> pa.Array:
        bounds = lists.offsets.to_numpy()
        found = self.as_bytes.take(lists.values.slice(bounds[0], bounds[-1] - bounds[0]))
        _, ends, data = found.buffers()
        at = np.frombuffer(ends, np.int64)[found.offset:][bounds - bounds[0]] if len(found) else np.zeros(len(bounds), np.int64)
        raw = data.to_pybytes() if len(found) else b""
        return pa.array([raw[a + 1:b].decode("utf-8", "replace") if there else None
                         for a, b, there in zip(at[:-1], at[1:], lists.is_valid().to_pylist(), strict=True)], pa.string())


def decode_texts(coded: DataFrame, model: str) -> DataFrame:
    """The texts (``doc_id``, ``text``) of encoded documents (``doc_id``, ``piece_ids``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), decoder.decode(part.column("piece_ids"))],
                                                 names=["doc_id", "text"])

    return coded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, text string")


def encode_and_restore(docs: DataFrame, model: str) -> DataFrame:
    """As ``encode_texts``, with ``restored``: whether the ids decode to the same text (null for a null text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in chunks(batches, size=1_000_000):
            ids = encoder.encode(batch.column("text"))
            same = pc.equal(decoder.decode(ids), batch.column("text").cast(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, same], names=["doc_id", "piece_ids", "restored"])

    coded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece_ids array<int>, restored boolean")
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "restored")
