"""Where the pieces of a public SentencePiece vocabulary occur in a batch of words.

The words stand in a row with gaps. Their suffixes are sorted, each piece finds its range of
occurrences by binary search, and the matches are laid out by position and length, ready for
algorithms that walk over segmentations.
"""

from __future__ import annotations

import os

import numpy as np
import sentencepiece

SPACE = "▁"  # how the vocabulary writes a blank
NUL = 0x110000


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The ordinary pieces of a model, ready to be searched in many batches."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.texts = [model.id_to_piece(i) for i in range(len(model))]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.texts) if model.is_byte(i)}
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
                   for i in range(len(model))]
        scores = np.array([model.get_score(i) for i in range(len(model))])
        self.order = np.unique(-scores, return_inverse=True)[1].astype(np.int32)  # 0: merged first
        ids = [i for i, odd in enumerate(special) if not odd]
        self.single = np.full(NUL + 1, -1, np.int32)
        for i in ids:
            if len(self.texts[i]) == 1:
                self.single[ord(self.texts[i])] = i
        self.ids = np.array([i for i in ids if len(self.texts[i]) > 1], np.int32)
        longer = [self.texts[i] for i in self.ids]
        self.lengths = np.array([len(p) for p in longer])
        self.longest = int(self.lengths.max(initial=1))
        self.letter = np.zeros(NUL + 1, np.int32)  # characters of longer pieces, from 1
        letters = sorted({ord(c) for p in longer for c in p})
        self.letter[letters] = np.arange(1, len(letters) + 1)
        self.codes = np.zeros((len(longer), self.longest), np.int64)
        for row, piece in enumerate(longer):
            self.codes[row, :len(piece)] = self.letter[[ord(c) for c in piece]]
        self.bits = int(len(letters)).bit_length()

    def matches(self, chars: np.ndarray) -> np.ndarray:
        """Table of piece ids by position and length (-1: none); character 0 is a gap."""
        n, width = len(chars), 63 // self.bits
        table = np.full((n, self.longest + 1), -1, np.int32)
        table[:, 1] = self.single[chars]
        text = np.zeros(n + 2 * self.longest + 2 * width, np.int64)
        text[:n] = self.letter[chars]
        key = np.zeros(n + width, np.int64)  # the first ``width`` characters of each suffix
        for k in range(width):
            key = (key << self.bits) | text[k:k + n + width]
        known, rank = np.unique(key, return_inverse=True)
        pair = rank[:n] * len(known) + rank[width:]
        suffixes = np.argsort(pair, kind="stable")
        pair = pair[suffixes]

        def block(start: int) -> tuple[np.ndarray, np.ndarray]:
            """Ranks that the pieces' characters from ``start`` may have: first, and end."""
            low = np.zeros(len(self.ids), np.int64)
            high = low.copy()
            for k in range(start, start + width):
                code = self.codes[:, k] if k < self.longest else 0
                low, high = (low << self.bits) | code, (high << self.bits) | np.where(
                    k < self.lengths, code, (1 << self.bits) - 1)
            return np.searchsorted(known, low), np.searchsorted(known, high, side="right")

        first, first_end = block(0)
        second, second_end = block(width)
        over = self.lengths > width
        low = np.searchsorted(pair, first * len(known) + np.where(over, second, 0))
        high = np.searchsorted(pair, np.where(over, first * len(known) + second_end, first_end * len(known)))
        count = np.where(first < first_end, np.maximum(high - low, 0), 0)
        piece = np.repeat(np.arange(len(count)), count)
        at = suffixes[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + low[piece]]
        for k in range(2 * width, self.longest):  # what two blocks don't cover
            same = (k >= self.lengths[piece]) | (text[at + k] == self.codes[piece, k])
            piece, at = piece[same], at[same]
        table[at, self.lengths[piece]] = self.ids[piece]
        return table


def word_characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the given words in a row, each followed by a 0, and where each word starts.

    A NUL character of the text itself is given as ``NUL``.
    """
    lengths = ends - starts + 1
    at = np.cumsum(lengths) - lengths
    index = np.arange(lengths.sum()) + np.repeat(starts - at, lengths)
    raw = data[np.minimum(index, len(data) - 1)]
    raw[at + lengths - 1] = 0
    chars = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    number = np.cumsum((raw & 0xC0) != 0x80) - 1
    gap = np.zeros(len(chars), bool)
    gap[number[at + lengths - 1]] = True
    return np.where((chars == 0) & ~gap, NUL, chars), number[at]


class WordMemory:
    """Values of words already worked out in this task, found by word hash; forgets all when full."""

    def __init__(self, most: int = 500_000):
        self.most, self.known, self.rows = most, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def new(self, hashes: np.ndarray) -> tuple[np.ndarray, bool]:
        """Which of the sorted distinct hashes are unknown, and whether to forget the rest first."""
        if len(self.known) + len(hashes) > self.most:
            self.known, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            return np.ones(len(hashes), bool), True
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        return (self.known[at] != hashes) if len(self.known) else np.ones(len(hashes), bool), False

    def add(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, self.rows = known[order], np.concatenate([self.rows, rows])[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        return self.rows[np.searchsorted(self.known, hashes)]
