"""Words of whole Arrow string batches, found and hashed with numpy.

A batch of texts is one run of UTF-8 bytes.  Word classes that are stated by
ASCII ranges (everything beyond ASCII counting as a letter) can be told from
single bytes, so word boundaries, word hashes and per-text counts come from
a few array operations over the bytes of many texts at once, without a
Python object per word.

Hashes are 64 bit.  Two different words or runs of words share one with
probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once.  The arrays derived from a piece take some
# 50 times as much memory.  A longer text is handled alone.
PIECE_BYTES = 1 << 18

_BYTE = np.arange(256)
# Letters, digits and everything beyond ASCII.
ALPHANUMERIC = ((_BYTE >= 0x80) | ((_BYTE >= 0x30) & (_BYTE <= 0x39))
                | ((_BYTE >= 0x41) & (_BYTE <= 0x5A)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)))
# Everything but blank, tab, line feed, vertical tab, form feed, carriage return.
NOT_BLANK = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_random = np.random.default_rng(20240229)
_EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]  # A-Z hash like a-z
_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, for at least `n` positions."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, PIECE_BYTES)
        table = np.empty((2, size), np.uint64)
        for row, base in zip(table, (_BASE, pow(_BASE, -1, 2**64))):
            row[0] = 1
            done = 1
            while done < size:
                step = min(done, size - done)
                row[done:done + step] = row[:step] * np.uint64(pow(base, done, 2**64))
                done += step
        _powers = table
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def runs_hashed(h: np.ndarray, k: int) -> np.ndarray:
    """Hash of the `k` consecutive entries from each position on (the last
    k - 1 positions have none)."""
    n = max(0, len(h) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out *= np.uint64(0xFF51AFD7ED558CCD)
        out += h[j:j + n]
    return mixed(out)


@dataclass
class Piece:
    """Some consecutive texts of a batch: their bytes and where each begins."""

    data: np.ndarray    # uint8
    bounds: np.ndarray  # int64, one more than there are texts

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def hashed(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """Hashes of byte ranges, whatever their position."""
        sums = self._folded_sums if fold_case else self._exact_sums
        return mixed((sums[ends] - sums[starts]) * _power_table(len(self.data) + 1)[1][starts])

    def _sums(self, table: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(table[self.data] * _power_table(len(self.data) + 1)[0][:len(self.data)],
                  out=sums[1:])
        return sums

    @cached_property
    def _exact_sums(self) -> np.ndarray:
        return self._sums(_EXACT)

    @cached_property
    def _folded_sums(self) -> np.ndarray:
        return self._sums(_FOLDED)

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked in `wanted` (one flag a byte)."""
        sums = np.zeros(len(wanted) + 1, np.int64)
        np.cumsum(wanted, out=sums[1:])
        return np.diff(sums[self.bounds])


@dataclass
class Words:
    """The words of a piece: byte ranges, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more than there are texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text (row of the piece) that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def whole_runs(self, k: int) -> np.ndarray:
        """Which runs of `k` words (by first word) lie within one text."""
        n = max(0, len(self.starts) - k + 1)
        return self.text_of[:n] == self.text_of[k - 1:k - 1 + n]


def pieces(texts: pa.Array) -> Iterator[Piece]:
    """The texts of a batch, in order, some at a time; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right") - 1
        last = min(max(last, row + 1), len(texts))
        yield Piece(data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


def words(piece: Piece, word_bytes: np.ndarray, fold_case: bool) -> Words:
    """The longest runs of `word_bytes` (a flag for each byte value) in each text.

    Numbers above 1 tell kinds of words apart: a run then has one kind."""
    inside = word_bytes[piece.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[piece.bounds] = True
    at = np.flatnonzero(edge)  # runs of one kind lie between neighbouring edges
    is_word = inside[at[:-1]] > 0 if len(at) > 1 else np.zeros(0, bool)
    starts, ends = at[:-1][is_word], at[1:][is_word]
    return Words(starts, ends, piece.hashed(starts, ends, fold_case),
                 np.searchsorted(starts, piece.bounds))
