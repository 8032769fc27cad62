"""Word and shingle hashes of Arrow text columns, computed over the column's bytes with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Hashes are 64-bit, depend on the bytes alone and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.Generator(np.random.PCG64(20240229))
_EXACT = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

_BASE = 0x9E3779B97F4A7C15 | 5
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    have = getattr(powers, "cached", None)
    if have is None or have.shape[1] < n:
        steps = np.ones((2, max(n, _PIECE + 1)), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        powers.cached = have = np.cumprod(steps, axis=1, dtype=np.uint64)
    return have[0, :n], have[1, :n]


@dataclass
class Texts:
    """Some rows of a text column: ``data`` holds their UTF-8 bytes, row ``i`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def text_blocks(column: pa.Array, target_bytes: int = 4 << 20) -> Iterator[Texts]:
    """The column in runs of rows of about ``target_bytes``; a null counts as an empty text, a longer row comes alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + target_bytes, "right")) - 1)
        to = min(to, len(column))
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """Words of ``Texts``: byte ranges and, for row ``i``, words ``rows[i]`` to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def find_words(texts: Texts) -> Words:
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    space = SPACE[data]
    begins = np.empty(len(data), bool)
    begins[0] = True
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    finishes = np.empty(len(data), bool)
    finishes[-1] = True
    finishes[:-1] = space[1:]
    finishes[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(begins & ~space)
    ends = np.flatnonzero(finishes & ~space) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def word_hashes(texts: Texts, words: Words, fold_case: bool = True) -> np.ndarray:
    """One hash a word; with ``fold_case``, A-Z count as a-z."""
    table = _FOLDED if fold_case else _EXACT
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        base = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, base + _PIECE, "right")))
        piece = texts.data[base : words.ends[to - 1]]
        up, down = powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * up[:-1], out=sums[1:])
        starts, ends = words.starts[at:to] - base, words.ends[at:to] - base
        out[at:to] = (sums[ends] - sums[starts]) * down[starts]
        at = to
    return mix(out)


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each row's runs.

    A row with fewer words gives none, or with ``short`` one for its whole sequence if it has a word.
    """
    counts = np.diff(rows)
    n = len(hashes)
    full = max(0, n - size + 1)
    sums = np.zeros(full, np.uint64)
    for k in range(size):
        sums += hashes[k : k + full] * _PLACE[k]
    fits = np.ones(n, bool)
    for k in range(1, size):  # the last words of a row start no full run
        last = rows[1:] - k
        fits[last[(last >= rows[:-1]) & (counts > 0)]] = False
    at = np.flatnonzero(fits[:full])
    out = mix(sums[at])
    per_row = np.maximum(counts - size + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(per_row)))
    if short and (few := np.flatnonzero((counts > 0) & (counts < size))).size:
        whole = np.zeros(len(few), np.uint64)
        for k in range(size - 1):
            has = counts[few] > k
            whole[has] += hashes[rows[few[has]] + k] * _PLACE[k]
        whole = mix(whole + counts[few].astype(np.uint64) * _PLACE[-1])
        out = np.insert(out, bounds[few], whole)
        per_row[few] = 1
        bounds = np.concatenate(([0], np.cumsum(per_row)))
    return out, bounds
