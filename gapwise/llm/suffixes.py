"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Induction scans the array in order and writes only behind the scan, so slots are taken in batches that end
before the first slot a batch itself writes; each batch is a few array operations.
"""

from __future__ import annotations

import numpy as np

from gapwise.llm.words import mix, powers


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one behind it; the last symbol is the smallest of all."""
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[1:] > text[:-1], True)[change]
    return np.repeat(rises, np.diff(np.concatenate(([-1], change))))


def ranks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stable order by symbol, each one's rank among equal ones, and the distinct symbols with their counts."""
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(starts, len(ordered)))
    return order, np.arange(len(ordered)) - np.repeat(starts, counts), ordered[starts], counts


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from ``seeds``, the leftmost smaller ones in order."""
    n, ends = len(text), np.cumsum(sizes)
    array = np.full(n, -1, np.int64)
    order, rank, symbols, counts = ranks(text[seeds])
    array[np.repeat(ends[symbols] - counts, counts) + rank] = seeds[order]
    for forward in (True, False):
        bucket = ends - sizes if forward else ends.copy()
        at, step = 0, 256
        while at < n:
            to = min(n, at + step)
            while True:
                slots = array[at:to] if forward else array[n - to : n - at][::-1]
                before = slots[slots > 0] - 1
                before = before[small[before] != forward]
                if not len(before):
                    break
                order, rank, symbols, counts = ranks(text[before])
                base = np.repeat(bucket[symbols], counts)
                places = base + rank if forward else base - 1 - rank
                nearest = int(places.min()) if forward else n - 1 - int(places.max())
                if nearest >= to:
                    array[places] = before[order]
                    bucket[symbols] += counts if forward else -counts
                    break
                to = nearest
            step = min(1 << 16, 2 * (to - at) + 64)
            at = to
    return array


def suffix_array(text: np.ndarray, symbols: int | None = None) -> np.ndarray:
    """Starts of all suffixes in order.  ``text`` holds small integers and ends with its only 0."""
    if len(text) < 3:
        return np.arange(len(text))[::-1].copy()
    text = text.astype(np.uint16 if text.max() < 1 << 16 else np.int32)  # short integers are sorted by radix
    small = smaller_than_next(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    sizes = np.bincount(text, minlength=symbols or 0)
    found = induce(text, small, leftmost, sizes)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ordered = found[is_leftmost[found]]

    sums, down = prefix_hashes(text)
    ends = np.minimum(np.append(leftmost[1:], len(text) - 1) + 1, len(text))
    content = np.empty(len(text), np.uint64)
    content[leftmost] = mix((sums[ends] - sums[leftmost]) * down[leftmost] + (ends - leftmost).astype(np.uint64))
    names = np.empty(len(text), np.int64)
    names[ordered] = np.cumsum(np.concatenate(([0], (content[ordered[1:]] != content[ordered[:-1]]).astype(np.int64))))
    if names[ordered[-1]] + 1 < len(leftmost):
        ordered = leftmost[suffix_array(names[leftmost], int(names[ordered[-1]]) + 1)]
    return induce(text, small, ordered, sizes)


def prefix_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums whose differences, scaled by the second array, are hashes of the text between two places."""
    up, down = powers(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return sums, down


def common_prefixes(text: np.ndarray, array: np.ndarray, most: int, begins: np.ndarray | None = None) -> np.ndarray:
    """For each place in the text, how much its suffix shares with the one before it in order, up to about ``most``.

    Where the symbols before both are equal, the value is one less than the place before has, so only the other
    places, and those in ``begins``, are compared, by hashes of halving lengths.  Values are exact up to ``most``
    less the distance from the last place compared; with a begin every ``most`` places, a part's are whole.
    """
    n = len(text)
    above = np.full(n, -1, np.int64)
    above[array[1:]] = array[:-1]
    fresh = (above <= 0) | (np.arange(n) == 0)
    rest = np.flatnonzero(~fresh)
    fresh[rest] = text[rest - 1] != text[above[rest] - 1]
    fresh[np.minimum(np.flatnonzero(above < 0) + 1, n - 1)] = True
    if begins is not None:
        fresh[begins] = True
    at = np.flatnonzero(fresh)
    sums, down = prefix_hashes(text)
    length = np.zeros(len(at), np.int64)
    paired = above[at] >= 0
    for power in reversed(range(most.bit_length())):
        a, b = at + length, above[at] + length
        end_a, end_b = a + (1 << power), b + (1 << power)
        fits = np.flatnonzero(paired & (end_a <= n) & (end_b <= n))
        same = (sums[end_a[fits]] - sums[a[fits]]) * down[a[fits]] == (sums[end_b[fits]] - sums[b[fits]]) * down[b[fits]]
        length[fits[same]] += 1 << power
    since = np.repeat(np.arange(len(at)), np.diff(np.append(at, n)))
    return np.maximum(length[since] - (np.arange(n) - at[since]), 0)
