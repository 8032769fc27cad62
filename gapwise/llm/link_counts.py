"""How many sets of its group each shingle set links with, for sets that are compared with all others of the group.

The overlaps of all sets in a cell are counted at once, as the product of a matrix of sets and shingles with its
transpose.  Shingles that the same sets hold are one column with a weight, so that near copies need few columns.
"""

from __future__ import annotations

import numpy as np

from gapwise.llm.words import mix

COLUMNS = 1024
FEW_HOLDERS = 16
FEW_SETS = 64
PAIRS = 1 << 22


def weighted_columns(owners: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The holders of all distinct columns with two or more, column after column; where each begins, its length and weight."""
    order = np.argsort(shingles, kind="stable")
    owners, shingles = owners[order], shingles[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    held = np.diff(np.append(starts, len(owners)))
    names = np.add.reduceat(mix(owners.astype(np.uint64) + np.uint64(1)), starts)
    starts, held, names = starts[held > 1], held[held > 1], names[held > 1]
    _, first, weights = np.unique(names, return_index=True, return_counts=True)
    return owners, starts[first], held[first], weights


def overlaps(owners: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shingles in common of each set in ``left`` with each in ``right``; ``owners`` are the sets that hold ``shingles``."""
    out = np.zeros((len(left), len(right)))
    owners, starts, held, weights = weighted_columns(owners, shingles)
    n = int(max(left.max(), right.max())) + 1
    row, column = np.full(n, -1), np.full(n, -1)
    row[left], column[right] = np.arange(len(left)), np.arange(len(right))
    few = held <= (FEW_HOLDERS if n > FEW_SETS else 0)
    for size in np.unique(held[few]).tolist():
        same = np.flatnonzero(few & (held == size))
        step = PAIRS // size**2
        for at in range(0, len(same), step):
            some = same[at : at + step]
            holders = owners[starts[some, None] + np.arange(size)]
            a, b = np.broadcast_arrays(row[holders][:, :, None], column[holders][:, None, :])
            meet = (a >= 0) & (b >= 0)
            np.add.at(out.reshape(-1), a[meet] * len(right) + b[meet], np.broadcast_to(weights[some, None, None], a.shape)[meet].astype(float))
    many = np.flatnonzero(~few)
    for at in range(0, len(many), COLUMNS):
        some = many[at : at + COLUMNS]
        place = np.repeat(np.arange(len(some)), held[some])
        within = np.arange(len(place)) - np.repeat(np.cumsum(held[some]) - held[some], held[some])
        marks = np.zeros((n, len(some)))
        marks[owners[starts[some][place] + within], place] = 1
        out += (marks[left] * weights[some]) @ marks[right].T
    return out


def count_links(owners: np.ndarray, shingles: np.ndarray, sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a cell the number of others with a Jaccard similarity of ``percent`` or more.

    Sets of side 0 meet all others; sets of side 1 meet those of side 2 only.
    """
    sizes = np.bincount(owners, minlength=len(sides))
    left, right = np.flatnonzero(sides != 2), np.flatnonzero(sides != 1)
    links = np.zeros(len(sides), np.int64)
    if len(left) and len(right):
        shared = overlaps(owners, shingles, left, right)
        linked = 100 * shared >= percent * (sizes[left, None] + sizes[None, right] - shared)
        linked &= left[:, None] != right[None, :]
        links[left] += linked.sum(axis=1)
        if sides.any():
            links[right] += linked.sum(axis=0)
    return links
