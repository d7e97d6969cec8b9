"""Weighted MinHash signatures by hashed darts (DartMinHash).

Over every element lies a strip as wide as the element's weight and endlessly
high.  Darts fall on the strips at random, one for each unit of area, at places
that depend on the element alone, so equal elements of two sets are hit by the
same darts.  A set throws only the lowest darts, about as many whatever its
size.  Each dart belongs to one coordinate, and a signature keeps the lowest dart
of each coordinate.  Two sets agree in a coordinate with a probability equal to
their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from jobsift.llm.arrow_text import mixed

_UNIT = 2.0**-53


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signature of each of ``n`` sets: heights of the lowest dart by coordinate.

    ``elements`` (hashes) with positive ``weights`` belong to the sets in
    ``owner``; an element occurs once in a set.  Rows of sets without elements
    are infinite.
    """
    lowest = np.full(n * size, np.inf)
    total = np.bincount(owner, weights, minlength=n)
    darts = np.full(n, size * (np.log(size) + 2))  # enough to hit every coordinate of most sets
    cells = np.ceil(weights).astype(np.int64)
    cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    seed = mixed(np.repeat(elements, cells) + mixed(cell.astype(np.uint64) + np.uint64(1)))
    owner = np.repeat(owner, cells)
    room = np.repeat(weights, cells) - cell  # under 1 in the last cell of a broken weight
    while len(seed):
        reach = darts[owner] / total[owner]
        height, seeds, owners, rooms = np.zeros(len(seed)), seed, owner, room
        throw = 0
        while len(seeds):
            throw += 1
            bits = mixed(seeds + np.uint64(throw * 0x9E3779B97F4A7C15 % 2**64))
            height = height - np.log(_uniform(bits))
            low = np.flatnonzero(height < reach)
            height, reach, seeds, owners, rooms, bits = (x[low] for x in (height, reach, seeds, owners, rooms, bits))
            place = mixed(bits + np.uint64(1))
            hit = _uniform(mixed(place)) < rooms
            coordinate = owners * size + (place % np.uint64(size)).astype(np.int64)
            np.minimum.at(lowest, coordinate[hit], height[hit])
        missed = np.isinf(lowest.reshape(n, size)).any(1)  # these sets throw again, twice as many
        again = missed[owner]
        seed, owner, room = seed[again], owner[again], room[again]
        darts *= 2
    return lowest.reshape(n, size)
