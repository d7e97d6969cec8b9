"""Vantage-point trees over 64-bit fingerprints under the Hamming distance.

A node holds a vantage point and a cut: fingerprints at most ``cut`` bits away from the
point go near, the others far.  If two fingerprints differ in at most ``r`` bits, their
distances to any point differ by at most ``r`` (triangle inequality), so a search around a
fingerprint skips the side that lies more than ``r`` beyond the cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: A tree is a leaf (its number) or (vantage point, cut, near tree, far tree).
Tree = int | tuple

_LEAF = 96
_FEWEST = 16


def distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def _split(prints: np.ndarray) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage point, the cut that halves the fingerprints best, and which are near; None if none splits them."""
    for point in (prints[0], prints[-1], ~prints[0]):
        away = distances(prints, point)
        middle = int(np.median(away))
        cut = min((middle - 1, middle), key=lambda c: abs(2 * int((away <= c).sum()) - len(prints)))
        near = away <= cut
        if near.any() and not near.all():
            return point, cut, near
    return None


def fit_tree(sample: np.ndarray, depth: int) -> tuple[Tree, int]:
    """Tree of up to ``2**depth`` leaves, numbered from the nearest on, each with about as many of the sample; and their number."""
    leaves = 0

    def grow(prints: np.ndarray, levels: int) -> Tree:
        nonlocal leaves
        split = _split(prints) if levels and len(prints) >= _FEWEST else None
        if split is None:
            leaves += 1
            return leaves - 1
        point, cut, near = split
        return point, cut, grow(prints[near], levels - 1), grow(prints[~near], levels - 1)

    return grow(sample, depth), leaves


def overlapped(tree: Tree, prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per leaf, the positions of the fingerprints that must be there, and which of them live there.

    Every fingerprint lives in one leaf.  It also visits later leaves that the ball of
    ``radius`` bits around it touches, so that any two fingerprints that close meet exactly once.
    """

    def send(node: Tree, at: np.ndarray, lives: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if not len(at):
            return
        if not isinstance(node, tuple):
            yield node, at, lives
            return
        point, cut, near, far = node
        away = distances(prints[at], point).astype(np.int64)
        inside = away <= cut
        goes = inside | (~lives & (away <= cut + radius))
        yield from send(near, at[goes], (lives & inside)[goes])
        goes = away > cut - radius
        yield from send(far, at[goes], (lives & ~inside)[goes])

    yield from send(tree, np.arange(len(prints)), np.ones(len(prints), bool))


def close_pairs(prints: np.ndarray, lives: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of differing fingerprints at most ``radius`` bits apart, one of which lives here, in parts."""
    tasks = [(np.flatnonzero(lives), np.arange(len(prints)))]
    while tasks:
        homes, seekers = tasks.pop()
        split = _split(prints[homes]) if len(homes) > _LEAF else None
        if split is None:
            step = max(1, (1 << 20) // max(1, len(homes)))
            for start in range(0, len(seekers), step):
                some = seekers[start : start + step]
                seeker, home = np.nonzero(distances(prints[some][:, None], prints[homes][None, :]) <= radius)
                differ = some[seeker] != homes[home]
                yield some[seeker[differ]], homes[home[differ]]
            continue
        point, cut, near = split
        away = distances(prints[seekers], point).astype(np.int64)
        tasks.append((homes[near], seekers[away <= cut + radius]))
        tasks.append((homes[~near], seekers[away > cut - radius]))
