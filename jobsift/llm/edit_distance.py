"""Edit distance within a limit for many pairs of byte strings at once."""

from __future__ import annotations

import numpy as np


def _padded(strings: list[bytes], width: int, before: int, fill: int) -> np.ndarray:
    """The strings as rows, with ``before`` fill values in front and fill values up to the width behind."""
    lengths = np.array([len(x) for x in strings])
    rows = np.full((len(strings), before + width), fill, np.int16)
    inside = np.arange(width) < lengths[:, None]
    rows[:, before:][inside] = np.frombuffer(b"".join(strings), np.uint8)
    return rows


def distances(left: list[bytes], right: list[bytes], limit: int) -> np.ndarray:
    """Edit distance of each pair, or ``limit`` + 1 where it is larger; ``limit`` is at most 31.

    Bit-parallel search with errors, in the band of diagonals within ``limit`` of
    the main one.  After j bytes of ``right``, bit k of the word for d errors says
    whether the first j - limit + k bytes of ``left`` are within d edits of them.
    """
    a = np.array([len(x) for x in left], np.int64)
    b = np.array([len(x) for x in right], np.int64)
    out = np.full(len(left), limit + 1)
    near = np.flatnonzero(np.abs(a - b) <= limit)
    if not len(near):
        return out
    a, b = a[near], b[near]
    width, steps = 2 * limit + 1, int(b.max())
    rows = _padded([left[i] for i in near], max(int(a.max()), steps) + width, limit, -1)
    columns = _padded([right[i] for i in near], steps, 0, -2)
    mask, one = np.uint64((1 << width) - 1), np.uint64(1)
    within = [np.full(len(near), ((1 << d + 1) - 1) << limit, np.uint64) & mask for d in range(limit + 1)]
    last = (a - b + limit).astype(np.uint64)
    for j in range(steps + 1):
        ended = np.flatnonzero(b == j)
        for d in range(limit, -1, -1) if len(ended) else ():
            out[near[ended[within[d][ended] >> last[ended] & one == one]]] = d
        if j == steps:
            return out
        equal = np.zeros(len(near), np.uint64)
        for k in range(width):
            equal |= (rows[:, j + k] == columns[:, j]).astype(np.uint64) << np.uint64(k)
        before = fewer = None
        for d in range(limit + 1):
            now = within[d] & equal
            if d:
                now |= before | before >> one | fewer << one & mask
            before, fewer, within[d] = within[d], now, now
