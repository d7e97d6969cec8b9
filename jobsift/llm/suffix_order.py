"""Bounded-depth suffix sorting in two steps, shallow and deep, over whole arrays at a time."""

from __future__ import annotations

import numpy as np

from jobsift.llm.arrow_text import RangeHasher

#: Bytes that multikey quicksort compares before tries take over.
SHALLOW = 16


def order_strings(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings of ``length`` bytes at ``starts``, and whether each equals the one before it.

    Multikey quicksort orders by the first ``SHALLOW`` bytes, four at a time, and
    only sorts on where strings are still tied.  The rest are groups with long
    common prefixes, which blind tries order: a string of each group is its
    trunk, and every other string is placed by the depth where it branches off
    and its byte there.  Strings that branch off at one place form the next group.
    """
    n = len(starts)
    order, same = np.arange(n), np.zeros(n, bool)
    group = np.zeros(n, np.int64)  # place where the group of each place begins
    tied = order.copy() if n > 1 else order[:0]

    def split(key: np.ndarray, done: np.ndarray | None = None) -> np.ndarray:
        """Sort tied places by key (which begins with the group); places still tied after that."""
        sort = np.argsort(key, kind="stable")
        order[tied], key = order[tied][sort], key[sort]
        new = np.r_[True, key[1:] != key[:-1]]
        group[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        shared = ~(new & np.r_[new[1:], True])
        if done is not None:
            done = done[sort]
            same[tied[done & ~new]] = True
            shared &= ~done
        return tied[shared]

    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.int64)
    for depth in range(0, min(SHALLOW, length // 4 * 4), 4):
        if not len(tied):
            return order, same
        at = starts[order[tied]] + depth
        word = padded[at] << 24 | padded[at + 1] << 16 | padded[at + 2] << 8 | padded[at + 3]
        tied = split(group[tied] << 32 | word)

    hasher = RangeHasher(data) if len(tied) else None
    depth = min(SHALLOW, length // 4 * 4)
    while len(tied):
        own = starts[order[tied]]
        heads, sizes = np.unique(group[tied], return_counts=True)
        trunk = np.repeat(starts[order[heads + sizes // 2]], sizes)
        low, high = np.full(len(tied), depth), np.full(len(tied), length)
        while (open_ := low < high).any():  # longest common prefix with the trunk
            middle = (low + high + 1) // 2
            equal = hasher(own, own + middle) == hasher(trunk, trunk + middle)
            low, high = np.where(open_ & equal, middle, low), np.where(open_ & ~equal, middle - 1, high)
        whole = low == length
        byte, trunk_byte = padded[own + low], padded[trunk + low]
        # Below the trunk, strings that branch off sooner come first; above it, they come last.
        place = np.where(byte < trunk_byte, low, 2 * length - low) << 8 | byte
        place[whole] = length << 8
        tied = split(group[tied] << 24 | place, whole)
    return order, same
