"""Word-aligned packing of non-negative integers (Simple-8b), for whole arrays at a time.

A 64-bit word has a selector in its top four bits that says how many values of
which width fill the other 60.  Selector 15 is the escape: the next word is one
raw 64-bit value.  Values are packed in frames of ``FRAME`` values that start on
a word of their own, so frames can be packed together and found by their offsets.
"""

from __future__ import annotations

import numpy as np

FRAME = 1024
#: Bits of each value by selector; 60 // width values fit in a word.
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 15
_MOST = 60 // WIDTHS[0]
#: By selector: values in a word, and bits from one to the next.
_CAPACITY = np.array([60 // w for w in WIDTHS] + [0, 1])
_SHIFT = np.array([*WIDTHS, 0, 0])


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) that hold the values, and the offset of each frame's first word plus the end."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    starts = np.arange(0, n, FRAME)
    # widest[i, j]: bits of the widest value in a window that begins at value j of frame i; zeros follow each frame
    widest = np.zeros((len(starts), FRAME + _MOST - 1), np.uint8)
    bits = np.zeros(len(starts) * FRAME, np.uint8)
    bits[:n] = np.frexp(values.astype(float))[1]  # may round up, never down
    widest[:, :FRAME] = bits.reshape(-1, FRAME)
    selector, window = np.full((len(starts), FRAME), ESCAPE, np.uint8), 1
    for k in range(len(WIDTHS) - 1, -1, -1):  # the most values that fit win
        more = 60 // WIDTHS[k] - window
        if more:
            widest, window = np.maximum(widest[:, :-more], widest[:, more:]), window + more
        np.copyto(selector, k, where=widest[:, :FRAME] <= WIDTHS[k])
    selector = selector.ravel()[:n]
    is_head = np.zeros(n, bool)
    at, end = starts, np.minimum(starts + FRAME, n)
    while len(at):  # every frame takes its next word in the same step
        is_head[at] = True
        at = at + _CAPACITY[selector[at]]
        inside = at < end
        at, end = at[inside], end[inside]
    head = np.flatnonzero(is_head)
    kind, count = selector[head], np.diff(head, append=n)
    escaped = kind == ESCAPE
    slot = np.arange(len(head)) + np.cumsum(escaped) - escaped
    shift = (np.arange(n) - np.repeat(head, count)) * np.repeat(_SHIFT[kind], count)
    filled = np.bitwise_or.reduceat(values << shift.astype(np.uint64), head)
    words = np.zeros(len(head) + int(escaped.sum()), np.uint64)
    words[slot] = kind.astype(np.uint64) << np.uint64(60) | np.where(escaped, np.uint64(0), filled)
    words[slot[escaped] + 1] = filled[escaped]
    sizes = np.bincount(head // FRAME) + np.bincount(head[escaped] // FRAME, minlength=len(starts))
    return words, np.r_[0, np.cumsum(sizes)]


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` turned into these words."""
    values = np.zeros(n, np.uint64)
    if not n:
        return values
    selector = (words >> np.uint64(60)).astype(np.int64)
    is_head = np.ones(len(words), bool)
    marked = np.flatnonzero(selector == ESCAPE)
    last = -2
    for at in marked.tolist():  # a raw value may itself look like an escape
        if at != last + 1:
            is_head[at + 1] = False
            last = at
    head = np.flatnonzero(is_head)
    kind = selector[head]
    capacity = _CAPACITY[kind]
    frame = np.searchsorted(offsets, head, side="right") - 1
    filled = np.cumsum(capacity) - capacity
    first_of_frame = np.searchsorted(head, offsets[:-1])
    start = frame * FRAME + filled - filled[first_of_frame][frame]
    end = np.minimum((frame + 1) * FRAME, n)
    for k, width in enumerate(WIDTHS):
        own = np.flatnonzero(kind == k)
        for i in range(60 // width if len(own) else 0):
            own = own[start[own] + i < end[own]]
            values[start[own] + i] = (words[head[own]] >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    raw = kind == ESCAPE
    values[start[raw]] = words[head[raw] + 1]
    return values
