"""Simple-8b coding: many small integers in each 64-bit word.

A word's top 4 bits are its selector: it says how many integers of how many bits
the other 60 hold. An integer of more than 60 bits is an escape: its word has the
selector 15 and the place of the integer in a list of escapes beside the words.
Every word can be read by itself, so decoding works on whole arrays.
"""

from __future__ import annotations

import numpy as np

#: (integers in a word, bits of each), by selector.
LAYOUTS = (
    (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7),
    (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)
ESCAPE = 15
_COUNTS = np.array([n for n, _ in LAYOUTS] + [0, 1], dtype=np.int64)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers -> (words, escapes), both unsigned 64-bit."""
    v = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(v)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    # the narrowest layout for each integer; zeros fill the last word
    widest = np.zeros(n + LAYOUTS[0][0], dtype=np.uint8)
    top = int(v.max())
    narrow = v.astype(np.min_scalar_type(top))  # compared several times faster
    for _, bits in LAYOUTS:
        if top >> bits:
            widest[:n] += narrow >= narrow.dtype.type(1 << bits)
    selector = np.full(n, ESCAPE, dtype=np.uint8)
    reach = 1  # widest[i] covers so many integers from i on
    for s in range(len(LAYOUTS) - 1, -1, -1):
        more = LAYOUTS[s][0] - reach
        if more:
            widest = np.maximum(widest[:-more], widest[more:])
            reach += more
        selector[widest[:n] <= s] = s
    step = _COUNTS[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.append(v, np.zeros(60, np.uint64))
    for s in np.unique(chosen):
        if s == ESCAPE:
            continue
        count, bits = LAYOUTS[s]
        of = np.flatnonzero(chosen == s)
        first = starts[of]
        packed = words[of]
        for k in range(count):
            packed |= padded[first + k] << np.uint64(k * bits)
        words[of] = packed
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, v[starts[escaped]]


def decode(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` integers of these words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selector]
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    starts = ends - counts
    for s in np.unique(selector):
        of = np.flatnonzero(selector == s)
        if s == ESCAPE:
            out[starts[of]] = escapes[(words[of] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        count, bits = LAYOUTS[s]
        mask = np.uint64((1 << bits) - 1)
        for k in range(count):
            out[starts[of] + k] = words[of] >> np.uint64(k * bits) & mask
    return out[:n]
