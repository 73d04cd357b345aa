"""Shingle sets of texts as hashes, and the keys by which similar sets find each other.

A similarity is a whole percentage p: two sets link if 100 * |both| >= p * |either|.

Small sets enumerate subsets: sets of a and b shingles link exactly if they share a
subset of ``shared(a, b, p)`` shingles, so the subsets of that size are their keys.

Large sets stand in inverted lists of single shingles. Two linked sets differ in so
few shingles that, in any order common to all sets, their first ``list_length``
shingles overlap. The order puts rare shingles first, so a passage that many
documents share makes no long list. How common a shingle is comes from a table of
counts of fixed size; its errors change the order, never the links found.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
#: Bits of a shingle's hash that choose its counter.
COUNTER_BITS = 20
SKETCH_BITS = 1024
#: What one shingle costs, against a key, when a candidate from a list is fetched and checked.
_CHECK = 2


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers."""
    h = (h ^ (h >> _SHIFT)) * _B
    h = (h ^ (h >> _SHIFT)) * _B
    return h ^ (h >> _SHIFT)


#: A character's value in word hashes, by UTF-8 byte: A-Z count as a-z, and white space as 0.
_VALUES = np.arange(1, 257, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_VALUES[[9, 10, 11, 12, 13, 32]] = 0


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of a base and of its inverse modulo 2 ** 64."""
    bases = int(_B), pow(int(_B), -1, 2**64)
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]), dtype=np.uint64) for b in bases)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each white-space separated word, from running sums over the whole text."""
    values = _VALUES[np.frombuffer(text, np.uint8)]
    inside = np.zeros(len(values) + 2, np.int8)
    inside[1:-1] = values != 0
    edges = np.flatnonzero(np.diff(inside))
    powers, inverses = _powers(1 << max(16, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], dtype=np.uint64, out=sums[1:])
    return (sums[edges[1::2]] - sums[edges[::2]]) * inverses[edges[::2]]


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of so many words of a UTF-8 text; A-Z count as a-z.

    A text with fewer words has its whole sequence as its one shingle; without
    words the set is empty.
    """
    h = mixed(word_hashes(text or b""))
    if not len(h):
        return h
    k = min(words, len(h))
    n = len(h) - k + 1
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = mixed(out * _A + h[i : i + n])
    return np.unique(out)


def parities(s: np.ndarray, bits: int) -> np.ndarray:
    """For each of so many places, whether an odd number of the set's shingles fall there, as 64-bit integers.

    Two sets differ in at least as many shingles as these bits do. ``bits`` is a power of
    two; the xor of a sketch's halves is the sketch of half the length.
    """
    odd = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fine_bits(n: int) -> int:
    """Length of the second sketch of a set of n shingles; 0 where the first one tells enough."""
    return 0 if n <= 2 * SKETCH_BITS else 1 << (n.bit_length() - 1)


def set_id(s: np.ndarray) -> int:
    """A signed 64-bit name for a set's content."""
    return int(np.uint64(xxh3_64_intdigest(s.tobytes())).astype(np.int64))


def counters(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles of these sets fall to each counter."""
    at = np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)
    return np.bincount(at.astype(np.int64), minlength=1 << COUNTER_BITS)


def magnitude(counts: np.ndarray) -> np.ndarray:
    """Counts by powers of two: what the order of shingles needs of them."""
    return np.ceil(np.log2(counts + 1.0)).astype(np.uint8)


def shared(a: int, b: int, p: int) -> int:
    """Fewest common shingles with which sets of a and b shingles link."""
    return -(-p * (a + b) // (100 + p))


def partners(n: int, p: int) -> range:
    """Sizes of the sets that a set of n shingles can link with."""
    return range(-(-p * n // 100), 100 * n // p + 1)


def list_length(n: int, p: int) -> int:
    """In how many lists a set of n shingles stands."""
    return n - -(-p * n // 100) + 1


@lru_cache(maxsize=None)
def boundary(p: int) -> int:
    """Largest size up to which subsets cost less than lists and the checks they need."""
    n = 1
    while sum(comb(n, shared(n, m, p)) for m in partners(n, p)) <= list_length(n, p) * (1 + _CHECK * n):
        n += 1
    return n - 1


def keys(s: np.ndarray, p: int, common: np.ndarray) -> np.ndarray:
    """Keys of a set; any two linked sets of different content have one in common."""
    n, most = len(s), boundary(p)
    out = []
    if n <= most:
        scrambled = mixed(s)
        total = scrambled.sum(dtype=np.uint64)
        for m in partners(n, p):
            if m > most:
                break
            pair = np.uint64(min(n, m) << 20 | max(n, m))
            left_out = np.array(list(combinations(range(n), n - shared(n, m, p))), np.int64)
            out.append((total - scrambled[left_out].sum(axis=1, dtype=np.uint64)) * _A + pair)
    subsets = mixed(np.concatenate(out)) if out else np.empty(0, np.uint64)
    if partners(n, p)[-1] <= most:
        return subsets
    by_rarity = np.argsort(common[(s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], kind="stable")
    return np.concatenate([subsets, s[by_rarity[: list_length(n, p)]]])
