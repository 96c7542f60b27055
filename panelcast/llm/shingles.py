"""Word and word-sequence hashes and MinHash sketches of texts, in NumPy over whole texts."""

from __future__ import annotations

import numpy as np

# Every byte gets a random 64-bit value; a sequence's hash is their polynomial in BASE, so
# the hash of any run of words follows from two prefix sums.
_RANDOM = np.random.default_rng(20240501)
BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
MINHASHES = 128
_MULTIPLIERS = (_RANDOM.integers(0, 2**32, MINHASHES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        size = max(n, 2 * len(_POWERS[0]), 65_536)
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[k] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS[0], _POWERS[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def runs(text: str | None, *lengths: int) -> list[np.ndarray]:
    """For each of ``lengths``, the hashes of all runs of so many consecutive words, in order.

    Words are separated by ASCII white space and A-Z count as a-z.  A text with fewer words
    has one run, all of them; null and blank texts have none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return [np.empty(0, np.uint64) for _ in lengths]
    data = np.frombuffer(b" ".join(words), np.uint8)
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    breaks = np.flatnonzero(data == 32)
    starts, ends = np.append(0, breaks + 1), np.append(breaks, len(data))
    found = []
    for n in (min(n, len(words)) for n in lengths):
        first, last = starts[: len(words) - n + 1], ends[n - 1:]
        found.append(mixed((sums[last] - sums[first]) * inverse[first]))
    return found


def shingle_set(text: str | None, n: int = 5) -> np.ndarray:
    """The distinct runs of ``n`` words, sorted."""
    found = np.sort(runs(text, n)[0])
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """MINHASHES minimum hashes of a non-empty set, as 32-bit integers."""
    least = np.full(MINHASHES, 0xFFFFFFFF, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (low[at:at + 4096, None] * _MULTIPLIERS).min(axis=0), out=least)
    return least
