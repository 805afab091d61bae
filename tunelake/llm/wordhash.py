"""Words and word shingles of a text as 64-bit hashes, computed with numpy.

A word's hash is a polynomial over its bytes, taken from running sums over the
whole text, so the cost is a few array operations for each text and none for
each word.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = b" \t\n\x0b\x0c\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_lower = np.arange(256, dtype=np.uint64)
_lower[65:91] += 32
_lower += 1
_powers = np.ones((2, 1), dtype=np.uint64)


def byte_set(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


#: Which bytes part words: white space only, or punctuation too.
SPACED, PLAIN = byte_set(SPACES), byte_set(SPACES + PUNCTUATION)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        factors = np.full((2, max(n, 2 * _powers.shape[1])), BASE, dtype=np.uint64)
        factors[1] = INVERSE
        factors[:, 0] = 1
        _powers = np.multiply.accumulate(factors, axis=1)
    return _powers


def word_bounds(data: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte behind it."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~gaps[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(text: str, gaps: np.ndarray = SPACED) -> np.ndarray:
    """One hash for each word of ``text``, with A-Z read as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return hashes_between(data, *word_bounds(data, gaps))


def hashes_between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the bytes from each start to its end, with A-Z read as a-z."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_lower[data] * power[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = words[:n] + np.uint64(size)
    for i in range(1, size):
        total *= np.uint64(BASE)
        total += words[i : i + n]
    return mixed(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values of ``hashes``, in order."""
    found = np.sort(hashes)
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found
