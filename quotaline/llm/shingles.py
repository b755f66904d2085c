"""Word shingles of texts as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Odd, so it has an inverse; powers of it weigh the bytes of a word by their place.
BASE = 0x5851F42D4C957F2F
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time; a longer word is hashed whole all the same.
PIECE = 1_000_000

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_values = np.random.default_rng(0).integers(1, 2**63, 256, np.uint64)
_values[ord("A") : ord("Z") + 1] = _values[ord("a") : ord("z") + 1]
#: A random number for each byte, the same for upper and lower case.
VALUES = np.where(SPACE, np.uint64(0), _values)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def reordered(x: np.ndarray, order: int) -> np.ndarray:
    """Another permutation for each order; looks random if ``x`` does."""
    return x * np.uint64(BASE * (2 * order + 1) ** 9 % 2**64)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 2**64)))


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """The bytes in pieces that end between words."""
    start = 0
    while len(data) - start > PIECE:
        end = start + PIECE
        while end < len(data) and not (gap := SPACE[data[end : end + PIECE]]).any():
            end += PIECE
        end = min(len(data), end + int(gap.argmax()) if end < len(data) else end)
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of a UTF-8 text; A-Z are lower-cased, ASCII white space separates words."""
    found = []
    for data in _pieces(np.frombuffer(text, np.uint8)):
        gaps = np.ones(len(data) + 2, bool)
        gaps[1:-1] = SPACE[data]
        edges = np.flatnonzero(gaps[1:] != gaps[:-1])
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _powers(1 << max(16, len(data).bit_length()))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * power[: len(data)], out=sums[1:])
        found.append(scrambled((sums[ends] - sums[starts]) * inverse[starts]))
    return np.concatenate(found) if len(found) > 1 else found[0]


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct shingles of ``width`` words; fewer words make one shingle, no words none."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for i in range(width):
        shingles = (shingles + words[i : i + count]) * STEP
    shingles = np.sort(scrambled(shingles))
    fresh = np.ones(count, bool)
    np.not_equal(shingles[1:], shingles[:-1], out=fresh[1:])
    return shingles[fresh]
