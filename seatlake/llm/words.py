"""Hashing whole texts in numpy: words, word n-grams and byte windows.

Texts are handled as UTF-8 bytes in blocks of about ``BLOCK`` bytes, so memory
stays bounded by the longest text, not by the Arrow batch. Words are the runs
of bytes other than space and tab to carriage return, with A-Z lower-cased.

Every hash is a 64-bit polynomial over a fixed random table: equal words have
equal hashes in every task, and two different ones collide with probability
around 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_random = np.random.default_rng(20240607)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Keeps letters (every byte beyond ASCII counts as one), lower-cases A-Z and turns the rest into spaces.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: The same, keeping digits.
LETTERS_AND_DIGITS = bytes(b if chr(b).isdecimal() and b < 128 else LETTERS_ONLY[b] for b in range(256))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xC2B2AE3D27D4EB4F)
    values ^= values >> np.uint64(32)
    return values


@lru_cache(maxsize=4)
def powers(size: int, base: int = BASE) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``size``."""
    steps = np.full(size, base & _MASK, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _room(size: int) -> int:
    return max(2 * BLOCK, 1 << (size - 1).bit_length())


def blocks(texts: Sequence[bytes | None], block: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``block`` bytes together, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or b"") > block:
            yield start, i
            start, size = i, 0
        size += len(text or b"") + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block of texts, and where each text's words start (one entry more than texts)."""
    joined = b"\n".join([b"", *[text or b"" for text in texts], b""]).lower()
    data = np.frombuffer(joined, dtype=np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    sizes = np.fromiter((len(text or b"") + 1 for text in texts), dtype=np.int64, count=len(texts))
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]) + 1)
    room = _room(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(room)[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(room, pow(BASE, -1, 1 << 64))[starts]
    return mix(hashes), bounds


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; a shorter, non-empty sequence counts as one run."""
    if len(words) == 0:
        return words
    width = min(n, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + words[i : i + len(total)]
    return mix(total + np.uint64(width))
