"""Word hashes of whole texts, word shingles as sets of 64-bit hashes, and MinHash signatures."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(11)
BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
#: Odd factors, one for each word of a shingle.
MULTIPLIERS = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x5851F42D4C957F2B
INVERSE = pow(BASE, -1, 2**64)
#: Elements of the work table of one signature step, so that long texts use no more memory than short ones.
STEP = 1 << 17

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII characters but letters and digits; bytes of other characters count as letters.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit sums, so that similar sums get unrelated hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class WordHasher:
    """Hashes all words of a text at once: differences of a running polynomial sum over its bytes."""

    def __init__(self, separators: np.ndarray):
        self.separators = separators
        self._grow(1 << 12)

    def _grow(self, length: int) -> None:
        factors = np.full((2, length), [[BASE], [INVERSE]], np.uint64)
        factors[:, 0] = 1
        self.powers, self.inverses = np.multiply.accumulate(factors, axis=1)

    def __call__(self, text: bytes) -> np.ndarray:
        """One 64-bit hash per word, in text order; equal words have equal hashes."""
        data = np.frombuffer(text, np.uint8)
        if len(data) >= len(self.powers):
            self._grow(2 * len(data))
        outside = np.ones(len(data) + 2, bool)
        outside[1:-1] = self.separators[data]
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    Fewer words give one hash of the whole sequence, no words an empty set.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * MULTIPLIERS[k]
    return np.unique(mixed(total))


class MinHash:
    """MinHash signatures of shingle sets: ``length`` 32-bit minima."""

    def __init__(self, length: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.flips = random.integers(0, 2**32, (length, 1), dtype=np.uint32)
        self.factors = random.integers(0, 2**31, (length, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(len(self.flips), 2**32 - 1, np.uint32)
        step = max(1, STEP // len(self.flips))
        for start in range(0, len(short), step):
            table = (short[start:start + step] ^ self.flips) * self.factors
            np.minimum(lowest, table.min(axis=1), out=lowest)
        return lowest
