"""64-bit hashes of any stretch of a byte sequence, computed for many stretches at once."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_values = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over all others, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _grown(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(1 << 16, 2 * n)
        for k, base in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


class Stretches:
    """Hashes of stretches of ``data`` (bytes, or 64-bit hashes of words); equal stretches have equal hashes."""

    def __init__(self, data: np.ndarray) -> None:
        values = _values[data] if data.dtype == np.uint8 else data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * _grown(len(data) + 1)[0][: len(data)], dtype=np.uint64, out=self.sums[1:])

    def of_length(self, n: int) -> np.ndarray:
        """The hash of every stretch of ``n`` elements, by start."""
        starts = max(0, len(self.sums) - n)
        return mix((self.sums[n:] - self.sums[:starts]) * _powers[1][:starts])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each stretch from a start up to, not including, its end."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts])
