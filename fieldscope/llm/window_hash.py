"""Hashes of any stretch of a sequence in constant time each."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 up to base ** (n - 1) modulo 2 ** 64; the longest run made so far is kept."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit numbers over all bits."""
    values = (values ^ values >> _SHIFT) * _MIX
    return values ^ values >> _SHIFT


class WindowHashes:
    """64-bit hashes of stretches of small numbers (bytes or code points), from sums over one pass."""

    def __init__(self, values: np.ndarray):
        terms = mixed(values.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._back = _powers_of(pow(_BASE, -1, 1 << 64), len(values) + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Equal stretches have equal hashes wherever they start."""
        return mixed((self._sums[starts + lengths] - self._sums[starts]) * self._back[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all stretches of one length."""
        n = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:n]) * self._back[:n])
