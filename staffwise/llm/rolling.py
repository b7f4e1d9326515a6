"""Hashes of runs of consecutive words, for every position of a text at once.

Words are separated by space, tab, newline, vertical tab, form feed and carriage
return, and by nothing else. A run's hash depends on its words alone, not on the
white space between them or on where the run stands.
"""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, extended when a longer text arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base & _MASK, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Sums of the bytes of a text as terms of a polynomial, for each prefix."""
    _POWERS.reach(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * _POWERS.up[: len(raw)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``first`` up to ``last``, equal for equal bytes."""
    return _mix((sums[last] - sums[first]) * _POWERS.down[first])


class WordRuns:
    """The words of one text, with the hash of any run of them."""

    def __init__(self, text: str | None, fold_case: bool = False) -> None:
        raw = (text or "").encode("utf-8", "surrogatepass")
        self.words = (raw.lower() if fold_case else raw).split()
        self._sums = None

    def __len__(self) -> int:
        return len(self.words)

    def hashes(self, length: int) -> np.ndarray:
        """Hash of the run of ``length`` words from each position where one fits."""
        count = len(self.words) - length + 1
        if count <= 0:
            return np.empty(0, np.uint64)
        if self._sums is None:
            joined = np.frombuffer(b" ".join(self.words) + b" ", np.uint8)
            self._sums = prefix_sums(joined)
            self._ends = np.flatnonzero(joined == 32) + 1
            self._starts = np.concatenate(([0], self._ends[:-1]))
        return span_hashes(self._sums, self._starts[:count], self._ends[length - 1 :])
