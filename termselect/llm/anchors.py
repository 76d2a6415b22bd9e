"""Content-chosen anchors in byte strings, by vectorised rolling hashes.

Among the ``GRAM``-byte strings inside each window of a text, the one with the smallest
hash is the window's anchor. Equal windows have the same anchor at the same offset,
wherever they stand, so only windows with equal anchors need to be compared.
"""

from __future__ import annotations

import numpy as np

from termselect.llm.hashing import mix

GRAM = 64
BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 24) - 1)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class RollingHash:
    """Hashes of any substring of a block from running sums of its bytes."""

    def __init__(self, size: int = BLOCK_BYTES + 4096):
        self._powers = np.full(size, _BASE, np.uint64)
        self._back = np.full(size, pow(int(_BASE), -1, 2**64), np.uint64)
        self._powers[0] = self._back[0] = 1
        np.cumprod(self._powers, out=self._powers)
        np.cumprod(self._back, out=self._back)

    def load(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def grams(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._back[:n])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima in blocks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def anchor_runs(hashes: RollingHash, data: np.ndarray, window: int, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in a block: first and last window start, anchor hash and hash of the run's text.

    ``inside`` marks the starts of windows that lie within one text.
    """
    hashes.load(data)
    grams = hashes.grams(GRAM)
    ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_min(ranked, window - GRAM + 1) & _PLACE).astype(np.int64)
    begins = np.ones(len(anchors), bool)
    begins[1:] = (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(begins & inside)
    ends_at = np.ones(len(anchors), bool)
    ends_at[:-1] = (anchors[1:] != anchors[:-1]) | ~inside[1:]
    ends = np.flatnonzero(ends_at & inside)
    own = anchors[starts]
    text = mix(hashes.of(starts, ends + window) + (own - starts).astype(np.uint64))
    return starts, ends, grams[own], text
