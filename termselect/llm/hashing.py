"""Vectorised 64-bit hashes of the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes hashed at a time; each takes about forty bytes of working memory.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole of an unsigned 64-bit number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _letter_values(fold_case: bool) -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    if fold_case:
        letters[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(letters + np.uint64(1))


class WordHasher:
    """Hashes of words (runs of bytes other than ASCII white space), A-Z folded if asked for.

    A word's hash is a polynomial in its bytes, taken as the difference of two
    running sums, so all words of a block are hashed by a few array operations.
    """

    def __init__(self, fold_case: bool = False):
        self._values = _letter_values(fold_case)
        self._grow(BLOCK_BYTES)

    def _grow(self, size: int) -> None:
        self._powers = np.full(size + 1, _BASE, np.uint64)
        self._back = np.full(size + 1, pow(_BASE, -1, 2**64), np.uint64)
        self._powers[0] = self._back[0] = 1
        np.cumprod(self._powers, out=self._powers)
        np.cumprod(self._back, out=self._back)

    def _block(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self._powers):
            self._grow(len(data))
        space = np.ones(len(data) + 2, bool)
        space[1:-1] = _SPACES[data]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._back[starts])

    def words(self, text: str) -> np.ndarray:
        """Hashes of the words of one text, in order."""
        data = np.frombuffer(text.encode(), np.uint8)
        found, start = [], 0
        while start < len(data):
            end = min(start + BLOCK_BYTES, len(data))
            while end < len(data) and not _SPACES[data[end]]:  # a word stays in one block
                end += 1
            found.append(self._block(data[start:end]))
            start = end
        return found[0] if len(found) == 1 else np.concatenate([np.zeros(0, np.uint64), *found])

    def texts(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Hashes of the words of each text; short texts are hashed together."""
        part: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if size + 4 * len(text) > BLOCK_BYTES:
                yield from self._together(part)
                part, size = [], 0
            if 4 * len(text) > BLOCK_BYTES:
                yield self.words(text)
            else:
                part.append(text)
                size += 4 * len(text) + 1
        yield from self._together(part)

    def _together(self, part: list[str]) -> Iterator[np.ndarray]:
        if not part:
            return
        raw = [text.encode() for text in part]
        data = np.frombuffer(b"\n".join(raw), np.uint8)
        hashes = self._block(data)
        space = np.ones(len(data) + 1, bool)
        space[1:] = _SPACES[data]
        before = np.concatenate([[0], np.cumsum(space[:-1] & ~space[1:])])  # words begun before each byte
        cuts = np.cumsum([len(r) + 1 for r in raw])[:-1]
        yield from np.split(hashes, before[cuts - 1])
