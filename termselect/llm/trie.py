"""A double-array trie of phrases over hashed words, followed by many text positions at once."""

from __future__ import annotations

import numpy as np

# A word's number is read as two signs of so many bits, which keeps the children of a state close together.
SIGN_BITS = 10
SIGNS = 1 << SIGN_BITS
# States with more children look for their place one by one, the others all at once.
MANY = 8
TRIED_PLACES = 256


class Trie:
    """States of a set of phrases, given as rows of word hashes filled up with zeros.

    A state is a place in two arrays. The child of state s for the sign c stands at
    ``base[s] + c``, and ``parent`` there names s; any other value means that no phrase
    goes on that way. State 0 is the start. ``ends`` gives the row of the phrase that a
    state completes, or -1. There can be a million different words.
    """

    def __init__(self, phrases: np.ndarray):
        self.letters = np.unique(phrases[phrases != 0])
        if len(self.letters) > SIGNS * SIGNS:
            raise ValueError("too many words for one trie")
        numbers = np.searchsorted(self.letters, phrases)
        lengths = (phrases != 0).sum(axis=1)
        self._taken = np.zeros(4 * SIGNS, bool)
        self._taken[0] = True
        self._next: dict[int, int] = {}
        self._random = np.random.default_rng(0)
        state = np.zeros(len(phrases), np.int64)
        placed = []
        for depth in range(2 * phrases.shape[1]):
            going = lengths > depth // 2
            signs = numbers[going, depth // 2]
            signs = signs & SIGNS - 1 if depth % 2 else signs >> SIGN_BITS
            edges, back = np.unique(state[going] << SIGN_BITS | signs, return_inverse=True)
            origin, sign = edges >> SIGN_BITS, edges & SIGNS - 1
            place = self._place(origin, sign)
            placed.append((origin, sign, place))
            state[going] = place[back]
        size = len(self._taken) + 1  # the last place stays empty, as state 0 does
        self.base = np.zeros(size, np.int32)
        self.parent, self.ends = np.full((2, size), -1, np.int32)
        for origin, sign, place in placed:
            self.base[origin] = place - sign
            self.parent[place] = origin
        self.ends[state] = np.arange(len(phrases))
        del self._taken, self._next, self._random

    def _grow(self, size: int) -> None:
        """Make room for ``size`` places and some more."""
        if size > len(self._taken):
            self._taken = np.concatenate([self._taken, np.zeros(size - len(self._taken) * 7 // 8, bool)])

    def _place(self, origin: np.ndarray, sign: np.ndarray) -> np.ndarray:
        """A free place for each edge, those of one origin at the distances of their signs."""
        place = np.zeros(len(origin), np.int64)
        starts = np.flatnonzero(np.diff(origin, prepend=-1))
        counts = np.diff(starts, append=len(origin))
        distance = sign - np.repeat(sign[starts], counts)
        order = np.argsort(-counts, kind="stable")
        for start, count in zip(starts[order].tolist(), counts[order].tolist()):
            if count <= MANY:
                break
            edges = slice(start, start + count)
            place[edges] = self._fit(distance[edges]) + distance[edges]
            self._taken[place[edges]] = True
        most = MANY
        while most > 1:
            edges = np.flatnonzero(np.repeat((counts <= most) & (counts > most // 2), counts))
            place[edges] = self._scatter(origin[edges], distance[edges], most)
            most //= 2
        single = starts[counts == 1]
        self._grow(np.count_nonzero(self._taken) + len(single))
        place[single] = np.flatnonzero(~self._taken)[: len(single)]
        self._taken[place[single]] = True
        return place

    def _fit(self, distance: np.ndarray) -> int:
        """A place from which all distances lead to free places.

        States of about as many children go on searching where the last one found its
        place, so full stretches are not searched again; smaller ones fill the gaps.
        """
        like = len(distance).bit_length()
        at = self._next.get(like, 1)
        while True:
            self._grow(at + TRIED_PLACES + SIGNS)
            free = at + np.flatnonzero(~self._taken[at : at + TRIED_PLACES])
            fits = ~self._taken[free[:, None] + distance].any(axis=1)
            if fits.any():
                self._next[like] = int(free[fits.argmax()])
                return self._next[like]
            at += TRIED_PLACES

    def _scatter(self, origin: np.ndarray, distance: np.ndarray, most: int) -> np.ndarray:
        """Places for states of few children: all try one at random, those without a clash keep it."""
        place, left = np.zeros(len(origin), np.int64), np.arange(len(origin))
        while len(left):
            # So many free places that a fair share of the states succeeds at every try.
            self._grow((np.count_nonzero(self._taken) + len(left)) * (most + 2) // 3 + 2 * SIGNS)
            starts = np.flatnonzero(np.diff(origin[left], prepend=-1))
            counts = np.diff(starts, append=len(left))
            tried = np.repeat(self._random.integers(1, len(self._taken) - SIGNS, len(starts)), counts) + distance[left]
            state = np.repeat(np.arange(len(starts)), counts)
            owner = np.empty(len(self._taken), np.int32)
            owner[tried] = state
            free = np.logical_and.reduceat(~self._taken[tried] & (owner[tried] == state), starts)
            done = np.repeat(free, counts)
            place[left[done]] = tried[done]
            self._taken[tried[done]] = True
            left = left[~done]
        return place

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the trie, -1 for words of no phrase."""
        if not len(self.letters):
            return np.full(len(hashes), -1, np.int64)
        found = np.minimum(np.searchsorted(self.letters, hashes), len(self.letters) - 1)
        return np.where(self.letters[found] == hashes, found, -1)

    def _child(self, states: np.ndarray, signs: np.ndarray) -> np.ndarray:
        place = np.clip(self.base[states] + signs, 0, len(self.base) - 1)
        return np.where(self.parent[place] == states, place, -1)

    def step(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The state after one more word for every position, -1 where no phrase goes on."""
        found = np.full(len(states), -1, np.int64)
        on = np.flatnonzero(numbers >= 0)
        half = self._child(states[on], numbers[on] >> SIGN_BITS)
        on, half = on[half >= 0], half[half >= 0]
        found[on] = self._child(half, numbers[on] & SIGNS - 1)
        return found
