"""Byte-pair encoding of many words at once, over the trie of their prefixes.

The encoding of a prefix depends only on its last token and on the encoding of
what stands before that token. So every prefix of the words is looked at once,
one letter of all words after the other, and only its last token is kept; an
encoding is read back by following the last tokens from the end of the word.

The tokens a prefix can end with come from an automaton over all tokens, longest
first. The right one is the longest that can stand beside the token before it.
"""

from __future__ import annotations

import numpy as np

# The last letter of every word; words hold no white space.
END = b"\n"
# Token pairs are remembered in so many places (as a power of two); a pair that needs a taken place replaces the older one.
PAIR_BITS = 20
# So few words are followed faster one by one; long words end up among them.
FEW_WORDS = 100


class Merges:
    """Tables of a vocabulary.

    ``tokens`` gives the bytes of each token by its id (``END`` is the last of those that
    end a word), ``merges`` the pairs of ids in order of priority, each with the id it makes.
    """

    def __init__(self, tokens: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right, made) in enumerate(merges):
            self._rank[left, right] = rank
            self._parts.setdefault(made, (left, right, rank))
        size = max(tokens) + 1
        self._length = np.array([len(tokens.get(i, b"")) for i in range(size)], np.int64)
        self._build({i: token for i, token in tokens.items() if END not in token[:-1] and self._survives(i)}, size)
        self._known = np.full(1 << PAIR_BITS, -1, np.int64)
        self._joins = np.zeros(1 << PAIR_BITS, bool)

    # ------------------------------------------------------- token pairs

    def _crossed(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether a merge of priority under ``before`` joins the end of one token to the start of the next.

        The pieces at the border are followed from the whole tokens down to
        single letters. A piece is there until the merge that swallows it; a
        merge across the border happens if it comes before both pieces are
        swallowed (of equal merges the leftmost goes first).
        """
        ends, until = [], before
        while True:
            ends.append((left, until))
            if left not in self._parts:
                break
            _, left, until = self._parts[left]
        until = before
        while True:
            for end, end_until in ends:
                rank = self._rank.get((end, right))
                if rank is not None and rank < end_until and rank <= until and rank < before:
                    return True
            if right not in self._parts:
                return False
            right, _, until = self._parts[right]

    def _survives(self, token: int) -> bool:
        """Whether a token's own letters are encoded as that token."""
        if token not in self._parts:
            return True
        left, right, rank = self._parts[token]
        return self._survives(left) and self._survives(right) and not self._crossed(left, right, rank)

    def _follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two tokens can stand side by side in an encoding."""
        pairs = left << 32 | right
        places = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        joins = self._joins[places]
        new = np.flatnonzero(self._known[places] != pairs)
        if len(new):
            asked, back = np.unique(pairs[new], return_inverse=True)
            answers = [not self._crossed(pair >> 32, pair & 0xFFFFFFFF) for pair in asked.tolist()]
            joins[new] = np.array(answers)[back]
            # Of pairs with the same place one is kept, with its own answer.
            self._known[places[new]] = pairs[new]
            kept = new[self._known[places[new]] == pairs[new]]
            self._joins[places[kept]] = joins[kept]
        return joins

    # --------------------------------------------------------- automaton

    def _build(self, tokens: dict[int, bytes], size: int) -> None:
        """States are the beginnings of tokens; each knows the longest token that it ends with."""
        edges: dict[int, int] = {}
        levels: list[list[tuple[int, int, int]]] = []
        ends: dict[int, int] = {}
        for i, token in tokens.items():
            state = 0
            for depth, letter in enumerate(token):
                edge = state << 8 | letter
                if edge not in edges:
                    edges[edge] = len(edges) + 1
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append((edges[edge], state, letter))
                state = edges[edge]
            ends[state] = i
        self._edges = np.array([*sorted(edges), np.iinfo(np.int64).max], np.int64)
        self._to = np.array([*(edges[edge] for edge in sorted(edges)), 0], np.int64)
        self._shorter_state = np.zeros(len(edges) + 1, np.int64)
        self._longest = np.full(len(edges) + 1, -1, np.int64)
        self._longest[list(ends)] = list(ends.values())
        self._next_token = np.full(size, -1, np.int64)
        for depth, level in enumerate(levels):
            states, parents, letters = np.array(level, np.int64).T
            if depth:
                self._shorter_state[states] = self._step(self._shorter_state[parents], letters)
            token, shorter = self._longest[states], self._longest[self._shorter_state[states]]
            self._next_token[token[token >= 0]] = shorter[token >= 0]
            self._longest[states] = np.where(token >= 0, token, shorter)

    def _step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The states after one more letter: the longest beginnings of tokens that the texts then end with."""
        found, left = np.zeros(len(states), np.int64), np.arange(len(states))
        while len(left):
            edges = states << 8 | letters
            at = np.searchsorted(self._edges, edges)
            hit = self._edges[at] == edges
            found[left[hit]] = self._to[at[hit]]
            on = ~hit & (states > 0)
            left, states, letters = left[on], self._shorter_state[states[on]], letters[on]
        return found

    # ------------------------------------------------------------- words

    def _last_tokens(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each letter of the sorted words, the token that the encoding up to there ends with."""
        last = np.zeros(len(data), np.int64)
        at, node, state = starts, np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        depth = 0
        while len(at) > FEW_WORDS:
            depth += 1
            letters = data[at].astype(np.int64)
            # Words that share their letters so far stand side by side, and the first one does the work.
            new = np.ones(len(at), bool)
            new[1:] = (letters[1:] != letters[:-1]) | (node[1:] != node[:-1])
            heads, node = np.flatnonzero(new), np.cumsum(new) - 1
            reached = self._step(state[heads], letters[heads])
            token = self._longest[reached]
            open_ = np.flatnonzero(self._length[token] < depth)
            while len(open_):
                tried = token[open_]
                if tried.min() < 0:
                    raise ValueError("the vocabulary has no encoding for a word")
                size = self._length[tried]
                part = size < depth
                fits = ~part
                fits[part] = self._follows(last[at[heads[open_[part]]] - size[part]], tried[part])
                open_ = open_[~fits]
                token[open_] = self._next_token[token[open_]]
            last[at] = token[node]
            on = letters != END[0]
            at, node, state = at[on] + 1, node[on], reached[node[on]]
        self._finish(data.tobytes(), last, (at - depth).tolist(), depth, state.tolist())
        return last

    def _finish(self, data: bytes, last: np.ndarray, starts: list[int], depth: int, states: list[int]) -> None:
        """Follow words to their ends one by one, from the state reached after ``depth`` letters."""
        reached: dict[int, tuple[int, list[tuple[int, int]]]] = {}
        joins: dict[tuple[int, int], bool] = {}
        for start, state in zip(starts, states):
            path = last[start : start + depth].tolist()
            for at in range(start + depth, data.index(END, start) + 1):
                edge = state << 8 | data[at]
                if edge not in reached:
                    to = int(self._step(np.array([state]), np.array([data[at]]))[0])
                    reached[edge] = to, self._endings(to)
                state, endings = reached[edge]
                for token, size in endings:
                    if size > len(path):
                        break
                    pair = path[-size], token
                    if pair not in joins:
                        joins[pair] = not self._crossed(*pair)
                    if joins[pair]:
                        break
                else:
                    raise ValueError("the vocabulary has no encoding for a word")
                path.append(token)
            last[start : start + len(path)] = path

    def _endings(self, state: int) -> list[tuple[int, int]]:
        """The tokens that a state ends with, longest first, each with its length."""
        found, token = [], int(self._longest[state])
        while token >= 0:
            found.append((token, int(self._length[token])))
            token = int(self._next_token[token])
        return found

    def encode(self, words: list[str]) -> list[bytes]:
        """Packed token ids (little-endian unsigned 32-bit) of sorted distinct words."""
        if not words:
            return []
        end = END.decode()
        data = np.frombuffer((end.join(words) + end).encode(), np.uint8)
        ends = np.flatnonzero(data == END[0])
        starts = np.concatenate([[0], ends[:-1] + 1])
        last = self._last_tokens(data, starts)
        # A token is written where its last letter stands, so the ids of a word come in order.
        used = np.zeros(len(data), bool)
        at, first = ends, starts
        while len(at):
            used[at] = True
            at = at - self._length[last[at]]
            on = at >= first
            at, first = at[on], first[on]
        packed = last[used].astype("<u4").tobytes()
        stops = (4 * np.cumsum(used)[ends]).tolist()
        return [packed[start:stop] for start, stop in zip([0, *stops], stops)]
