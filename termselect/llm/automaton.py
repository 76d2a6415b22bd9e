"""Probabilistic automata learned from examples by merging states.

The examples form a prefix tree whose states count how often each kind of character
follows and how often an example ends there. States whose counts are compatible by a
Hoeffding bound, all the way down, are merged, so the automaton generalises from the
examples to their format.
"""

from __future__ import annotations

import math
import string
from collections import Counter

# Kinds of characters, with the number of characters of each kind.
KINDS = {"digit": string.digits, "hex": "abcdef", "lower": string.ascii_lowercase[6:], "HEX": "ABCDEF", "UPPER": string.ascii_uppercase[6:]}
KIND_OF = {c: kind for kind, chars in KINDS.items() for c in chars}
SIZE = {kind: len(chars) for kind, chars in KINDS.items()} | {"mark": 6}
END = "end"


def kinds(value: str) -> list[str]:
    """The kind of each character of a value, then its end."""
    return [*(KIND_OF.get(c, "mark") for c in value), END]


class FormatAutomaton:
    """Format of a list of examples: ``score`` tells how well a value fits it.

    ``certainty`` is the risk of keeping two equal states apart. The work grows with
    the number of characters in the examples, which the caller bounds.
    """

    def __init__(self, examples: list[str], risk: float = 0.05):
        self._bound = math.sqrt(0.5 * math.log(2 / risk))
        self.seen: list[Counter] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for kind in kinds(example):
                self.seen[state][kind] += 1
                if kind != END:
                    if kind not in self.next[state]:
                        self.next[state][kind] = len(self.next)
                        self.next.append({})
                        self.seen.append(Counter())
                    state = self.next[state][kind]
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them have compatible counts."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            x, y = self.seen[a], self.seen[b]
            n, m = x.total(), y.total()
            if not n or not m:
                continue
            most = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if most < 1:
                if any(abs(x[k] / n - y[k] / m) > most for k in x | y):
                    return False
                pairs += [(self.next[a][k], to) for k, to in self.next[b].items() if k in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to another state, merging what follows alike."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a].update(self.seen[b])
            for kind, to in self.next[b].items():
                if kind in self.next[a]:
                    pairs.append((self.next[a][kind], to))
                else:
                    self.next[a][kind] = to

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            settled = set(kept)
            border = [(-self.seen[to].total(), state, kind, to) for state in kept for kind, to in self.next[state].items() if to not in settled]
            if not border:
                break
            _, state, kind, to = min(border)
            same = next((k for k in kept if self._alike(k, to)), None)
            if same is None:
                kept.append(to)
            else:
                self.next[state][kind] = same
                self._fold(same, to)
        number = {state: i for i, state in enumerate(kept)}
        self.seen = [self.seen[state] for state in kept]
        self.next = [{kind: number[to] for kind, to in self.next[state].items()} for state in kept]

    def score(self, value: str) -> float:
        """Mean log2 likelihood of the value's characters; what was never seen keeps a small chance."""
        state, total = 0, 0.0
        path = kinds(value)
        for kind in path:
            seen = self.seen[state]
            chance = (seen[kind] + 0.01) / (seen.total() + 0.01 * (len(SIZE) + 1))
            total += math.log2(chance / SIZE.get(kind, 1))
            state = self.next[state].get(kind, 0)
        return total / len(path)
