"""Collocations against a count in plain Python; the trie against a set of phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from termselect.llm import phrases
from termselect.llm.phrases import collocation_report, collocations
from termselect.llm.trie import Trie


def plain_collocations(rows, least=30, covered=80, k=2000):
    """The report's rows, with every phrase of every piece counted in a dictionary."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(size)]))
    found = set()
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        hidden = {
            q[i : i + size]
            for q, longer in frequent.items()
            for size in range(2, len(q))
            for i in range(len(q) - size + 1)
            if 100 * longer >= covered * own[q[i : i + size]]
        }
        rows = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, left, right = min((2_000_000 * a // (own[p[:i]] + own[p[i:]]), i, own[p[:i]], own[p[i:]]) for i in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        found |= {(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:k], 1)}
    return found


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up texts of few words, with all marks, blanks and capitals, nulls and repeated rows.
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(["New ", "york\t", "É  ", "é ", "of ", ". ", "a,b ", "\x0b", "the "]) for _ in range(rng.randrange(60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("xx", "one"), *rows[:20]]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n long, w1 long").repartition(3)
    assert {tuple(r) for r in collocations(docs).collect()} == plain_collocations(rows)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 250)
    monkeypatch.setattr(phrases, "BLOCK_CHARS", 50)
    assert {tuple(r) for r in collocations(docs, least=5, k=1500).collect()} == plain_collocations(rows, least=5, k=1500)
    assert collocations(docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_equals_a_plain_count_of_the_documents(spark, data_dir, name):
    docs = spark.read.parquet(f"{data_dir}/{name}/documents.parquet").select("lang", "text").collect()
    found = collocation_report(spark, f"{data_dir}/{name}").collect()
    assert len(found) == len(set(found)) > 0
    assert {tuple(r) for r in found} == plain_collocations(docs)


def test_trie_holds_exactly_its_phrases():
    rng = np.random.default_rng(4)
    phrases = np.unique(rng.integers(1, 300, (3000, 3)), axis=0)
    phrases[rng.random(len(phrases)) < 0.3, 2] = 0
    phrases = np.unique(phrases, axis=0)
    trie = Trie(phrases)
    tried = np.concatenate([phrases, rng.integers(1, 310, (3000, 3))])
    states = np.zeros(len(tried), np.int64)
    wanted = {tuple(p[p != 0].tolist()): i for i, p in enumerate(phrases)}
    for length in range(1, 4):
        states = np.where(states >= 0, trie.step(states, trie.numbers(tried[:, length - 1])), -1)
        found = np.where(states >= 0, trie.ends[states], -1)
        assert found.tolist() == [wanted.get(tuple(p[:length].tolist()), -1) for p in tried]


def test_more_frequent_phrases_take_no_more_passes_over_the_text(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up texts whose 12 words make thousands of frequent phrases.
    docs = spark.createDataFrame([("en", " ".join(rng.choices("abcdefghijkl", range(1, 13), k=400))) for _ in range(60)], "lang string, text string")
    passes, follow = [], phrases._follow
    monkeypatch.setattr(phrases, "_follow", lambda *args: passes.append(1) or follow(*args))
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 300)
    found = {tuple(r) for r in collocations(docs, least=5, k=10).collect()}
    assert found == plain_collocations(docs.collect(), least=5, k=10)
    assert len(passes) == 1
