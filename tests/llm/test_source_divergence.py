"""Divergence of sources against a count in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from termselect.llm.quadtree import QuadTree, pair_sums
from termselect.llm.source_divergence import source_divergence, source_divergence_report

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string"


def plain_divergence(rows):
    """The report's rows, counted term by term and pair by pair."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        own = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(own.values(), Counter())

        def prices(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        everywhere, of = prices(whole), {s: prices(c) for s, c in own.items()}
        for source, p in of.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other) for other, q in of.items() if other != source]
            terms = [(-((p[t] - everywhere[t]) ** 2 // everywhere[t]), t.encode(), t) for t in kept if own[source][t] and p[t] > everywhere[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                found |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


# Made-up texts: marks, nulls, repeated rows, capitals beyond ASCII, sources without terms.
ROWS = [
    ("The cat. The dog", "en", "a"), ("the cat saw THE dog", "en", "a"), ("cat dog Éa", "en", "b"), ("cat cat cat cat the", "en", "b"),
    ("dog\ndog Éa", "en", None), ("Éa éa Éa", "en", "c"), (None, "en", "d"), ("", None, None), ("12 34", None, "a"),
    ("le chat", "fr", "a"), ("le chat", "fr", "a"), ("le chat", "fr", "a"), ("le", "fr", "zß"),
]


def test_divergence_equals_a_plain_count(spark):
    docs = spark.createDataFrame([(i, *row, 1, "x") for i, row in enumerate(ROWS)], SCHEMA).repartition(3)
    for block_terms in (4096, 2):
        assert {tuple(r) for r in source_divergence(docs, block_terms=block_terms).collect()} == plain_divergence(ROWS)
    assert source_divergence(docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_equals_a_plain_count_of_the_documents(spark, data_dir, name):
    docs = spark.read.parquet(f"{data_dir}/{name}/documents.parquet").select("text", "lang", "source").collect()
    found = source_divergence_report(spark, f"{data_dir}/{name}").collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_divergence(docs)


def test_tree_walk_equals_a_full_matrix():
    rng = np.random.default_rng(2)
    for height, width, share in ((1, 1, 0.5), (3, 200, 0.02), (40, 70, 0.05), (33, 17, 0.9), (5, 0, 0)):
        empty = rng.integers(1, 9, height)
        cells = np.repeat(empty[:, None], width, axis=1)
        rows, columns = np.nonzero(rng.random((height, width)) < share)
        prices = rng.integers(9, 10**9, len(rows))
        cells[rows, columns] = prices
        wanted = ((cells[:, None] - cells[None]) ** 2 // cells[None]).sum(axis=2)
        assert (pair_sums(QuadTree(rows, columns, prices, empty, width)) == wanted).all()
