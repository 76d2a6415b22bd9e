"""Selection with merged spellings, against plain Python that tries every edit of every word."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from termselect.plans import jobs
from termselect.plans.spelling import misspellings

from . import model


def edits(word, letters):
    """All strings one edit away."""
    for i in range(len(word) + 1):
        head, tail = word[:i], word[i:]
        yield head + tail[1:]
        yield head + tail[1:2] + tail[:1] + tail[2:]
        for c in letters:
            yield head + c + tail
            yield head + c + tail[1:]


def corrections(n_w, standard):
    letters = {c for w, n in n_w.items() if n >= 20 for c in w}
    found = {}
    for word, n in n_w.items():
        if len(word) >= 5 and word not in standard:
            near = {w for w in edits(word, letters) if n_w.get(w, 0) >= 20 * n}
            if near:
                found[word] = min(near, key=lambda w: (-n_w[w], w))
    for word in found:
        while found[word] in found:
            found[word] = found[found[word]]
    return found


def test_each_kind_of_edit_and_chains(spark):
    # Made-up counts: each word below "battery" is one edit from it, but for the last ones.
    n_w = {"battery": 9000, "batery": 400, "batttery": 30, "bettery": 450, "abttery": 2, "battrey": 7, "baterya": 20, "batry": 1, "batte": 1, "there": 800, "theer": 3, "theré": 41}
    counts = spark.createDataFrame(list(n_w.items()), "word string, n long")
    standard = spark.createDataFrame([("theer",)], "word string")
    found = {r["word"]: r["right"] for r in misspellings(counts, standard).collect()}
    assert found == corrections(n_w, {"theer"})
    assert found == {w: "battery" for w in ("batery", "batttery", "bettery", "abttery", "battrey", "baterya", "batry")}
    assert misspellings(counts.limit(0), standard).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_spelling_merged_selection(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    reviews = pq.read_table(os.path.join(folder, "reviews.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(folder, "stopword_lines.parquet")).to_pylist()
    standard = model.stopword_set(r["line"] for r in lines if r["list_name"] == "standard")
    texts = [set(model.raw_tokens(r["review_text"])) - {""} for r in reviews]
    right = corrections(Counter(w for words in texts for w in words), standard)
    n_c, n_t, n_tc = Counter(), Counter(), Counter()
    for r, words in zip(reviews, texts):
        c = model.label(r["category"])
        terms = {t for t in (right.get(w, w) for w in words) if len(t) > 1 and t not in standard}
        n_c[c] += 1
        n_t.update(terms)
        n_tc.update((t, c) for t in terms)
    wanted = {key: rank for key, (_, rank) in model.top_k(model.exact_scores(len(reviews), n_c, n_t, n_tc)).items()}
    found = jobs.spelling_merged_selection(spark, folder).collect()
    assert {(r.category, r.term): r["rank"] for r in found} == wanted
    assert all(r.variants == sorted(w for w, t in right.items() if t == r.term) for r in found)
    assert not right.keys() & {r.term for r in found}
