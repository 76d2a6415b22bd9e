"""Accuracy by dictionary size: sizes and coverage against plain Python, accuracy against the largest category."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from termselect.plans import jobs

from . import model


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_accuracy_by_dictionary_size(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    lines = pq.read_table(os.path.join(folder, "stopword_lines.parquet")).to_pylist()
    standard = model.stopword_set(r["line"] for r in lines if r["list_name"] == "standard")
    train, test = [], []
    for r in pq.read_table(os.path.join(folder, "reviews.parquet")).to_pylist():
        if (r["category"] or "").strip():
            (train if r["review_id"] % 5 else test).append((r["category"].strip(), model.terms(r["review_text"], standard)))
    scores = model.exact_scores(*model.counts((c, " ".join(t)) for c, t in train))
    rows = jobs.accuracy_by_dictionary_size(spark, folder).collect()
    assert [r.k for r in rows] == [5, 25, 75, 200]
    for r in rows:
        words = {t for _, t in model.top_k(scores, r.k)}
        assert (r.n_terms, r.n_without) == (len(words), sum(words.isdisjoint(t) for _, t in test))
    largest = max(Counter(c for c, _ in test).values()) / len(test)
    assert rows[2].accuracy >= (1 + largest) / 2
