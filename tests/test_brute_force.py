"""Queries without a SQL statement, against brute-force Python on small tables."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from termselect.plans import jobs

from . import model


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    reviews = pq.read_table(os.path.join(folder, "reviews.parquet")).to_pylist()
    words = pq.read_table(os.path.join(folder, "stopword_lines.parquet")).to_pylist()
    stop = model.stopword_set(r["line"] for r in words if r["list_name"] == "standard")
    counts = model.counts(((model.label(r["category"]), r["review_text"]) for r in reviews), stop)
    return model.exact_scores(*counts), stop


def test_dictionary_size_budget(spark, folder, exact):
    scores, _ = exact
    ranks = model.top_k(scores, k=10**9)
    per_cat = {}
    for (c, t), (_, r) in ranks.items():
        per_cat[c] = max(per_cat.get(c, 0), r)
    big_k = max(per_cat.values(), default=0)
    for budget in (1000, 50):
        best = (0, 0)
        for k in range(0, big_k + 1):
            size = len({t for (c, t), (_, r) in ranks.items() if r <= k})
            if size <= budget:
                best = (k, size)
            else:
                break
        got = jobs.dictionary_size_budget(spark, folder, budget).first()
        assert (got.k, got.n_terms) == best, budget


def test_term_p_values(spark, folder, exact):
    scores, _ = exact
    got = {(r.category, r.term): (r.chi2, r.p_value) for r in jobs.term_p_values(spark, folder).collect()}
    assert set(got) == set(scores)
    for key, value in scores.items():
        chi2, p = got[key]
        want = math.erfc(math.sqrt(float(value) / 2.0))
        assert math.isclose(p, want, rel_tol=1e-12) or (want < 1e-300 and p < 1e-300)


def test_preview_reviews(spark, folder, exact):
    _, stop = exact
    lines = pq.read_table(os.path.join(folder, "review_lines.parquet")).to_pylist()
    lines.sort(key=lambda r: (r["file_name"], r["line_no"]))
    kept = []
    for r in lines:
        ok, _, cat, text = model.scan_line(r["line"])
        if ok:
            kept.append((r["line_id"], cat, model.terms(text, stop)))
    got = [(r.line_id, r.category, r.tokens) for r in jobs.preview_reviews(spark, folder).collect()]
    assert sorted(got) == sorted(kept[:3])
    assert jobs.preview_reviews(spark, folder, n=0).count() == 0
    assert jobs.preview_reviews(spark, folder, n=10**6).count() == len(kept)


def test_report_changes_compare_before_and_after(spark, folder):
    changes = jobs.report_changes(spark, folder).collect()
    after = {r.category: r.line for r in jobs.category_lines(spark, folder).collect()}
    for row in changes:
        assert row.change in ("added", "removed", "changed")
        assert row.before != row.after
        if row.category is not None and row.after is not None:
            assert after[row.category] == row.after
    dictionary = [r.line for r in jobs.full_report(spark, folder).orderBy("line_no").collect()][-1]
    for row in changes:
        if row.category is None and row.after is not None:
            assert row.after == dictionary
