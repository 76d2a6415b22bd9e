"""Spark results against the plain-Python model on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from termselect.plans import jobs

from . import model

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    """The sf0.01 tables, and the small copy with nulls and repeats if present."""
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def reviews(folder):
    return pq.read_table(os.path.join(folder, "reviews.parquet")).to_pylist()


@pytest.fixture(scope="module")
def standard(folder):
    rows = pq.read_table(os.path.join(folder, "stopword_lines.parquet")).to_pylist()
    return model.stopword_set(r["line"] for r in rows if r["list_name"] == "standard")


@pytest.fixture(scope="module")
def model_counts(reviews, standard):
    return model.counts(((model.label(r["category"]), r["review_text"]) for r in reviews), standard)


def test_stopword_list(spark, folder, standard):
    got = {r.word for r in jobs.stopword_list(spark, folder).collect()}
    assert got == standard


def test_preprocess_reviews(spark, folder, reviews, standard):
    got = sorted((r.review_id, r.category, tuple(r.tokens)) for r in jobs.preprocess_reviews(spark, folder).collect())
    want = sorted(
        (r["review_id"], model.label(r["category"]), tuple(model.terms(r["review_text"], standard))) for r in reviews
    )
    assert got == want


def test_case_fold_text(spark, folder, reviews):
    got = sorted((r.review_id, r.text or "") for r in jobs.case_fold_text(spark, folder).collect())
    want = sorted((r["review_id"], model.fold(r["review_text"]) or "") for r in reviews)
    assert got == want


def test_count_families(spark, folder, model_counts):
    n, n_c, n_t, n_tc = model_counts
    want = {("N", None, None): n}
    want.update({("C", None, c): v for c, v in n_c.items()})
    want.update({("T", t, None): v for t, v in n_t.items()})
    want.update({("TC", t, c): v for (t, c), v in n_tc.items()})
    got = {(r.kind, r.term, r.category): r.n_docs for r in jobs.count_families(spark, folder).collect()}
    assert got == want


def test_scores_and_top_terms(spark, folder, model_counts):
    exact = model.exact_scores(*model_counts)
    got = {(r.category, r.term): r.chi2 for r in jobs.chi_square_scores(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert math.isclose(got[key], float(value), rel_tol=1e-12, abs_tol=1e-300)
    top = model.top_k(exact)
    got_top = {(r.category, r.term): (r.chi2, r.rank) for r in jobs.top_terms_per_category(spark, folder).collect()}
    assert {k: v[1] for k, v in got_top.items()} == {k: v[1] for k, v in top.items()}


def test_full_report(spark, folder, model_counts):
    top = model.top_k(model.exact_scores(*model_counts))
    got = [r.line for r in jobs.full_report(spark, folder).orderBy("line_no").collect()]
    assert got == model.report_lines(top)


def test_review_scan_and_quarantine(spark, folder):
    lines = pq.read_table(os.path.join(folder, "review_lines.parquet")).to_pylist()
    scanned = {r["line_id"]: model.scan_line(r["line"]) for r in lines}
    got = {r.line_id: (r.category, r.text) for r in jobs.review_scan(spark, folder).collect()}
    want = {k: (v[2], v[3]) for k, v in scanned.items() if v[0]}
    assert got == want
    reasons = {r.line_id: r.reason for r in jobs.review_quarantine(spark, folder).collect()}
    assert reasons == {k: v[1] for k, v in scanned.items() if not v[0]}
    kept_empty = {r.line_id: (r.category, r.text) for r in jobs.review_scan_keep_empty(spark, folder).collect()}
    want_empty = {}
    for r in lines:
        ok, _, cat, text = model.scan_line(r["line"], keep_empty=True)
        if ok:
            want_empty[r["line_id"]] = (cat, text)
    assert kept_empty == want_empty


def test_report_job_equals_model(spark, folder, standard):
    lines = pq.read_table(os.path.join(folder, "review_lines.parquet")).to_pylist()
    docs = [(v[2], v[3]) for v in (model.scan_line(r["line"]) for r in lines) if v[0]]
    top = model.top_k(model.exact_scores(*model.counts(docs, standard)))
    got = [r.line for r in jobs.term_selection_report(spark, folder).orderBy("line_no").collect()]
    assert got == model.report_lines(top)


def test_typed_review_table(spark, folder):
    lines = pq.read_table(os.path.join(folder, "review_lines.parquet")).to_pylist()
    want = {r["line_id"]: model.typed_record(r["line"]) for r in lines}
    want = {k: v for k, v in want.items() if v is not None}
    got = {r.line_id: r.asDict() for r in jobs.review_lines_to_table(spark, folder).collect()}
    assert set(got) == set(want)
    for line_id, expected in want.items():
        row = got[line_id]
        for key, value in expected.items():
            actual = row[key]
            if isinstance(value, float) and math.isnan(value):
                assert isinstance(actual, float) and math.isnan(actual), (line_id, key)
            else:
                assert actual == value, (line_id, key, actual, value)
