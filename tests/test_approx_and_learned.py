"""Approximate counts stay within their bounds; the classifier beats guessing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from termselect.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_count_min_estimates_bound_the_true_frequency(spark, folder):
    exact = {r.term: r.n_t for r in jobs.document_frequency(spark, folder).collect()}
    est = {r.term: r.n_t_est for r in jobs.approx_document_frequency(spark, folder).collect()}
    n = jobs.corpus_size(spark, folder).first().n
    assert set(est) == set(exact)
    assert all(est[t] >= exact[t] for t in exact)
    within = sum(1 for t in exact if est[t] <= exact[t] + 0.001 * n)
    assert within >= 0.99 * len(exact)


def test_approx_vocabulary_size_within_five_percent(spark, folder):
    exact = {r.category: r.n_terms for r in jobs.vocabulary_size(spark, folder).collect()}
    est = {r.category: r.n_terms_est for r in jobs.approx_vocabulary_size(spark, folder).collect()}
    assert set(est) == set(exact)
    for cat, value in exact.items():
        assert abs(est[cat] - value) <= 0.05 * max(value, 1), cat


def test_approx_top_terms_mostly_agree_with_exact(spark, folder):
    exact = {(r.category, r.term) for r in jobs.top_terms_per_category(spark, folder).collect()}
    approx = {(r.category, r.term) for r in jobs.approx_top_terms(spark, folder).collect()}
    assert len(exact & approx) >= 0.9 * len(exact)


def test_classifier_beats_the_majority_class(spark, folder):
    row = jobs.category_classifier(spark, folder).first()
    sizes = jobs.category_sizes(spark, folder).agg(F.max("n_c").alias("m"), F.sum("n_c").alias("n")).first()
    assert row.n_train + row.n_test == sizes.n
    assert 0 < row.n_features <= 75 * 40
    assert row.accuracy > sizes.m / sizes.n


def test_sampled_selection_reads_a_sample(spark, folder):
    top = jobs.sampled_term_selection(spark, folder)
    assert top.filter(F.col("rank") > 75).count() == 0
    assert top.count() > 0
