"""Scores and their order at document counts far beyond 64-bit products."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from termselect.functions.chisq import chi_square_col, rank_key
from termselect.operators.scoring import over_represented
from termselect.operators.selection import category_pair_overlap
from termselect.sources.review_lines import scan_reviews
from termselect.sources.stopwords import stopword_values


@pytest.mark.parametrize("n", [10**4, 10**9, 10**10, 15 * 10**10])
def test_scores_and_ranks_equal_exact_fractions(spark, n):
    rng = random.Random(n)
    n_c = n // 3
    rows = []
    for _ in range(150):
        n_t = rng.choice([rng.randrange(1, n), rng.randrange(1, 1000), n - 1])
        rows.append((rng.randrange(max(0, n_t + n_c - n), min(n_t, n_c) + 1), n_t, n_c, n))
    rows += [(n // 6, n // 2, n_c, n), (n_c, n_c, n_c, n), (0, n - n_c, n_c, n)]
    df = spark.createDataFrame(rows, "n_tc long, n_t long, n_c long, n long")
    found = df.select("*", chi_square_col("n_tc", "n_t", "n_c", "n").alias("chi2"), rank_key("n_tc", "n_t", "n_c", "n").alias("k")).collect()
    for r in found:
        delta = r.n * r.n_tc - r.n_t * r.n_c
        exact = Fraction(delta**2, r.n_t * (r.n - r.n_t))
        assert abs(r.chi2 - float(exact * r.n / (r.n_c * (r.n - r.n_c)))) <= 1e-12 * r.chi2
        digits = int(r.k.whole) * 10**45 + r.k.frac * 10**30 + int(r.k.frac2)
        assert digits == exact * 10**45 // 1
    more = {(r.n_tc, r.n_t) for r in over_represented(df).collect()}
    assert more == {(a, b) for a, b, _, _ in rows if n * a > b * n_c}


def test_long_lists_are_taken_whole(spark):
    words = spark.range(100_001).selectExpr("concat('w', id) as word")
    assert len(stopword_values(words)) == 100_001
    # One category more than sixteen times a thousand pairs: all pairs are there.
    top = spark.range(1_001).selectExpr("concat('c', id) as category", "concat('t', id % 7) as term")
    assert category_pair_overlap(top).count() == 1_001 * 1_000 // 2


def test_strings_that_start_with_a_digit_are_kept(spark):
    # Made-up lines with repeated and nested members.
    lines = ['{"reviewText":5,"reviewText":"5 stars"}', '{"category":7,"category":"3D"}', '{"category":"3D","meta":{"category":5}}', '{"category":1e-05}']
    found = scan_reviews(spark.createDataFrame(list(enumerate(lines)), "id int, line string")).orderBy("id").collect()
    assert found[0]["text"] == "5 stars"
    assert [r["category"] for r in found[1:]] == ["3D", "3D", "1e-05"]
