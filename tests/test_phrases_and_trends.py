"""Phrases among the selected terms and terms on the rise, against plain Python."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termselect.operators.neighbours import joined_phrases, outside_phrases, phrase_positions
from termselect.plans import jobs
from termselect.plans.trends import rising_terms

from . import model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def reviews(folder):
    return pq.read_table(os.path.join(folder, "reviews.parquet")).to_pylist()


@pytest.fixture(scope="module")
def standard(folder):
    rows = pq.read_table(os.path.join(folder, "stopword_lines.parquet")).to_pylist()
    return model.stopword_set(r["line"] for r in rows if r["list_name"] == "standard")


def fixed_phrases(texts, standard):
    pairs = Counter(p for tokens in texts for p in zip(tokens, tokens[1:]))
    n, firsts, seconds = sum(pairs.values()), Counter(), Counter()
    for (a, b), v in pairs.items():
        firsts[a] += v
        seconds[b] += v
    found = set()
    for (a, b), v in pairs.items():
        x, y = firsts[a], seconds[b]
        if v >= 5 and n * v > x * y and min(len(a), len(b)) > 1 and not {a, b} & standard:
            if 100 * (n * v - x * y) ** 2 >= x * (n - x) * y * (n - y):
                found.add((a, b))
    return found


def read_with_phrases(tokens, phrases, standard):
    terms, i = set(), 0
    while i < len(tokens):
        if tuple(tokens[i : i + 2]) in phrases:
            terms.add(" ".join(tokens[i : i + 2]))
            i += 2
        else:
            if len(tokens[i]) > 1 and tokens[i] not in standard:
                terms.add(tokens[i])
            i += 1
    return terms


def test_phrase_term_selection(spark, folder, reviews, standard):
    texts = [model.raw_tokens(r["review_text"]) for r in reviews]
    phrases = fixed_phrases(texts, standard)
    n_c, n_t, n_tc = Counter(), Counter(), Counter()
    for r, tokens in zip(reviews, texts):
        c, terms = model.label(r["category"]), read_with_phrases(tokens, phrases, standard)
        n_c[c] += 1
        n_t.update(terms)
        n_tc.update((t, c) for t in terms)
    wanted = {key: rank for key, (_, rank) in model.top_k(model.exact_scores(len(reviews), n_c, n_t, n_tc)).items()}
    assert {(r.category, r.term): r["rank"] for r in jobs.phrase_term_selection(spark, folder).collect()} == wanted


def test_phrases_are_read_from_left_to_right(spark):
    phrases = {("aa", "bb"), ("bb", "cc"), ("xx", "xx")}
    texts = ["aa bb cc", "bb cc aa bb", "xx xx xx", "xx xx xx xx aa", "cc bb aa", "aa", "", "aa bb aa bb cc xx bb cc"]
    docs = spark.createDataFrame([(i, t.split()) for i, t in enumerate(texts)], "id int, tokens array<string>")
    places = phrase_positions(docs, spark.createDataFrame(list(phrases), "first string, second string"), "id")
    found = docs.join(places, "id", "left").withColumn("at", F.coalesce("at", F.array().cast("array<int>")))
    terms = F.concat(joined_phrases(F.col("tokens"), F.col("at")), outside_phrases(F.col("tokens"), F.col("at")))
    read = {r.id: set(r.terms) for r in found.select("id", terms.alias("terms")).collect()}
    assert read == {i: read_with_phrases(t.split(), phrases, set()) for i, t in enumerate(texts)}


def rising(documents):
    """documents: (category, month number, terms). Returns {(category, month, term): (n_month, score)}."""
    sizes, counts = Counter(), Counter()
    for c, m, terms in documents:
        sizes[c, m] += 1
        counts.update((c, m, t) for t in terms)
    found = {}
    for (c, m, t), own in counts.items():
        n, n_m = sum(sizes[c, m - i] for i in range(13)), sizes[c, m]
        n_t = sum(counts[c, m - i, t] for i in range(13))
        if own >= 5 and n > n_m and n * own > n_t * n_m:
            score = Fraction(n * (n * own - n_t * n_m) ** 2, n_t * (n - n_t) * n_m * (n - n_m))
            if score >= Fraction("10.83"):
                found[c, m, t] = (own, pytest.approx(float(score), rel=1e-12))
    return found


def as_found(df):
    return {(r.category, r.month.year * 12 + r.month.month - 1, r.term): (r.n_month, r.chi2) for r in df.collect() if r.month.day == 1}


def test_rising_terms(spark, folder, reviews, standard):
    def month(seconds):
        day = datetime.fromtimestamp(seconds, timezone.utc)
        return day.year * 12 + day.month - 1

    documents = [(model.label(r["category"]), month(r["unix_review_time"]), model.terms(r["review_text"], standard)) for r in reviews]
    assert as_found(jobs.rising_terms(spark, folder)) == rising(documents)


def test_a_sudden_fault_is_seen_once(spark):
    # Made-up reviews: "smoke" appears in March 2020; the first month has nothing to be compared with.
    rows = [("Toys", f"20{19 + m // 12}-{m % 12 + 1:02d}-15", "smoke" if m == 14 and i < 8 else "fine") for m in range(30) if m != 5 for i in range(20)]
    df = spark.createDataFrame(rows + [("Toys", None, "smoke")], "category string, day string, review_text string")
    found = as_found(rising_terms(df, F.col("day").cast("date")))
    documents = [(c, int(d[:4]) * 12 + int(d[5:7]) - 1, [t]) for c, d, t in rows]
    assert found == rising(documents) and set(found) == {("Toys", 2020 * 12 + 2, "smoke")}
