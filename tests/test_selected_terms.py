"""Jobs that use or qualify the selected terms, against the plain-Python model."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termselect.operators.dictionary import number_terms
from termselect.plans import jobs
from termselect.plans.erasure import earlier_versions, erase_reviewers, load_corpus, save_corpus
from termselect.plans.features import load_features, save_features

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


@pytest.fixture(scope="module")
def documents(reviews, standard):
    """Every review with its label and terms."""
    return [(r, model.label(r["category"]), model.terms(r["review_text"], standard)) for r in reviews]


def selected(documents, stopwords=frozenset(), positive=False):
    """{(category, term): (score, rank)} of some of the documents."""
    counts = model.counts(((c, " ".join(t)) for _, c, t in documents), stopwords)
    scores = model.exact_scores(*counts)
    if positive:
        n, n_c, n_t, n_tc = counts
        scores = {(c, t): v for (c, t), v in scores.items() if n * n_tc[t, c] > n_t[t] * n_c[c]}
    return model.top_k(scores)


@pytest.fixture(scope="module")
def top(documents):
    return selected(documents)


def test_review_features(spark, folder, documents, top):
    numbers = {t: i for i, t in enumerate(sorted({t for _, t in top}))}
    wanted = [(r["review_id"], c, tuple(sorted(numbers[t] for t in terms if t in numbers))) for r, c, terms in documents]
    found = [(r.review_id, r.category, tuple(r.features)) for r in jobs.review_features(spark, folder).collect()]
    assert Counter(found) == Counter(wanted)


def test_features_are_published_with_their_dictionary(spark, scratch):
    # Made-up reviews; the second table is written to the same folder.
    rows = [("good toy", "Toys"), ("good book", "Books"), ("book", "Books"), (None, None)]
    df = spark.createDataFrame(rows, "review_text string, category string")
    features, terms = save_features(df, None, scratch)
    assert {r.term: r.number for r in terms.collect()} == {"book": 0, "good": 1, "toy": 2}
    assert sorted(r.features for r in features.collect()) == [[], [0], [0, 1], [1, 2]]
    save_features(df.where("category = 'Books'"), None, scratch)
    assert load_features(spark, scratch)[1].count() == 0  # one category only: nothing tells it apart
    with pytest.raises(FileNotFoundError):
        load_features(spark, f"{scratch}/other")


def test_terms_are_numbered_across_ranges(spark):
    words = sorted({f"{chr(97 + i % 26)}é{i * i}" for i in range(3000)} | {"\U0001f600", "￿"})
    terms = spark.createDataFrame([(w,) for w in words[::-1]] * 2, "term string").repartition(7)
    assert {r.term: r.number for r in number_terms(terms).collect()} == {w: i for i, w in enumerate(words)}


def counts_table(documents):
    n, n_c, n_t, n_tc = model.counts((c, " ".join(t)) for _, c, t in documents)
    rows = {("N", None, None): n} | {("C", None, c): v for c, v in n_c.items()}
    return rows | {("T", t, None): v for t, v in n_t.items()} | {("TC", t, c): v for (t, c), v in n_tc.items()}


def as_table(df):
    rows = df.collect()
    found = {(r.kind, r.term, r.category): r.n_docs for r in rows}
    assert len(found) == len(rows)
    return found


def test_reviewer_erasure(spark, folder, documents):
    staying = [d for d in documents if not d[0]["reviewer_id"].endswith("7")]
    assert as_table(jobs.reviewer_erasure(spark, folder)) == counts_table(staying)


def test_erasure_is_complete_and_repeatable(spark, folder, documents, standard, scratch):
    save_corpus(jobs.reviews(spark, folder), sorted(standard), scratch)
    before = as_table(load_corpus(spark, scratch)[1])
    nobody = spark.createDataFrame([("nobody",), (None,)], "reviewer_id string")
    assert as_table(erase_reviewers(spark, scratch, nobody, sorted(standard))) == before
    assert earlier_versions(spark, scratch) == []

    gone = {d[0]["reviewer_id"] for d in documents if d[0]["reviewer_id"] < "AM"}
    withdrawn = spark.createDataFrame([(g,) for g in gone], "reviewer_id string")
    left = [d for d in documents if d[0]["reviewer_id"] not in gone]
    for _ in range(2):
        assert as_table(erase_reviewers(spark, scratch, withdrawn, sorted(standard))) == counts_table(left)
    reviews, _, top = load_corpus(spark, scratch)
    assert Counter(r.review_id for r in reviews.collect()) == Counter(d[0]["review_id"] for d in left)
    assert {(r.category, r.term): r["rank"] for r in top.collect()} == {k: v[1] for k, v in selected(left).items()}
    assert len(earlier_versions(spark, scratch)) == 1

    everybody = jobs.reviews(spark, folder).select("reviewer_id")
    assert as_table(erase_reviewers(spark, scratch, everybody, sorted(standard))) == {("N", None, None): 0}


def test_collocations(spark, folder, reviews, standard):
    pairs = Counter()
    for r in reviews:
        tokens = model.raw_tokens(r["review_text"])
        pairs.update(zip(tokens, tokens[1:]))
    n, firsts, seconds = sum(pairs.values()), Counter(), Counter()
    for (a, b), v in pairs.items():
        firsts[a] += v
        seconds[b] += v
    wanted = {}
    for (a, b), v in pairs.items():
        x, y = firsts[a], seconds[b]
        if v >= 5 and n * v > x * y and min(len(a), len(b)) > 1 and not {a, b} & standard:
            wanted[a, b] = (v, float(Fraction(n * (n * v - x * y) ** 2, x * (n - x) * y * (n - y))))
    found = {(r.first, r.second): (r.n_pair, pytest.approx(r.chi2, rel=1e-12)) for r in jobs.collocations(spark, folder).collect()}
    assert wanted and wanted == found


def test_name_free_term_selection(spark, folder, documents):
    names = {w for r, _, _ in documents for w in model.raw_tokens(r["reviewer_name"])}
    wanted = {k: v[1] for k, v in selected(documents, names).items()}
    rows = jobs.name_free_term_selection(spark, folder).collect()
    assert {(r.category, r.term): r["rank"] for r in rows} == wanted
    assert not names & {r.term for r in rows}
    scores = {(r.category, r.term): r.chi2 for r in jobs.chi_square_scores(spark, folder).collect()}
    assert all(scores[r.category, r.term] == r.chi2 for r in rows)


def test_missing_category_suggestions(spark, folder, documents):
    without = {r["review_id"]: set(terms) for r, _, terms in documents if not (r["category"] or "").strip()}
    typical = defaultdict(set)
    for c, t in selected([d for d in documents if (d[0]["category"] or "").strip()], positive=True):
        typical[c].add(t)
    wanted = {}
    for review_id, terms in without.items():
        n, suggested = min(((-len(terms & own), c) for c, own in typical.items()), default=(0, None))
        wanted[review_id] = (suggested if n else None, -n)
    rows = jobs.missing_category_suggestions(spark, folder).collect()
    assert len(rows) == len(wanted) > 0
    assert {r.review_id: (r.suggested, r.n_matches) for r in rows} == wanted


def test_term_evidence(spark, folder, documents, top):
    best = {}
    for r, c, terms in documents:
        votes = (r["helpful"] or [0])[0] or 0
        for t in terms:
            if (c, t) in top:
                best[c, t] = min(best.get((c, t), (1, 0)), (-votes, r["review_id"]))
    wanted = {(c, t, top[c, t][1], review_id, -votes) for (c, t), (votes, review_id) in best.items()}
    assert {tuple(r) for r in jobs.term_evidence(spark, folder).collect()} == wanted


def test_selection_stability(spark, folder, documents, top):
    again = Counter()
    for fold in range(5):
        again.update(selected([d for d in documents if d[0]["review_id"] % 5 != fold]).keys())
    wanted = {(c, t, rank, again[c, t]) for (c, t), (_, rank) in top.items()}
    assert {tuple(r) for r in jobs.selection_stability(spark, folder).collect()} == wanted


def test_huge_corpus_selection(spark, folder, documents):
    w = 150_000_000_000 // len(documents)
    counts = model.counts((c, " ".join(t)) for _, c, t in documents)
    n, *rest = counts
    huge = model.exact_scores(n * w, *[Counter({k: v * w for k, v in c.items()}) for c in rest])
    found = {(r.category, r.term): (r.chi2, r["rank"]) for r in jobs.huge_corpus_selection(spark, folder).collect()}
    assert found == model.top_k(huge)
