"""Random small corpora: Spark's selection equals the plain-Python model."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termselect import select_terms

from . import model

WORDS = ["ab", "cd", "Ef", "ß", "ΣΑ", "x", "a1b", "the", "ﬁne", "d-e"]
CATS = ["A", "b", " A ", "C:D"]

corpora = st.lists(
    st.tuples(st.sampled_from(CATS), st.lists(st.sampled_from(WORDS), max_size=6).map(" ".join)),
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=corpora, k=st.integers(min_value=1, max_value=4))
def test_selection_matches_model(spark, docs, k):
    rows = [(i, c, t) for i, (c, t) in enumerate(docs)]
    df = spark.createDataFrame(rows, "id long, category string, review_text string")
    got = {(r.category, r.term): r.rank for r in select_terms(df, stopwords=["the"], k=k).collect()}
    counts = model.counts(((model.label(c), t) for c, t in docs), {"the"})
    want = {key: rank for key, (_, rank) in model.top_k(model.exact_scores(*counts), k).items()}
    assert got == want
