"""Term selection in which fixed phrases compete with single words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termselect.functions.tokens import long_enough, raw_tokens, without_stopwords
from termselect.operators.neighbours import associated_pairs, joined_phrases, outside_phrases, phrase_positions
from termselect.operators.selection import DEFAULT_K, top_terms
from termselect.operators.text import labeled_documents
from termselect.plans.materialize import broadcast_if_small, materialize
from termselect.plans.term_selection import score_documents


def select_terms_and_phrases(
    df: DataFrame,
    stopwords: list[str],
    text_col: str = "review_text",
    category_col: str = "category",
    k: int = DEFAULT_K,
    min_association: float = 0.01,
) -> DataFrame:
    """``category, term, chi2, rank`` of the best words and two-word phrases of each category.

    Neighbouring words form a phrase if their chi-square score is at least
    ``min_association`` of the number of pairs of neighbours. A word counts for a document
    only where it stands outside of phrases. The tokens are saved once, since finding the
    phrases and counting the terms both read them.
    """
    docs = labeled_documents(df, text_col, category_col)
    docs = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "category", raw_tokens("text").alias("tokens")))
    words = df.sparkSession.createDataFrame([(w,) for w in stopwords], "word string")
    phrases = associated_pairs(docs, words).where(F.col("chi2") >= min_association * F.col("n"))
    found = docs.join(phrase_positions(docs, broadcast_if_small(phrases), "row"), "row", "left")
    at = F.coalesce("at", F.array().cast("array<int>"))
    tokens = F.col("tokens")
    terms = F.concat(joined_phrases(tokens, at), without_stopwords(long_enough(outside_phrases(tokens, at)), stopwords))
    return top_terms(score_documents(found.select("category", terms.alias("terms")), tokens_col="terms"), k)
