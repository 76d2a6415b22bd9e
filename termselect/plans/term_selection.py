"""End-to-end chi-square term selection on any DataFrame.

Given a text column and a class column, find the k terms that best tell each
class apart:

1. label and text per document (stripped label, null text as empty);
2. the document's distinct terms (fold, split, drop short tokens and
   stopwords), exploded with one null marker row per document;
3. document counts per (term, category), combined map-side; marker rows give
   the category sizes, so the text is read once;
4. the pair counts are materialised to the checkpoint folder; the term's
   document frequency is their sum by term, joined back (marker rows get the
   corpus size);
5. category totals broadcast to the observed pairs, chi-square score;
6. top k per category by exact score, then term.

The physical plan has one scan, a shuffle by (term, category) after partial
aggregation, a join by term with the term sums (broadcast when measured
small, skew-split otherwise), a broadcast of one row per category (counted
first) and a shuffle by category after a partial per-task top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termselect.operators.counts import marked_pair_counts
from termselect.operators.scoring import attach_term_totals, chi_square, join_corpus_totals
from termselect.operators.selection import DEFAULT_K, top_terms
from termselect.operators.text import labeled_documents
from termselect.plans.materialize import materialize


def counted_pairs(
    docs: DataFrame, stopwords: list[str] | None = None, by: list[str] | None = None, tokens_col: str | None = None
) -> DataFrame:
    """Materialised ``by..., term, category, n_docs`` (marker rows included).

    Documents carry their text in ``text``, or their terms in ``tokens_col``.
    """
    return materialize(marked_pair_counts(docs, stopwords, "text", by or [], tokens_col))


def without_words(counted: DataFrame, words: DataFrame) -> DataFrame:
    """Counted pairs without those of the words in a table (column ``word``) of any length.

    A term's counts don't depend on other terms, so stopwords can be taken out of the
    counts instead of the text: the table is compared with the distinct pairs, not with
    every token of the corpus. Marker rows stay.
    """
    return counted.join(words.select(F.col("word").alias("term")), "term", "left_anti").select(counted.columns)


def split_counted(counted: DataFrame, by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(observed pairs ``term, category, n_tc, n_t``, totals ``category, n_c, n``).

    ``counted`` is the materialised marker pair table. ``n_t`` is the sum of
    a term's pair counts, joined back on the term; the totals are the marker
    rows (one per category) with the corpus size of their group.
    """
    by = by or []
    pairs = counted.filter(F.col("term").isNotNull()).select(*by, "term", "category", F.col("n_docs").alias("n_tc"))
    observed = attach_term_totals(pairs, by)
    sizes = counted.filter(F.col("term").isNull()).select(*by, "category", F.col("n_docs").alias("n_c"))
    if by:
        corpus = sizes.groupBy(*by).agg(F.sum("n_c").alias("n"))
        totals = sizes.join(corpus, by)
    else:
        totals = sizes.withColumn("n", sizes.agg(F.sum("n_c")).scalar())
    return observed, totals


def score_documents(
    docs: DataFrame,
    stopwords: list[str] | None = None,
    by: list[str] | None = None,
    keep_counts: bool = False,
    tokens_col: str | None = None,
    stopword_table: DataFrame | None = None,
) -> DataFrame:
    """Chi-square scores of every observed, non-degenerate pair of labelled documents.

    Stopwords come as a list, which every task holds, or as a table (column ``word``) of
    any length.
    """
    counted = counted_pairs(docs, stopwords, by, tokens_col)
    return score_counted(counted if stopword_table is None else without_words(counted, stopword_table), by, keep_counts)


def score_counted(counted: DataFrame, by: list[str] | None = None, keep_counts: bool = False) -> DataFrame:
    """Chi-square scores from materialised pair counts with marker rows."""
    by = by or []
    observed, totals = split_counted(counted, by)
    # The totals come straight from the materialised pairs: counting them for
    # the broadcast check reads that table, not the text.
    joined = join_corpus_totals(observed, totals, by, totals_materialized=True)
    return chi_square(joined, by, keep_counts=keep_counts)


def select_terms(
    df: DataFrame,
    text_col: str = "review_text",
    category_col: str = "category",
    stopwords: list[str] | None = None,
    k: int = DEFAULT_K,
    by: list[str] | None = None,
) -> DataFrame:
    """The k most discriminating terms of each class: ``category, term, chi2, rank``.

    Every row of ``df`` is one document. ``by`` runs independent selections
    per value of those columns (all counts within the group).
    """
    by = by or []
    docs = labeled_documents(df, text_col, category_col, keep=by)
    return top_terms(score_documents(docs, stopwords, by), k, by)
