"""Joining counts and scoring observed (term, category) pairs.

Only observed pairs are scored: there is no term x category product. The
term's document frequency is attached by a window over the term (each term
has at most one row per category, so the window partitions stay small), and
the category and corpus sizes by a join with the category totals, which are
one row per category and broadcast after their size is checked.

``by`` names extra key columns (a review year, say) that split the corpus
into independent selections: every count, join and ranking is then done
within each value of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termselect.functions.chisq import chi_square_col, product, rank_key
from termselect.plans.materialize import broadcast_if_small

KEY_WHOLE = "score_whole"
KEY_FRAC = "score_frac"
KEY_FRAC2 = "score_frac2"


def join_term_counts(pair_counts: DataFrame, term_counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Inner equi-join of ``n_t`` onto every observed pair, on the term."""
    by = by or []
    return pair_counts.join(term_counts, [*by, "term"], "inner").select(
        *by, "term", "category", "n_tc", "n_t"
    )


def attach_term_totals(pair_counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``n_t`` as the sum of ``n_tc`` over the term's pairs, joined back on the term.

    ``pair_counts`` is read twice, so pass a materialised table.
    """
    by = by or []
    totals = pair_counts.groupBy(*by, "term").agg(F.sum("n_tc").alias("n_t"))
    return join_term_counts(pair_counts, totals, by)


def join_corpus_totals(
    pairs: DataFrame, totals: DataFrame, by: list[str] | None = None, totals_materialized: bool = False
) -> DataFrame:
    """Attach ``n_c`` and ``n`` to every pair from the per-category totals.

    The totals table has one row per category; it is broadcast when it has at
    most ``MAX_BROADCAST_ROWS`` rows (checked by counting it) and joined by a
    shuffle otherwise.
    """
    by = by or []
    small = broadcast_if_small(totals.select(*by, "category", "n_c", "n"), materialized=totals_materialized)
    return pairs.join(small, [*by, "category"], "inner").select(
        *by, "term", "category", "n_tc", "n_t", "n_c", "n"
    )


def drop_degenerate(joined: DataFrame) -> DataFrame:
    """Keep pairs whose 2x2 table has a positive denominator."""
    return joined.filter(
        (F.col("n_tc") >= 1)
        & (F.col("n_t") > 0)
        & (F.col("n_t") < F.col("n"))
        & (F.col("n_c") > 0)
        & (F.col("n_c") < F.col("n"))
    )


def contingency(joined: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``a, b, c, d`` of the 2x2 table of every pair (exact integers)."""
    by = by or []
    a = F.col("n_tc")
    b = F.col("n_t") - a
    c = F.col("n_c") - a
    d = F.col("n") - a - b - c
    return joined.select(*by, "term", "category", a.alias("a"), b.alias("b"), c.alias("c"), d.alias("d"))


def chi_square(joined: DataFrame, by: list[str] | None = None, keep_counts: bool = False) -> DataFrame:
    """Score every non-degenerate pair: ``category, term, chi2`` plus the exact rank key.

    The key columns (``score_whole``, ``score_frac``, ``score_frac2``) order scores exactly
    within a category; ``top_terms`` uses them to judge ties.
    """
    by = by or []
    scored = drop_degenerate(joined)
    cols = [
        *by,
        "category",
        "term",
        chi_square_col("n_tc", "n_t", "n_c", "n").alias("chi2"),
    ]
    key = rank_key("n_tc", "n_t", "n_c", "n")
    cols += [key["whole"].alias(KEY_WHOLE), key["frac"].alias(KEY_FRAC), key["frac2"].alias(KEY_FRAC2)]
    if keep_counts:
        cols += ["n_tc", "n_t", "n_c", "n"]
    return scored.select(*cols)


def over_represented(scores: DataFrame) -> DataFrame:
    """Pairs where the term is more frequent in the category than elsewhere."""
    return scores.filter(product(F.col("n"), F.col("n_tc")) > product(F.col("n_t"), F.col("n_c")))
