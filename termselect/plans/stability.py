"""How reliably terms are selected: the selection repeated with parts of the corpus left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termselect.operators.selection import DEFAULT_K, top_terms
from termselect.operators.text import labeled_documents
from termselect.plans.materialize import materialize
from termselect.plans.term_selection import counted_pairs, score_counted

LEFT_OUT = "left_out"


def leave_one_out_counts(counted: DataFrame, n_folds: int) -> DataFrame:
    """Pair counts of the whole corpus (``left_out`` is null) and without each fold in turn.

    ``counted`` has a count for every fold, term and category. The corpus without a fold
    is the whole less that fold, so the text is counted once and not once per selection.
    """
    by_fold = [F.sum(F.when(F.col("fold") == i, F.col("n_docs")).otherwise(0)).alias(f"fold_{i}") for i in range(n_folds)]
    pairs = counted.groupBy("term", "category").agg(F.sum("n_docs").alias("all"), *by_fold)
    version = lambda fold, n: F.struct(F.lit(fold).cast("int").alias(LEFT_OUT), n.alias("n_docs"))
    versions = F.array(version(None, F.col("all")), *[version(i, F.col("all") - F.col(f"fold_{i}")) for i in range(n_folds)])
    return pairs.select("term", "category", F.inline(versions)).where("n_docs > 0")


def selection_stability(
    df: DataFrame,
    fold: Column,
    n_folds: int,
    stopwords: list[str] | None = None,
    text_col: str = "review_text",
    category_col: str = "category",
    k: int = DEFAULT_K,
) -> DataFrame:
    """``category, term, rank, n_selected`` of the terms selected from all rows of ``df``.

    ``n_selected`` tells in how many of the selections that leave out one fold (0 to
    ``n_folds`` - 1) the term is selected for the same category.
    """
    docs = labeled_documents(df.withColumn("fold", fold), text_col, category_col, keep=["fold"])
    counts = leave_one_out_counts(counted_pairs(docs, stopwords, by=["fold"]), n_folds)
    # Joins treat nulls as unequal, so the whole corpus gets a number of its own.
    counts = materialize(counts.fillna(n_folds, [LEFT_OUT]))
    top = materialize(top_terms(score_counted(counts, by=[LEFT_OUT]), k, by=[LEFT_OUT]))
    again = top.where(F.col(LEFT_OUT) < n_folds).groupBy("category", "term").agg(F.count(F.lit(1)).alias("n"))
    whole = top.where(F.col(LEFT_OUT) == n_folds).join(again, ["category", "term"], "left")
    return whole.select("category", "term", "rank", F.coalesce("n", F.lit(0)).cast("int").alias("n_selected"))
