"""Matching reviews with selected terms: suggestions for missing categories, and evidence for terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termselect.functions.tokens import strip_white_space, term_set
from termselect.operators.scoring import over_represented
from termselect.operators.selection import DEFAULT_K, top_terms
from termselect.operators.text import labeled_documents
from termselect.plans.materialize import broadcast_if_small, materialize
from termselect.plans.term_selection import score_documents


def suggest_categories(
    df: DataFrame,
    stopwords: list[str] | None = None,
    id_col: str = "review_id",
    text_col: str = "review_text",
    category_col: str = "category",
    k: int = DEFAULT_K,
) -> DataFrame:
    """``id, suggested, n_matches`` for every document without a label.

    The labelled documents teach which terms are typical of each category. The suggested
    category is the one most of whose terms a document contains; on a tie, the first in
    code-point order. Documents that match no category keep their row, with a null
    suggestion. Rows that share an id are copies and give one row.
    """
    unlabelled = F.coalesce(strip_white_space(category_col), F.lit("")) == ""
    known = labeled_documents(df.where(~unlabelled), text_col, category_col)
    typical = top_terms(over_represented(score_documents(known, stopwords, keep_counts=True)), k)

    asking = df.where(unlabelled).select(id_col, term_set(text_col, stopwords or []).alias("terms")).dropDuplicates([id_col])
    asking = materialize(asking)
    matches = asking.select(id_col, F.explode("terms").alias("term")).join(broadcast_if_small(typical.select("term", "category")), "term")
    counted = matches.groupBy(id_col, "category").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy(id_col).agg(F.min(F.struct(-F.col("n"), "category")).alias("best")).select(id_col, "best.*").toDF(id_col, "n", "suggested")
    return asking.select(id_col).join(best, id_col, "left").select(id_col, "suggested", F.coalesce(-F.col("n"), F.lit(0)).cast("long").alias("n_matches"))


def helpful_votes(helpful: str = "helpful") -> Column:
    """Helpful votes from ``[helpful votes, total votes]``; 0 where they are missing."""
    return F.coalesce(F.get(helpful, F.lit(0)), F.lit(0)).cast("long")


def term_evidence(
    df: DataFrame,
    votes: Column,
    stopwords: list[str] | None = None,
    id_col: str = "review_id",
    text_col: str = "review_text",
    category_col: str = "category",
    k: int = DEFAULT_K,
) -> DataFrame:
    """For every selected term the document of its category with the most votes that has it.

    Returns category, term, rank, the document's id and votes; equal votes go to the
    smallest id. The best document of every task is found before the shuffle, so a term in
    a third of all documents sends one row per task.
    """
    docs = labeled_documents(df.withColumn("votes", votes), text_col, category_col, keep=[id_col, "votes"])
    docs = materialize(docs.select(id_col, "votes", "category", term_set("text", stopwords or []).alias("terms")))
    top = broadcast_if_small(top_terms(score_documents(docs, tokens_col="terms"), k).select("category", "term", "rank"))
    uses = docs.select("category", F.explode("terms").alias("term"), F.struct(-F.col("votes"), id_col).alias("document"))
    best = uses.join(top, ["category", "term"]).groupBy("category", "term", "rank").agg(F.min("document").alias("document"))
    return best.select("category", "term", "rank", f"document.{id_col}", (-F.col("document").getField("col1")).alias("votes"))
