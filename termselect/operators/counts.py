"""Document counts: N, n_c, n_t and n_tc.

Every count is a number of documents, so a term counts once per document
(terms are made distinct per document before anything is exploded), and
every row of the input is one document: repeats count, and so do documents
without terms.

Aggregations are plain ``groupBy`` counts, so Spark combines them map-side
(partial ``HashAggregate``) before the shuffle: a common term sends one row
per task, not one per document, which also absorbs skewed terms and
categories.

The one-scan form used by the jobs appends a null marker to every document's
term array. After ``explode`` each document then has one row with a null
term, and counting (term, category) pairs gives n_tc for real terms and n_c
for the marker, from a single pass over the text, documents without terms
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termselect.functions.tokens import MIN_TERM_LENGTH, is_term, raw_tokens
from termselect.plans.materialize import materialize


def document_terms(
    docs: DataFrame,
    stopwords: list[str] | None = None,
    text_col: str = "text",
    category_col: str = "category",
    marker: bool = False,
    min_length: int = MIN_TERM_LENGTH,
    by: list[str] | None = None,
    tokens_col: str | None = None,
) -> DataFrame:
    """(``by...``, category, term) per document and distinct term.

    Tokens are made distinct first, then exploded, then tested by a plain
    filter, so the per-token work stays in generated code. With ``marker``
    every document also yields one row with a null term. ``tokens_col`` names
    an array column of already computed terms to use instead of the text.
    """
    distinct = F.array_distinct(F.col(tokens_col) if tokens_col else raw_tokens(text_col))
    if marker:
        distinct = F.concat(distinct, F.array(F.lit(None).cast("string")))
    exploded = docs.select(*(by or []), F.col(category_col).alias("category"), F.explode(distinct).alias("term"))
    keep = is_term(F.col("term"), stopwords or [], min_length)
    if marker:
        keep = F.col("term").isNull() | keep
    return exploded.filter(keep)


def corpus_size(docs: DataFrame) -> DataFrame:
    """One row: ``n``, the number of documents."""
    return docs.agg(F.count(F.lit(1)).alias("n"))


def category_sizes(docs: DataFrame, category_col: str = "category") -> DataFrame:
    """``category, n_c``: documents per category."""
    return docs.groupBy(F.col(category_col).alias("category")).agg(F.count(F.lit(1)).alias("n_c"))


def document_frequency(doc_terms: DataFrame) -> DataFrame:
    """``term, n_t``: documents containing each term."""
    return doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_t"))


def category_document_frequency(doc_terms: DataFrame) -> DataFrame:
    """``term, category, n_tc``: observed pairs only."""
    return doc_terms.groupBy("term", "category").agg(F.count(F.lit(1)).alias("n_tc"))


def corpus_totals(docs: DataFrame, category_col: str = "category") -> DataFrame:
    """``category, n_c, n``: category sizes with the corpus size on every row.

    ``n`` is a scalar subquery over the category sizes, evaluated once.
    """
    sizes = category_sizes(docs, category_col)
    return sizes.withColumn("n", sizes.agg(F.sum("n_c")).scalar())


def marked_pair_counts(
    docs: DataFrame,
    stopwords: list[str] | None = None,
    text_col: str = "text",
    by: list[str] | None = None,
    tokens_col: str | None = None,
) -> DataFrame:
    """``by..., term, category, n_docs`` with marker rows (null term, n_docs = n_c)."""
    by = by or []
    terms = document_terms(docs, stopwords, text_col, marker=True, by=by, tokens_col=tokens_col)
    return terms.groupBy(*by, "term", "category").agg(F.count(F.lit(1)).alias("n_docs"))


def term_totals(pairs: DataFrame, count_col: str = "n_docs", by: list[str] | None = None) -> DataFrame:
    """``by..., term, n_t``: each term's counts summed over its categories.

    A plain aggregation, combined map-side, so a term present in many
    categories sends one partial sum per task.
    """
    by = by or []
    return pairs.groupBy(*by, "term").agg(F.sum(count_col).alias("n_t"))


def count_families_from_pairs(pairs: DataFrame) -> DataFrame:
    """The counts table from (materialised) marker pair counts.

    Rows: ``N`` (term and category null), ``C`` per category, ``T`` per term,
    ``TC`` per observed pair. The T and N rows are sums of the pair rows by
    term (the marker term sums to N).
    """
    null = F.lit(None).cast("string")
    pair_rows = pairs.select(
        F.when(F.col("term").isNull(), F.lit("C")).otherwise(F.lit("TC")).alias("kind"),
        "term",
        "category",
        "n_docs",
    )
    total_rows = term_totals(pairs).select(
        F.when(F.col("term").isNull(), F.lit("N")).otherwise(F.lit("T")).alias("kind"),
        "term",
        null.alias("category"),
        F.col("n_t").alias("n_docs"),
    )
    return pair_rows.unionByName(total_rows)


def count_families(docs: DataFrame, stopwords: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """All four count families in one table: ``kind, term, category, n_docs``.

    The text is tokenised once: the aggregated marker pairs are materialised
    and both the pair rows and the term sums are read from them.
    """
    return count_families_from_pairs(materialize(marked_pair_counts(docs, stopwords, text_col)))


def merge_counts(saved: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: one row per (kind, term, category) of either table, counts summed.

    Null term or category are part of the key (the N, C and T rows), so the
    rows are grouped rather than joined.
    """
    cols = ["kind", "term", "category", "n_docs"]
    return (
        saved.select(*cols)
        .unionByName(new.select(*cols))
        .groupBy("kind", "term", "category")
        .agg(F.sum("n_docs").cast("long").alias("n_docs"))
    )


def retract_counts(saved: DataFrame, removed: DataFrame) -> DataFrame:
    """The saved counts less those of documents that are taken out again.

    A term, category or pair that no document has any more loses its row; the corpus size
    keeps its row even at 0.
    """
    left = merge_counts(saved, removed.withColumn("n_docs", -F.col("n_docs")))
    return left.filter((F.col("n_docs") > 0) | (F.col("kind") == "N"))


def vocabulary_size(doc_terms: DataFrame, categories: DataFrame) -> DataFrame:
    """``category, n_terms`` per category (0 when it has no terms) plus a corpus row.

    ``categories`` lists every category with at least one document.
    """
    # Distinct pairs first (a shuffle by term and category, evenly spread),
    # then a count per category that is combined map-side; a single
    # countDistinct would gather a large category's terms in one task.
    pairs = doc_terms.select("category", "term").distinct()
    per_category = pairs.groupBy("category").agg(F.count(F.lit(1)).alias("n_terms"))
    corpus = (
        pairs.select("term")
        .distinct()
        .agg(F.count(F.lit(1)).alias("n_terms"))
        .select(F.lit(None).cast("string").alias("category"), "n_terms")
    )
    filled = (
        categories.select("category")
        .join(per_category, "category", "left")
        .select("category", F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"))
    )
    return filled.unionByName(corpus)
