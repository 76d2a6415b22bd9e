"""Per-document text operators: label projection, folding, tokenising, terms.

Each function takes and returns a DataFrame and keeps the caller's other
columns, so operators compose and ids stay attached. All work is built-in
Spark expressions evaluated row by row inside each partition: none of these
operators shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termselect.functions.casefold import fold_case_col
from termselect.functions.tokens import (
    MIN_TERM_LENGTH,
    long_enough,
    raw_tokens,
    strip_white_space,
    term_set,
    without_stopwords,
)
from termselect.sources.review_lines import DEFAULT_CATEGORY


def class_label(col: Column | str, default: str = DEFAULT_CATEGORY) -> Column:
    """A class label: surrounding Unicode white space removed, null as ``default``.

    Case, inner spaces and punctuation are kept; an empty or blank label is
    the empty string, a class of its own.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(strip_white_space(c), F.lit(default))


def labeled_documents(
    df: DataFrame,
    text_col: str = "review_text",
    category_col: str = "category",
    default_category: str = DEFAULT_CATEGORY,
    keep: list[str] | None = None,
) -> DataFrame:
    """Project to ``category`` (stripped label) and ``text`` (null as empty)."""
    keep = keep or []
    return df.select(
        *keep,
        class_label(category_col, default_category).alias("category"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def fold_case(df: DataFrame, col: str = "text", out: str | None = None) -> DataFrame:
    """Full Unicode case folding of one column."""
    return df.withColumn(out or col, fold_case_col(col))


def tokenize(df: DataFrame, col: str = "text", out: str = "tokens") -> DataFrame:
    """Fold and split into raw tokens; repeats and one-letter tokens kept."""
    return df.withColumn(out, raw_tokens(col))


def drop_short_tokens(df: DataFrame, col: str = "tokens", min_length: int = MIN_TERM_LENGTH) -> DataFrame:
    """Remove tokens shorter than ``min_length`` code points."""
    return df.withColumn(col, long_enough(F.col(col), min_length))


def remove_stopwords(df: DataFrame, stopwords: list[str], col: str = "tokens") -> DataFrame:
    """Remove tokens equal to a stopword; order and repeats of the rest kept."""
    return df.withColumn(col, without_stopwords(F.col(col), stopwords))


def distinct_tokens(df: DataFrame, col: str = "tokens") -> DataFrame:
    """Keep each token once, at its first occurrence."""
    return df.withColumn(col, F.array_distinct(F.col(col)))


def preprocess(
    docs: DataFrame,
    stopwords: list[str] | None = None,
    text_col: str = "text",
    out: str = "tokens",
    min_length: int = MIN_TERM_LENGTH,
) -> DataFrame:
    """Replace the text column by the document's terms, in first-seen order."""
    return docs.withColumn(out, term_set(text_col, stopwords or [], min_length)).drop(
        *([text_col] if text_col != out else [])
    )


def postings(docs: DataFrame, tokens_col: str = "tokens", out: str = "term") -> DataFrame:
    """One row per document and distinct term; documents without terms vanish."""
    others = [c for c in docs.columns if c != tokens_col]
    return docs.select(*others, F.explode(tokens_col).alias(out))


def preview(
    docs: DataFrame,
    order_by: list[str],
    n: int = 3,
    stopwords: list[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """The first ``n`` documents in ``order_by`` order, with their terms.

    Spark plans ``orderBy(...).limit(n)`` as a per-task top-n followed by a
    merge of at most n rows per task, so the preview never sorts the corpus.
    ``n = 0`` gives no rows.
    """
    first = docs.orderBy(*order_by).limit(max(n, 0))
    return preprocess(first, stopwords, text_col)
