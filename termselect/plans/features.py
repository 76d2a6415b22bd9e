"""Reviews encoded by dictionary terms: the features that terms are selected for.

The job tokenises the reviews once, selects the terms of each category from the saved
tokens, numbers the dictionary and encodes every review by the numbers of its terms. The
numbered dictionary and the encoded reviews are saved in one folder and published
together, so the numbers can always be read as terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termselect.functions.tokens import term_set
from termselect.operators.dictionary import encode_terms, number_terms
from termselect.operators.selection import DEFAULT_K, dictionary, top_terms
from termselect.operators.text import labeled_documents
from termselect.plans.materialize import materialize
from termselect.plans.term_selection import score_documents
from termselect.sources.stages import completed_attempt, mark_complete, new_attempt


def save_features(
    df: DataFrame,
    stopwords: list[str] | None,
    out_dir: str,
    text_col: str = "review_text",
    category_col: str = "category",
    keep: list[str] | None = None,
    k: int = DEFAULT_K,
) -> tuple[DataFrame, DataFrame]:
    """Select terms, encode all rows of ``df`` and save both tables in ``out_dir``.

    Returns the encoded rows (``keep``, category, features) and the dictionary (term,
    number), as ``load_features`` reads them.
    """
    spark = df.sparkSession
    docs = labeled_documents(df, text_col, category_col, keep=keep)
    docs = materialize(docs.select(*(keep or []), "category", term_set("text", stopwords or []).alias("tokens")))
    top = top_terms(score_documents(docs, tokens_col="tokens"), k)
    name, folder = new_attempt(out_dir)
    number_terms(dictionary(top)).write.parquet(f"{folder}/dictionary")
    encode_terms(docs, spark.read.parquet(f"{folder}/dictionary")).write.parquet(f"{folder}/features")
    mark_complete(spark, out_dir, name)
    return load_features(spark, out_dir)


def load_features(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The encoded rows and the numbered dictionary last published in a folder."""
    folder = completed_attempt(spark, out_dir)
    if folder is None:
        raise FileNotFoundError(f"{out_dir} has no finished features")
    return spark.read.parquet(f"{folder}/features"), spark.read.parquet(f"{folder}/dictionary")
