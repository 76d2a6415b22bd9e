"""A stored corpus from which reviewers can withdraw.

A corpus folder holds the reviews, their document counts and the published terms. An
erasure takes the counts of the withdrawn reviews out of the saved ones, so nobody else's
reviews are counted again. The three tables of a version are written to a fresh folder
and become current together when its marker is written. A stopped erasure therefore leaves
the old version whole, and a repeated one finds nothing left to take out.

Earlier versions stay on disk, since this library deletes no data. ``earlier_versions``
lists them: to complete an erasure, delete them by the rules of the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.operators.counts import count_families, retract_counts
from termselect.operators.selection import DEFAULT_K, top_terms
from termselect.operators.text import labeled_documents
from termselect.plans.staged import scores_from_counts
from termselect.sources.stages import COUNTS_SCHEMA, TOP_SCHEMA, attempts, completed_attempt, mark_complete, new_attempt


def _publish(spark: SparkSession, corpus_dir: str, reviews: DataFrame, counts: DataFrame, k: int) -> None:
    name, folder = new_attempt(corpus_dir)
    reviews.write.parquet(f"{folder}/reviews")
    counts.write.parquet(f"{folder}/counts")
    saved = spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts")
    top_terms(scores_from_counts(saved), k).write.parquet(f"{folder}/top")
    mark_complete(spark, corpus_dir, name)


def save_corpus(reviews: DataFrame, stopwords: list[str] | None, corpus_dir: str, k: int = DEFAULT_K) -> None:
    """Store reviews with their counts and top terms as the folder's current version."""
    _publish(reviews.sparkSession, corpus_dir, reviews, count_families(labeled_documents(reviews), stopwords), k)


def load_corpus(spark: SparkSession, corpus_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The current reviews, counts and top terms."""
    folder = completed_attempt(spark, corpus_dir)
    if folder is None:
        raise FileNotFoundError(f"{corpus_dir} holds no corpus")
    return (
        spark.read.parquet(f"{folder}/reviews"),
        spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts"),
        spark.read.schema(TOP_SCHEMA).parquet(f"{folder}/top"),
    )


def earlier_versions(spark: SparkSession, corpus_dir: str) -> list[str]:
    """Folders of versions that are no longer current and still hold erased reviews."""
    return [folder for folder in attempts(spark, corpus_dir) if folder != completed_attempt(spark, corpus_dir)]


def erase_reviewers(
    spark: SparkSession, corpus_dir: str, withdrawn: DataFrame, stopwords: list[str] | None, k: int = DEFAULT_K, id_col: str = "reviewer_id"
) -> DataFrame:
    """Take all reviews of the withdrawn reviewers out of a stored corpus; return its counts.

    ``withdrawn`` has the reviewers' ids in ``id_col`` and may have any length. The
    stopwords are those the corpus was saved with. Without a review of theirs nothing is
    written and the current version stays.
    """
    reviews, counts, _ = load_corpus(spark, corpus_dir)
    ids = withdrawn.select(id_col).distinct()
    leaving = reviews.join(ids, id_col, "left_semi")
    if not leaving.isEmpty():
        staying = reviews.join(ids, id_col, "left_anti").select(reviews.columns)
        corrected = retract_counts(counts, count_families(labeled_documents(leaving), stopwords))
        _publish(spark, corpus_dir, staying, corrected, k)
    return load_corpus(spark, corpus_dir)[1]
