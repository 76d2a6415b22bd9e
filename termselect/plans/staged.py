"""The term-selection job as four restartable stages over saved tables.

1. counts: one pass over the raw review lines (strict JSON scan, terms,
   marker rows) into the counts table ``kind, term, category, n_docs``;
2. scores: chi-square of every observed pair from the saved counts;
3. top-k: the k best terms per category from the saved scores;
4. report: the text report written as one file from the saved top-k table.

Each stage reads the previous stage's saved table, never the previous plan,
so every stage boundary cuts lineage and a lost executor only costs the
tasks of the running stage. ``run_term_selection`` skips stages whose table
is complete and recomputes the rest. A table is saved with the settings it was
made for and the table it was made from; if either differs, it is made anew.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.operators.counts import count_families
from termselect.operators.report import report
from termselect.operators.scoring import chi_square, join_corpus_totals, join_term_counts
from termselect.operators.selection import DEFAULT_K, top_terms
from termselect.sources.report_file import read_report, write_report
from termselect.sources.review_lines import scan_reviews
from termselect.sources.stages import (
    COUNTS_SCHEMA,
    SCORES_SCHEMA,
    TOP_SCHEMA,
    completed_attempt,
    load_stage,
    mark_complete,
    new_attempt,
    save_stage,
)

def counts_from_lines(lines: DataFrame, stopwords: list[str] | None, line_col: str = "line") -> DataFrame:
    """Counts table of the strictly parsed review lines (one scan of the input)."""
    docs = scan_reviews(lines, line_col, keep_columns=[])
    return count_families(docs, stopwords)


def scores_from_counts(counts: DataFrame, keep_counts: bool = False) -> DataFrame:
    """Chi-square scores from a counts table (N, C, T and TC rows).

    n_t comes from the T rows by an equi-join on the term (broadcast when
    adaptive execution measures the T rows small, skew-split otherwise); n_c
    and n come from the C and N rows, one row per category, joined as a
    checked broadcast. ``counts`` is a saved table, read once per branch.
    """
    pair_rows = counts.filter(F.col("kind") == "TC").select("term", "category", F.col("n_docs").alias("n_tc"))
    term_rows = counts.filter(F.col("kind") == "T").select("term", F.col("n_docs").alias("n_t"))
    observed = join_term_counts(pair_rows, term_rows)
    n_docs = counts.filter(F.col("kind") == "N").agg(F.sum("n_docs")).scalar()
    totals = counts.filter(F.col("kind") == "C").select("category", F.col("n_docs").alias("n_c")).withColumn("n", n_docs)
    return chi_square(join_corpus_totals(observed, totals, totals_materialized=True), keep_counts=keep_counts)


@dataclass(frozen=True)
class StageFolders:
    """Where each stage of one job keeps its table."""

    root: str

    def _sub(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def counts(self) -> str:
        return self._sub("counts")

    @property
    def scores(self) -> str:
        return self._sub("scores")

    @property
    def top(self) -> str:
        return self._sub("top")

    @property
    def report(self) -> str:
        return self._sub("report")


def _source(spark: SparkSession, stage_dir: str) -> str:
    """Name of the saved table that the next stage reads."""
    return (completed_attempt(spark, stage_dir) or "").rpartition("/")[2]


def count_stage(
    spark: SparkSession, lines: DataFrame, stopwords: list[str] | None, folders: StageFolders, line_col: str = "line"
) -> DataFrame:
    """Stage 1: count and save, unless already complete; return the saved table."""
    words = json.dumps(None if stopwords is None else sorted(set(stopwords)))
    made_for = f"stopwords {hashlib.sha256(words.encode()).hexdigest()}"
    if completed_attempt(spark, folders.counts, made_for) is None:
        save_stage(counts_from_lines(lines, stopwords, line_col), folders.counts, made_for)
    return load_stage(spark, folders.counts, COUNTS_SCHEMA)


def score_stage(spark: SparkSession, folders: StageFolders) -> DataFrame:
    """Stage 2: score from the saved counts and save."""
    made_for = _source(spark, folders.counts)
    if completed_attempt(spark, folders.scores, made_for) is None:
        counts = load_stage(spark, folders.counts, COUNTS_SCHEMA)
        save_stage(scores_from_counts(counts), folders.scores, made_for)
    return load_stage(spark, folders.scores, SCORES_SCHEMA)


def top_stage(spark: SparkSession, folders: StageFolders, k: int = DEFAULT_K) -> DataFrame:
    """Stage 3: top k per category from the saved scores and save."""
    made_for = f"k {k} of {_source(spark, folders.scores)}"
    if completed_attempt(spark, folders.top, made_for) is None:
        scores = load_stage(spark, folders.scores, SCORES_SCHEMA)
        save_stage(top_terms(scores, k), folders.top, made_for)
    return load_stage(spark, folders.top, TOP_SCHEMA)


def report_stage(spark: SparkSession, folders: StageFolders) -> DataFrame:
    """Stage 4: write the report file from the saved top-k table; return its lines."""
    made_for = _source(spark, folders.top)
    folder = completed_attempt(spark, folders.report, made_for)
    if folder is None:
        top = load_stage(spark, folders.top, TOP_SCHEMA)
        name, folder = new_attempt(folders.report)
        write_report(report(top), folder)
        mark_complete(spark, folders.report, name, made_for)
    return read_report(spark, folder)


def run_term_selection(
    spark: SparkSession,
    lines: DataFrame,
    stopwords: list[str] | None,
    work_dir: str,
    k: int = DEFAULT_K,
    line_col: str = "line",
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run (or resume) the four stages in ``work_dir``; return the report lines.

    Stages already complete in ``work_dir`` for the same stopwords and ``k`` are
    reused; use another folder for other review lines. With
    ``stop_after`` the run ends after that stage and returns None, as a job
    stopped between stages would.
    """
    folders = StageFolders(work_dir)
    count_stage(spark, lines, stopwords, folders, line_col)
    if stop_after == "counts":
        return None
    score_stage(spark, folders)
    if stop_after == "scores":
        return None
    top_stage(spark, folders, k)
    if stop_after == "top":
        return None
    return report_stage(spark, folders)
