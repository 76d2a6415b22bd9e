"""Physical plans have the shape that keeps the jobs cheap at scale."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from termselect.operators.counts import marked_pair_counts
from termselect.operators.report import report
from termselect.operators.selection import first_rows, top_terms
from termselect.operators.text import labeled_documents
from termselect.plans import jobs
from termselect.plans.term_selection import score_documents


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_counts_combine_map_side_and_read_only_two_columns(spark, folder):
    docs = labeled_documents(jobs.reviews(spark, folder, for_text=False))
    plan = _plan(marked_pair_counts(docs, ["the"]))
    assert "partial_count" in plan
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<review_text:string,category:string>" in plan


def test_top_k_is_cut_before_the_category_shuffle(spark, folder):
    top = top_terms(score_documents(labeled_documents(jobs.reviews(spark, folder)), ["the"]))
    plan = _plan(top)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    # The Python UDFs (score printing, p-values) are not part of the selection.
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_score_printing_runs_after_the_cut(spark, folder):
    top = top_terms(score_documents(labeled_documents(jobs.reviews(spark, folder)), ["the"]))
    plan = _plan(report(top))
    python_at = plan.find("ArrowEvalPython")
    limit_at = plan.find("WindowGroupLimit")
    # Plans print top-down: the UDF sits above (is evaluated after) the top-k cut.
    assert python_at != -1 and limit_at != -1 and python_at < limit_at


def test_large_cuts_rank_no_whole_category_in_one_task(spark):
    rows = [(c, i * 7919 % 3000, f"t{i:04}") for c in ("a", "b") for i in range(3000)]
    scores = spark.createDataFrame(rows, "category string, score int, term string")
    order = [F.desc("score"), F.asc("term")]
    for k in (1000, 1001):
        cut = first_rows(scores, ["category"], order, k)
        got = {(r.category, r.term): r["rank"] for r in cut.collect()}
        wanted = {(c, t): i for c in "ab" for i, (_, t) in enumerate(sorted((-s, t) for d, s, t in rows if d == c)[:k], 1)}
        assert got == wanted and cut.columns == [*scores.columns, "rank"]
    # Each share of a category is cut before the categories are put together again.
    plan = _plan(first_rows(scores, ["category"], order, 1001))
    assert re.search(r"hashpartitioning\(category#\d+, \d+\)(.|\n)*hashpartitioning\(category#\d+, share of the group", plan)
