"""The staged job resumes from complete stage tables and never trusts partial ones."""

from __future__ import annotations

import os

from termselect.plans.staged import StageFolders, run_term_selection
from termselect.sources.stages import COUNTS_SCHEMA, SCORES_SCHEMA, TOP_SCHEMA, completed_attempt, load_stage

# Raw lines made up for the test, a few of them broken on purpose.
LINES = [
    '{"category": "Books", "reviewText": "Great plot, GREAT author! The item"}',
    '{"category": "Books", "reviewText": "plot twist; item #2"}',
    '{"category": "Books", "reviewText": "great item"}',
    '{"category": "Music", "reviewText": "Great sound & item"}',
    '{"category": "Music", "reviewText": "sound-track item"}',
    '{"category": " Toys ", "reviewText": "Plot item 3 a"}',
    "{}",
    '{"category": "Toys"',
    "",
]


def _lines(spark):
    return spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "line_id long, line string")


def _rows(df, order):
    return sorted(tuple(r) for r in df.orderBy(*order).collect())


def test_resume_equals_uninterrupted_run(spark, scratch):
    direct = run_term_selection(spark, _lines(spark), ["the"], f"{scratch}/direct")
    want = [r.line for r in direct.orderBy("line_no").collect()]
    assert want == [
        "Books author:1.2 twist:1.2 great:0.6666666666666666 plot:0.6666666666666666",
        "Music sound:6.0 track:2.4 great:0.0",
        "Toys plot:1.2",
        "author great plot sound track twist",
    ]

    stopped = f"{scratch}/stopped"
    assert run_term_selection(spark, _lines(spark), ["the"], stopped, stop_after="scores") is None
    folders = StageFolders(stopped)
    assert completed_attempt(spark, folders.counts) and completed_attempt(spark, folders.scores)
    assert completed_attempt(spark, folders.top) is None
    # A half-written top-k attempt (no completion marker) must be ignored.
    os.makedirs(f"{folders.top}/attempt-partial")
    with open(f"{folders.top}/attempt-partial/part-00000.parquet", "w") as fh:
        fh.write("not parquet")
    counts_before = completed_attempt(spark, folders.counts)

    resumed = run_term_selection(spark, _lines(spark), ["the"], stopped)
    assert [r.line for r in resumed.orderBy("line_no").collect()] == want
    assert completed_attempt(spark, folders.counts) == counts_before

    d = StageFolders(f"{scratch}/direct")
    for stage, schema, order in (
        ("counts", COUNTS_SCHEMA, ["kind", "term", "category"]),
        ("scores", SCORES_SCHEMA, ["category", "term"]),
        ("top", TOP_SCHEMA, ["category", "rank"]),
    ):
        a = load_stage(spark, getattr(d, stage), schema)
        b = load_stage(spark, getattr(folders, stage), schema)
        assert _rows(a, order) == _rows(b, order), stage


def test_other_settings_make_new_tables(spark, scratch):
    folder = f"{scratch}/settings"
    run_term_selection(spark, _lines(spark), ["the"], folder)
    again = run_term_selection(spark, _lines(spark), ["the", "twist"], folder, k=1)
    fresh = run_term_selection(spark, _lines(spark), ["the", "twist"], f"{scratch}/fresh", k=1)
    lines = [r.line for r in again.orderBy("line_no").collect()]
    assert lines == [r.line for r in fresh.orderBy("line_no").collect()]
    assert lines[0] == "Books author:1.2"
