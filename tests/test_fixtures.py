"""Operators on small hand-made inputs with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from termselect import select_terms
from termselect.functions.chisq import chi_square_col, p_value_col
from termselect.functions.numbers import score_text
from termselect.functions.tokens import term_set
from termselect.operators.counts import count_families
from termselect.operators.report import report
from termselect.operators.selection import top_terms
from termselect.operators.text import labeled_documents
from termselect.sources.report_file import read_report, write_report
from termselect.sources.review_lines import quarantine_review_lines, scan_reviews
from termselect.sources.stopwords import read_stopword_file, stopword_values

F1 = [
    (1, "Books", "Great plot, GREAT author! The item"),
    (2, "Books", "plot twist; item #2"),
    (3, "Books", "great item"),
    (4, "Music", "Great sound & item"),
    (5, "Music", "sound-track item"),
    (6, "Toys", "Plot item 3 a"),
]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, category string, review_text string")


def _report_lines(spark, rows, stopwords=None, k=75):
    top = select_terms(_docs(spark, rows), stopwords=stopwords, k=k)
    return [r.line for r in report(top).orderBy("line_no").collect()]


def test_end_to_end_report(spark):
    assert _report_lines(spark, F1, ["the"]) == [
        "Books author:1.2 twist:1.2 great:0.6666666666666666 plot:0.6666666666666666",
        "Music sound:6.0 track:2.4 great:0.0",
        "Toys plot:1.2",
        "author great plot sound track twist",
    ]


def test_cut_at_one_breaks_ties_by_term(spark):
    lines = _report_lines(spark, F1, ["the"], k=1)
    assert lines[0] == "Books author:1.2"
    assert lines[-1] == "author plot sound"


def test_count_families_of_f1(spark):
    docs = labeled_documents(_docs(spark, F1))
    rows = {(r.kind, r.term, r.category): r.n_docs for r in count_families(docs, ["the"]).collect()}
    assert rows[("N", None, None)] == 6
    assert rows[("C", None, "Books")] == 3 and rows[("C", None, "Toys")] == 1
    assert rows[("T", "item", None)] == 6 and rows[("T", "great", None)] == 3
    assert rows[("TC", "plot", "Books")] == 2
    assert len(rows) == 1 + 3 + 7 + 11


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([(1, "X", "foo"), (2, "X", "bar"), (3, "X", "bar"), (4, "Y", "foo"), (5, "Y", "foo"), (6, "Y", "foo")],
         ["X bar:3.0 foo:3.0", "Y foo:3.0", "bar foo"]),
        ([(1, "X", "foo"), (2, "Y", "42")], ["X foo:2.0", "foo"]),
        ([(1, "X", "foo"), (2, "X", "bar")], [""]),
        ([(1, "a", "foo"), (2, "B", "bar")], ["B bar:2.0", "a foo:2.0", "bar foo"]),
        ([(1, "Café", "foo"), (2, "a:b", "bar")], ["Café foo:2.0", "a:b bar:2.0", "bar foo"]),
    ],
)
def test_small_corpora(spark, rows, expected):
    assert _report_lines(spark, rows) == expected


def test_no_documents_gives_one_empty_line(spark):
    assert _report_lines(spark, []) == [""]


TOKEN_CASES = [
    ("don't re-use mp3player x2", ["don", "re", "use", "mp", "player"]),
    ("a<b> c|d e^f", ["a<b>", "c|d", "e^f"]),
    ("Straße STRASSE", ["strasse"]),
    ("ß", ["ss"]),
    ("ΟΔΟΣ οδος", ["οδοσ"]),
    ("5€uro §law back\\slash and/or", ["uro", "law", "back", "slash", "and", "or"]),
    ("it’s “good” well—done", ["it’s", "“good”", "well—done"]),
    ("foo bar\u001fbaz ab٣cd", ["foo", "bar", "baz", "ab", "cd"]),
    ("😀 😀😀", ["😀😀"]),
    ("THE a I 42", []),
    ("", []),
    (None, []),
]


def test_preprocessing_rules(spark):
    # Texts made up for the test; each pairs an input with its expected terms.
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, t string")
    got = {r.i: r.terms for r in df.select("i", term_set("t", ["the"]).alias("terms")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i]


LINE_CASES = [
    ('{"category":" Books ","reviewText":"good plot"}', ("Books", "good plot")),
    ('{"reviewText":"good plot"}', ("Unknown", "good plot")),
    ('{"category":"Books"}', ("Books", "")),
    ('{"category":"Books","reviewText":null}', ("Books", "")),
    ('{"category":"Books","reviewText":true}', ("Books", "true")),
    ('{"category":"Books","category":"Toys"}', ("Toys", "")),
    ('{"category":"Books","overall":NaN}', ("Books", "")),
    ('{"other":1}', ("Unknown", "")),
    ('{"category":null}', ("Unknown", "")),
    ('{"category":7}', ("7", "")),
    ("{}", "empty_object"),
    ('[{"category":"Books"}]', "not_object"),
    ("42", "not_object"),
    ("null", "not_object"),
    ("", "blank"),
    ("   \r", "blank"),
    ('{"category":"Books"', "invalid_json"),
    ("{'category':'Books'}", "invalid_json"),
    ('{"category":"Books"} junk', "invalid_json"),
    ('{"category":"Books"}{"category":"Toys"}', "invalid_json"),
    ('{"category":"Books"}]', "invalid_json"),
    ('{"category":"Books"}}', "invalid_json"),
    ('{"category":"Books"},', "invalid_json"),
    ('  {"category":"Books"}\r', ("Books", "")),
]


def test_strict_line_parsing(spark):
    # Raw lines made up for the test, including deliberately broken JSON.
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINE_CASES)], "line_id long, line string")
    kept = {r.line_id: (r.category, r.text) for r in scan_reviews(lines).collect()}
    bad = {r.line_id: r.reason for r in quarantine_review_lines(lines).collect()}
    for i, (line, expected) in enumerate(LINE_CASES):
        if isinstance(expected, tuple):
            assert kept.get(i) == expected, line
            assert i not in bad
        else:
            assert bad.get(i) == expected, line
            assert i not in kept
    empty_kept = {r.line_id: (r.category, r.text) for r in scan_reviews(lines, keep_empty=True).collect()}
    assert empty_kept[10] == ("", "")
    assert empty_kept[1] == ("", "good plot")


def test_stopword_file(spark, scratch):
    path = f"{scratch}/stopwords.txt"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("The\r\n  and \n\nthe\nStraße\r\n")
    assert stopword_values(read_stopword_file(spark, path)) == ["and", "strasse", "the"]
    assert stopword_values(None) == []


@pytest.mark.parametrize(
    "n,n_c,n_t,n_tc,chi2",
    [
        (100_000, 50_000, 50_000, 50_000, 100000.0),
        (100_000_000, 50_000_000, 50_000_000, 30_000_000, 4000000.0),
        (1_000_000_000, 500_000_000, 500_000_000, 500_000_000, 1000000000.0),
    ],
)
def test_large_counts_do_not_overflow(spark, n, n_c, n_t, n_tc, chi2):
    df = spark.createDataFrame([(n, n_c, n_t, n_tc)], "n long, n_c long, n_t long, n_tc long")
    got = df.select(chi_square_col("n_tc", "n_t", "n_c", "n").alias("x")).first().x
    assert math.isclose(got, chi2, rel_tol=1e-15)


def test_top_k_keeps_exactly_k_of_a_tie(spark):
    rows = [("C", f"t{i:02d}", 1.0) for i in range(80)]
    scores = spark.createDataFrame(rows, "category string, term string, chi2 double")
    got = top_terms(scores, 75).orderBy("rank").collect()
    assert [r.term for r in got] == [f"t{i:02d}" for i in range(75)]
    assert [r.rank for r in got] == list(range(1, 76))


def test_rows_with_nulls_are_ignored(spark):
    scores = spark.createDataFrame(
        [("C", "a", 1.0), (None, "b", 2.0), ("C", None, 3.0), ("C", "d", None)],
        "category string, term string, chi2 double",
    )
    assert [(r.category, r.term) for r in top_terms(scores).collect()] == [("C", "a")]


def test_score_notation(spark):
    values = [0.0, 4.0, 0.0005, 1e-05, 12345678.9, 1.2, 0.6666666666666666]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(score_text("x").alias("s")).collect()]
    assert got == ["0.0", "4.0", "0.0005", "1e-05", "12345678.9", "1.2", "0.6666666666666666"]


def test_p_values(spark):
    df = spark.createDataFrame([(0.0,), (3.841458820694124,), (1000.0,)], "x double")
    got = [r.p for r in df.select(p_value_col("x").alias("p")).collect()]
    assert got[0] == 1.0
    assert math.isclose(got[1], 0.05, rel_tol=1e-9)
    assert got[2] < 1e-200


def test_report_file_round_trip(spark, scratch):
    top = select_terms(_docs(spark, F1), stopwords=["the"])
    rep = report(top)
    write_report(rep, f"{scratch}/report")
    back = [(r.line_no, r.line) for r in read_report(spark, f"{scratch}/report").orderBy("line_no").collect()]
    assert back == [(r.line_no, r.line) for r in rep.orderBy("line_no").collect()]
    import os

    files = [f for f in os.listdir(f"{scratch}/report") if not f.startswith(".")]
    assert len(files) == 1
    with open(os.path.join(f"{scratch}/report", files[0]), encoding="utf-8") as fh:
        assert fh.read().endswith("author great plot sound track twist\n")


def test_renaming_columns_and_repartitioning_do_not_change_the_result(spark):
    base = _docs(spark, F1)
    a = {tuple(r) for r in select_terms(base, stopwords=["the"]).collect()}
    renamed = base.withColumnRenamed("review_text", "body").withColumnRenamed("category", "label").repartition(5)
    b = {tuple(r) for r in select_terms(renamed, "body", "label", ["the"]).collect()}
    assert a == b


def test_review_files_are_read_strictly(spark, scratch):
    from termselect.sources.review_lines import read_review_files

    path = f"{scratch}/reviews.json"
    # Lines made up for the test, with CRLF endings and one broken line.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('{"category": "Books", "reviewText": "Caf\\u00e9 au lait"}\r\n')
        fh.write("{broken\r\n")
        fh.write('  {"reviewText": "no label"}  \n')
    rows = sorted((r.category, r.text) for r in scan_reviews(read_review_files(spark, path), keep_columns=[]).collect())
    assert rows == [("Books", "Café au lait"), ("Unknown", "no label")]


def test_rank_key_orders_exactly(spark):
    """Equal exact scores from different counts tie; close but different ones do not."""
    from fractions import Fraction

    from termselect.functions.chisq import rank_key

    n, n_c = 1_000_003, 333_334
    rows = [(n_tc, n_t) for n_t in (1000, 2000, 4000, 999_000) for n_tc in (1, 500, 1000, min(n_t, 333_334))]
    df = spark.createDataFrame([(a, t, n_c, n) for a, t in rows], "n_tc long, n_t long, n_c long, n long")
    got = df.select("n_tc", "n_t", rank_key("n_tc", "n_t", "n_c", "n").alias("k")).collect()

    def exact(a, t):
        return Fraction((n * a - t * n_c) ** 2, t * (n - t))

    keys = {(r.n_tc, r.n_t): (r.k.whole, r.k.frac, r.k.frac2) for r in got}
    for x in keys:
        for y in keys:
            ex, ey = exact(*x), exact(*y)
            if ex == ey:
                assert keys[x] == keys[y]
            else:
                assert (keys[x] > keys[y]) == (ex > ey)
