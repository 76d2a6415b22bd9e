"""Folding and separators agree with Python's Unicode rules on every code point."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import functions as F

from termselect.functions.casefold import fold_case_col, strip_pattern
from termselect.functions.tokens import separator_pattern


def _all_chars():
    return [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF and c != 0]


def test_fold_equals_casefold_on_every_assigned_code_point(spark):
    """Every code point Python's Unicode tables assign folds exactly as ``str.casefold``.

    Code points that are unassigned in Python's tables (newer than its Unicode
    version) are left out: ``str.casefold`` cannot know their mappings, while
    Spark's ``lower`` may apply the newer standard's.
    """
    chars = [ch for ch in _all_chars() if unicodedata.category(ch) != "Cn"]
    # Each character alone and after a letter, so context rules (final sigma) are exercised.
    rows = [(ch,) for ch in chars] + [("A" + ch,) for ch in chars[::7]] + [("ΟΔΟΣ",), ("Σ",), ("aΣ b",)]
    df = spark.createDataFrame(rows, "c string")
    got = df.select("c", fold_case_col("c").alias("f")).collect()
    wrong = [(r.c, r.f) for r in got if r.f != r.c.casefold()]
    assert wrong == []


def test_fold_of_newer_code_points_is_a_single_lower_case_step(spark):
    newer = [ch for ch in _all_chars() if unicodedata.category(ch) == "Cn"]
    df = spark.createDataFrame([(ch,) for ch in newer], "c string")
    got = df.select("c", fold_case_col("c").alias("f"), F.lower("c").alias("l")).collect()
    assert all(r.f == r.l and len(r.f) == 1 for r in got)


def test_separators_are_white_space_digits_and_delimiters(spark):
    chars = _all_chars()
    df = spark.createDataFrame([(ch,) for ch in chars], "c string")
    matched = {r.c for r in df.filter(F.col("c").rlike("^" + separator_pattern() + "$")).collect()}
    delims = set("()[]{}.!?,;:+=-_\"'`~#@&*%€$§\\/")
    expected = {ch for ch in chars if ch.isspace() or ch.isdecimal() or ch in delims}
    assert matched == expected


def test_strip_removes_python_white_space(spark):
    texts = [" a ", "　b ", "\x1c c \x85", "​d​", "\t\r\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(F.regexp_replace("t", strip_pattern(), "").alias("s")).collect()]
    assert got == [t.strip() for t in texts]
