"""Stopword lists: one word per line, trimmed, case-folded, blanks and repeats dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.functions.casefold import fold_case_col
from termselect.functions.tokens import strip_white_space


def stopword_table(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct folded words (column ``word``) from a DataFrame of raw lines."""
    word = fold_case_col(strip_white_space(F.col(line_col)))
    return lines.select(word.alias("word")).filter(F.length("word") > 0).distinct()


def read_stopword_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Stopword table from text files with one word per line."""
    paths = [path] if isinstance(path, str) else list(path)
    return stopword_table(spark.read.text(paths), "value")


def stopword_values(words: DataFrame | None) -> list[str]:
    """The stopwords as a sorted Python list, for use as a literal set.

    A stopword list is configuration of any length, which every task checks
    tokens against.
    """
    if words is None:
        return []
    return sorted({r.word for r in words.select("word").collect() if r.word})
