"""The text report: one line per category, then the merged dictionary.

A category line is ``category term:score term:score ...`` in rank order, with
single spaces and no escaping; scores print as the shortest decimal that reads
back as the same double. Categories come in code-point order (upper case
before lower case). The last line lists every selected term in code-point
order and is always present, empty when nothing was selected.

The report is small by construction (at most k terms per category), so the
final assembly runs on the selected rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termselect.functions.numbers import score_text


def category_lines(top: DataFrame) -> DataFrame:
    """``category, line`` for every category with selected terms."""
    pieces = top.select("category", "rank", F.concat(F.col("term"), F.lit(":"), score_text("chi2")).alias("piece"))
    grouped = pieces.groupBy("category").agg(F.array_sort(F.collect_list(F.struct("rank", "piece"))).alias("p"))
    return grouped.select(
        "category",
        F.concat(F.col("category"), F.lit(" "), F.array_join(F.transform("p", lambda s: s["piece"]), " ")).alias("line"),
    )


def dictionary_line(top: DataFrame) -> DataFrame:
    """One row: the sorted distinct selected terms joined by spaces ('' if none)."""
    terms = top.select("term").distinct()
    return terms.agg(F.coalesce(F.array_join(F.array_sort(F.collect_list("term")), " "), F.lit("")).alias("line"))


def report(top: DataFrame) -> DataFrame:
    """``line_no, line``: category lines in category order, then the dictionary line.

    Line numbers come from ranking the lines by (section, category), where the
    dictionary line sorts last; the whole report has at most one line per
    category plus one.
    """
    lines = category_lines(top).select(F.lit(0).alias("section"), "category", "line")
    last = dictionary_line(top).select(F.lit(1).alias("section"), F.lit(None).cast("string").alias("category"), "line")
    both = lines.unionByName(last)
    # A global row_number over at most (#categories + 1) rows.
    w = Window.orderBy(F.col("section"), F.col("category").asc_nulls_last())
    return both.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report lines that differ between two selections: ``category, before, after, change``.

    Category lines are matched by category and the dictionary line by itself
    (category null); ``change`` is ``added``, ``removed`` or ``changed``.
    Unchanged lines have no row. Both reports have at most one line per
    category plus one, so the comparison is a small full outer join.
    """

    def lines(top: DataFrame) -> DataFrame:
        cats = category_lines(top).select("category", "line")
        last = dictionary_line(top).select(F.lit(None).cast("string").alias("category"), "line")
        return cats.unionByName(last)

    b = lines(before).select(F.col("category").alias("b_category"), F.col("line").alias("before"))
    a = lines(after).select(F.col("category").alias("a_category"), F.col("line").alias("after"))
    joined = b.join(a, F.col("b_category").eqNullSafe(F.col("a_category")), "full_outer")
    change = (
        F.when(F.col("before").isNull(), F.lit("added"))
        .when(F.col("after").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return joined.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.coalesce("a_category", "b_category").alias("category"), "before", "after", change.alias("change")
    )
