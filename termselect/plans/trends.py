"""Terms that a category suddenly uses more often than in the year before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termselect.functions.chisq import chi_square_col, product
from termselect.operators.text import labeled_documents
from termselect.plans.materialize import broadcast_if_small
from termselect.plans.term_selection import counted_pairs

MONTHS_BEFORE = 12


def rising_terms(
    df: DataFrame,
    day: Column,
    stopwords: list[str] | None = None,
    text_col: str = "review_text",
    category_col: str = "category",
    min_docs: int = 5,
    min_chi2: float = 10.83,
) -> DataFrame:
    """``category, month, term, n_month, chi2`` of terms on the rise; ``month`` is its first day.

    Each month of a category is compared with the category's twelve calendar months before
    it, by the chi-square statistic of "the document is of this month" against "it contains
    the term" (10.83 is exceeded by chance once in a thousand times). The text is counted
    once by month; the sums over thirteen months come from those counts. Rows without a
    day are left out.
    """
    months = df.withColumn("month", (F.year(day) * 12 + F.month(day) - 1).cast("int")).where("month is not null")
    counted = counted_pairs(labeled_documents(months, text_col, category_col, keep=["month"]), stopwords, by=["month"])
    year = Window.partitionBy("category", "term").orderBy("month").rangeBetween(-MONTHS_BEFORE, 0)
    summed = counted.withColumn("n_year", F.sum("n_docs").over(year))
    # Rows without a term count all documents.
    sizes = summed.where("term is null").select("category", "month", F.col("n_docs").alias("n_m"), F.col("n_year").alias("n"))
    terms = summed.where(F.col("term").isNotNull() & (F.col("n_docs") >= min_docs))
    terms = terms.select("category", "month", "term", F.col("n_docs").alias("n_month"), F.col("n_year").alias("n_t"))
    joined = terms.join(broadcast_if_small(sizes), ["category", "month"]).where("n_m < n and n_t < n")
    more = joined.where(product(F.col("n"), F.col("n_month")) > product(F.col("n_t"), F.col("n_m")))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.pmod("month", F.lit(12)) + 1, F.lit(1))
    scored = more.select("category", first_day.alias("month"), "term", "n_month", chi_square_col("n_month", "n_t", "n_m", "n").alias("chi2"))
    return scored.where(F.col("chi2") >= min_chi2)
