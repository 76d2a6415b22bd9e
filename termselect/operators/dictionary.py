"""Numbering the terms of a dictionary and encoding documents by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termselect.plans.materialize import broadcast_if_small, materialize


def number_terms(terms: DataFrame, col: str = "term", number: str = "number") -> DataFrame:
    """Number distinct terms from 0 in code-point order.

    The terms are dealt out by range, numbered within each range and moved up by the
    sizes of the ranges before it, so a dictionary of any length is sorted by many tasks.
    Only the ranges' sizes, one row each, come together.
    """
    ranges = materialize(terms.select(col).distinct().repartitionByRange(col).withColumn("part", F.spark_partition_id()))
    sizes = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(col)) - 1
    numbered = ranges.withColumn("own", own).join(F.broadcast(offsets), "part")
    return numbered.select(col, (F.col("offset") + F.col("own")).cast("int").alias(number))


def encode_terms(docs: DataFrame, numbered: DataFrame, tokens_col: str = "tokens", out: str = "features") -> DataFrame:
    """Replace each document's terms by the sorted numbers of those in the dictionary.

    ``docs`` is a saved table, since it is read twice. Every row stays, rows without
    dictionary terms with an empty list. Only the numbers found are shuffled, never the
    terms or the other columns twice over.
    """
    row = "row of the table"
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    terms = rows.select(row, F.explode(F.array_distinct(tokens_col)).alias("term"))
    found = terms.join(broadcast_if_small(numbered.select("term", "number")), "term")
    lists = found.groupBy(row).agg(F.array_sort(F.collect_list("number")).alias(out))
    encoded = rows.join(lists, row, "left").withColumn(out, F.coalesce(out, F.array().cast("array<int>")))
    return encoded.drop(row, tokens_col)
