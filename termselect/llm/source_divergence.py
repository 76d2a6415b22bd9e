"""How the sources of each language differ in their words, and by which words.

Terms are counted per language and source. Within each source a term has a price: its
smoothed share of the source's words in billionths. Two sources diverge by the squared
differences of their prices, each in units of the second one's price.

Most terms are missing from most sources. The counts of a block of terms form a sparse
matrix of sources by terms; two sources are compared by walking down its quadtree
together (see ``quadtree``), so terms that neither has cost nothing one by one. Blocks
have a bounded number of terms and are worked on apart; their sums are added up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termselect.llm.long_texts import parts
from termselect.llm.quadtree import QuadTree, pair_sums
from termselect.llm.words import read_documents
from termselect.plans.materialize import broadcast_if_small, materialize

# A term is a run of letters: ASCII letters and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
BORDER = re.compile(r"[\x00-\x40\x5B-\x60\x7B-\x7F]")
SMALL_LETTERS = bytes(range(256)).lower()  # maps A-Z only

# Terms a task counts before it passes the counts on.
COUNTED_TERMS = 300_000
# Terms of one block, whose matrix is walked in one piece.
BLOCK_TERMS = 4096


def fold_ascii(text: str) -> str:
    """A-Z in lower case, all other letters as they are."""
    return text.encode().translate(SMALL_LETTERS).decode()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of and documents with each term, per language and source.

    A row with a null term tells that the group occurs.
    """
    found, docs = defaultdict(Counter), defaultdict(Counter)

    def told() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in found.items():
            size = len(terms) + 1
            columns = [
                pa.array([lang] * size, pa.string()),
                pa.array([source] * size, pa.string()),
                pa.array([None, *terms], pa.string()),
                pa.array([0, *terms.values()], pa.int64()),
                pa.array([0, *map(docs[lang, source].__getitem__, terms)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "n_docs"])
        found.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            own = found[lang, source]
            distinct = set()
            for part in parts(text, BORDER):
                terms = TERM.findall(fold_ascii(part))
                own.update(terms)
                distinct.update(terms)
            docs[lang, source].update(distinct)
        if sum(map(len, found.values())) > COUNTED_TERMS:
            yield from told()
    yield from told()


def price(count: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term in billionths, plus one, in exact arithmetic."""
    wide = lambda c: c.cast("decimal(20,0)")
    billions = (F.lit(10**9).cast("decimal(10,0)") * wide(count + 1)).cast("decimal(38,0)")
    whole = wide(total + n_terms)
    return ((billions - billions % whole) / whole).cast("long") + 1


def _block_sums(cells: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every ordered pair of sources over the terms of one block."""
    groups = groups.sort_values("source")
    names = groups["source"].to_numpy()
    column, terms = pd.factorize(cells["term"])
    row = np.searchsorted(names, cells["source"].to_numpy()) if len(cells) else np.zeros(0, np.int64)
    # Terms of the same sources stand side by side, which leaves larger squares empty.
    order = np.lexsort((np.bincount(column, row, len(terms)), np.bincount(column, minlength=len(terms))))
    column = np.argsort(order)[column] if len(cells) else column
    tree = QuadTree(row, column, cells["price"].to_numpy(np.int64), groups["empty_price"].to_numpy(np.int64), len(terms))
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": groups["lang"].iloc[0], "source": names[one], "item": names[other], "value": pair_sums(tree)[one, other]})


def source_divergence(docs: DataFrame, least_docs: int = 3, ranks: int = 200, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Divergence of the sources of each language, and the terms each source has too many of.

    ``docs`` has the columns lang, source and text, of which nulls count as empty. A
    language keeps the terms of at least ``least_docs`` of its documents; repeated rows
    are documents of their own.

    Returns lang, source, part, item, value and rank. Part ``pair`` has a row for each
    other source of the language. Part ``term`` has up to ``ranks`` terms that the source
    uses more than its language does, by their divergence. Ties go by the item. An empty
    table gives no rows; a source without terms is compared like any other.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, n_docs long")
    counts = materialize(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))

    of_lang = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
    kept = materialize(counts.drop("n_docs").join(of_lang.where(F.col("n_docs") >= least_docs).drop("n_docs"), ["lang", "term"]))
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total"))
    groups = (
        counts.where("term is null").select("lang", "source")
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "n_terms", "lang_total"])
    )
    groups = materialize(groups)
    priced = kept.join(broadcast_if_small(groups, materialized=True), ["lang", "source"])
    priced = priced.withColumn("price", price(F.col("n"), F.col("total"), F.col("n_terms")))

    block = lambda of, n_terms: F.pmod(of, F.greatest(F.lit(1), F.ceil(n_terms / block_terms)))
    cells = priced.select("lang", block(F.xxhash64("term"), F.col("n_terms")).alias("block"), "source", "term", "price")
    # Where no term is kept, nothing is priced and every divergence is 0.
    empty = F.when(F.col("n_terms") > 0, price(F.lit(0), F.col("total"), F.greatest("n_terms", F.lit(1)))).otherwise(1)
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(1), F.ceil(F.col("n_terms") / block_terms)) - 1))
    sides = groups.select("lang", "source", empty.alias("empty_price"), blocks.alias("block"))
    sums = cells.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")).applyInPandas(_block_sums, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    of_all = price(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    more = priced.withColumn("q", of_all).where("price > q")
    terms = more.select("lang", "source", F.col("term").alias("item"), F.expr("(price - q) * (price - q) div q").alias("value"), F.lit("term").alias("part"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("rank", F.row_number().over(ranked)).select(columns)
    terms = terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= ranks).select(columns)
    return pairs.unionByName(terms)


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of ``documents``, as ``source_divergence`` returns it."""
    return source_divergence(read_documents(spark, folder))
