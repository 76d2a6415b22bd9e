"""Words that follow each other more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termselect.functions.chisq import chi_square_col, product
from termselect.functions.tokens import MIN_TERM_LENGTH
from termselect.plans.materialize import materialize


def neighbour_counts(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``first, second, n_pair``: occurrences of every pair of neighbouring tokens of a document."""
    tokens = F.col(tokens_col)
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    pairs = docs.select(F.inline(F.arrays_zip(F.slice(tokens, 1, n), F.slice(tokens, 2, n))).alias("first", "second"))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n_pair"))


def attach_margins(pairs: DataFrame, min_pairs: int = 1) -> DataFrame:
    """Pairs of at least ``min_pairs`` occurrences with n_first, n_second and n.

    The margins are sums of all pair counts by the first and by the second token, so the
    text is read once. ``pairs`` is a saved table, since it is read several times.
    """
    firsts = pairs.groupBy("first").agg(F.sum("n_pair").alias("n_first"))
    seconds = pairs.groupBy("second").agg(F.sum("n_pair").alias("n_second"))
    kept = pairs.where(F.col("n_pair") >= min_pairs)
    return kept.join(firsts, "first").join(seconds, "second").withColumn("n", pairs.agg(F.sum("n_pair")).scalar())


def associated_pairs(docs: DataFrame, stopwords: DataFrame, tokens_col: str = "tokens", min_pairs: int = 5, min_length: int = MIN_TERM_LENGTH) -> DataFrame:
    """``first, second, n_pair, chi2, n`` of pairs that occur more often than chance; ``n`` counts all pairs.

    The score is the chi-square statistic of "the first token is this one" against "the
    second token is that one" over all pairs of neighbours. Short tokens and stopwords
    (column ``word``, of any number) count as neighbours but are not reported.
    """
    joined = attach_margins(materialize(neighbour_counts(docs, tokens_col)), min_pairs)
    more = joined.where(product(F.col("n"), F.col("n_pair")) > product(F.col("n_first"), F.col("n_second")))
    for side in ("first", "second"):
        more = more.where(F.length(side) >= min_length).join(stopwords.select(F.col("word").alias(side)), side, "left_anti")
    return more.select("first", "second", "n_pair", chi_square_col("n_pair", "n_first", "n_second", "n").alias("chi2"), "n")


def collocations(docs: DataFrame, stopwords: DataFrame, tokens_col: str = "tokens", min_pairs: int = 5, min_length: int = MIN_TERM_LENGTH) -> DataFrame:
    """``first, second, n_pair, chi2`` of pairs that occur more often than chance; see ``associated_pairs``."""
    return associated_pairs(docs, stopwords, tokens_col, min_pairs, min_length).drop("n")


def phrase_positions(docs: DataFrame, phrases: DataFrame, id_col: str, tokens_col: str = "tokens") -> DataFrame:
    """``id_col, at``: where (from 0, in order) the phrases of each document start that has any.

    Documents are read from left to right and phrases do not overlap. So of phrases that
    start at neighbouring tokens every other one counts, beginning with the first. Only
    places where a phrase may start are shuffled, not the text.
    """
    tokens = F.col(tokens_col)
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    pairs = docs.select(id_col, F.posexplode(F.arrays_zip(F.slice(tokens, 1, n).alias("first"), F.slice(tokens, 2, n).alias("second"))).alias("pos", "pair"))
    starts = pairs.select(id_col, "pos", "pair.first", "pair.second").join(phrases.select("first", "second"), ["first", "second"])
    in_order = Window.partitionBy(id_col).orderBy("pos")
    runs = starts.select(id_col, "pos", (F.col("pos") - F.row_number().over(in_order)).alias("run"))
    turn = F.row_number().over(Window.partitionBy(id_col, "run").orderBy("pos"))
    return runs.withColumn("turn", turn).where("turn % 2 = 1").groupBy(id_col).agg(F.sort_array(F.collect_list("pos")).alias("at"))


def joined_phrases(tokens: Column, at: Column) -> Column:
    """The phrases that start at the given places, each as one string with a space."""
    return F.transform(at, lambda p: F.concat_ws(" ", F.get(tokens, p), F.get(tokens, p + 1)))


def outside_phrases(tokens: Column, at: Column) -> Column:
    """The tokens that belong to none of the phrases that start at the given places."""
    edges = F.concat(F.array(F.lit(-2)), at, F.array(F.size(tokens)))
    gap = lambda i: F.slice(tokens, F.get(edges, i) + 3, F.get(edges, i + 1) - F.get(edges, i) - 2)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(at)), gap))
