"""Term selection in which misspelt words count as the words they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termselect.functions.tokens import long_enough, raw_tokens, without_stopwords
from termselect.operators.selection import DEFAULT_K, top_terms
from termselect.operators.text import labeled_documents
from termselect.plans.materialize import broadcast_if_small, materialize
from termselect.plans.term_selection import score_documents


def _shortened(words: DataFrame) -> DataFrame:
    """Every word as it is (``at`` = 0) and without each of its letters (``at`` from 1, ``letter``)."""
    cut = lambda i: F.struct(
        F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word"))).alias("rest"),
        i.alias("at"),
        F.substring("word", i, F.lit(1)).alias("letter"),
    )
    whole = F.array(F.struct(F.col("word").alias("rest"), F.lit(0).alias("at"), F.lit("").alias("letter")))
    return words.select("word", "n", F.inline(F.concat(whole, F.transform(F.sequence(F.lit(1), F.length("word")), cut))))


def misspellings(counts: DataFrame, stopwords: DataFrame, times: int = 20, min_length: int = 5) -> DataFrame:
    """``word, right``: words that are rare beside a word one edit away, and what they stand for.

    ``counts`` has each word with its number of documents ``n``. A word stands for the
    most frequent word that is one edit away and at least ``times`` as frequent (on a tie
    the first one), and if that is misspelt too, for what that one stands for. An edit
    inserts, removes or replaces a letter or swaps two neighbours.

    Words one edit apart are equal once a letter is taken from one or both of them, so
    they meet in a join on the shortened words and no word is compared with all others.
    """
    rare = counts.where(F.length("word") >= min_length).join(stopwords.select("word"), "word", "left_anti")
    frequent = counts.where(F.col("n") >= times)
    a = _shortened(rare)
    b = _shortened(frequent).toDF("near", "n_near", "rest", "at_near", "letter_near")
    one_longer = (F.col("at") == 0) != (F.col("at_near") == 0)
    replaced = F.col("at") == F.col("at_near")
    swapped = (F.abs(F.col("at") - F.col("at_near")) == 1) & (F.col("letter") == F.col("letter_near"))
    more_frequent = F.col("n_near") >= times * F.col("n")
    near = a.join(b, "rest").where(more_frequent & (one_longer | replaced | swapped))
    best = F.min_by("near", F.struct(-F.col("n_near"), F.col("near")))
    found = materialize(near.groupBy("word").agg(best.alias("right")))
    # Each step leads to a far more frequent word, so a few rounds reach the end of every chain.
    while True:
        further = found.select(F.col("word").alias("right"), F.col("right").alias("next"))
        if found.join(further, "right", "left_semi").isEmpty():
            return found
        found = materialize(found.join(further, "right", "left").select("word", F.coalesce("next", "right").alias("right")))


def select_terms_by_spelling(
    df: DataFrame,
    stopwords: list[str],
    text_col: str = "review_text",
    category_col: str = "category",
    k: int = DEFAULT_K,
    times: int = 20,
) -> DataFrame:
    """``category, term, chi2, rank, variants`` of the best terms, misspelt words replaced first.

    ``variants`` lists the misspellings counted as the term. Only misspelt words are
    shuffled to their documents, not the text.
    """
    docs = labeled_documents(df, text_col, category_col)
    distinct = F.array_distinct(raw_tokens("text"))
    docs = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "category", distinct.alias("tokens")))
    words = docs.select("row", F.explode("tokens").alias("word"))
    counts = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("word <> ''"))
    wrong = misspellings(counts, df.sparkSession.createDataFrame([(w,) for w in stopwords], "word string"), times)
    fixes = words.join(broadcast_if_small(wrong, materialized=True), "word").groupBy("row").agg(F.collect_list("word").alias("wrong"), F.collect_list("right").alias("right"))
    nothing = F.array().cast("array<string>")
    mended = F.array_union(F.array_except("tokens", F.coalesce("wrong", nothing)), F.coalesce("right", nothing))
    terms = without_stopwords(long_enough(mended), stopwords)
    top = top_terms(score_documents(docs.join(fixes, "row", "left").select("category", terms.alias("terms")), tokens_col="terms"), k)
    variants = wrong.groupBy(F.col("right").alias("term")).agg(F.sort_array(F.collect_list("word")).alias("variants"))
    return top.join(variants, "term", "left").select(*top.columns, F.coalesce("variants", nothing).alias("variants"))
