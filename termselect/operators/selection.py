"""Top-k selection per category and what is derived from the selected terms.

Top-k is ``row_number`` over a window by category, ordered by score
descending and then term ascending (code-point order), cut at k. Spark plans
this with a partial ``WindowGroupLimit`` before the shuffle, so each task sends
at most k rows per category and a large category never gathers all its
scored pairs in one task. Spark leaves that partial cut out for k over 1,000, so
``first_rows`` then cuts equal shares of each category before the final ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termselect.operators.scoring import KEY_FRAC, KEY_FRAC2, KEY_WHOLE
from termselect.plans.materialize import materialize

DEFAULT_K = 75

# Largest cut for which Spark itself limits the rows of each task before the shuffle.
PARTIAL_CUT_LIMIT = 1000
SHARES = 64


def first_rows(df: DataFrame, by: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 in the column ``rank``.

    No task ever sorts a whole large group: up to 1,000 rows Spark cuts each task's rows
    before the shuffle; beyond that the group is dealt out to shares by a hash of its rows,
    each share is cut to k rows, and only those are ranked together.
    """
    if k > PARTIAL_CUT_LIMIT:
        share = "share of the group"
        dealt = df.withColumn(share, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(SHARES)))
        within = Window.partitionBy(*by, share).orderBy(*order)
        df = dealt.withColumn(rank, F.row_number().over(within)).where(F.col(rank) <= k).drop(rank, share)
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(rank) <= k)


def _score_order(scores: DataFrame) -> list[Column]:
    if all(k in scores.columns for k in (KEY_WHOLE, KEY_FRAC, KEY_FRAC2)):
        return [F.col(KEY_WHOLE).desc(), F.col(KEY_FRAC).desc(), F.col(KEY_FRAC2).desc(), F.col("term").asc()]
    return [F.col("chi2").desc(), F.col("term").asc()]


def rank_scores(scores: DataFrame, by: list[str] | None = None, k: int | None = DEFAULT_K) -> DataFrame:
    """Rank scored pairs within each category; keep ranks up to ``k``.

    Rows with a null category, term or score are ignored. Ties on the exact
    score go to the smaller term, and exactly k rows are kept even when the
    next one ties.
    """
    by = by or []
    valid = scores.filter(F.col("category").isNotNull() & F.col("term").isNotNull() & F.col("chi2").isNotNull())
    if k is not None:
        return first_rows(valid, [*by, "category"], _score_order(valid), k)
    w = Window.partitionBy(*by, "category").orderBy(*_score_order(valid))
    return valid.withColumn("rank", F.row_number().over(w))


def top_terms(scores: DataFrame, k: int = DEFAULT_K, by: list[str] | None = None) -> DataFrame:
    """``category, term, chi2, rank`` for the k best terms of each category."""
    by = by or []
    return rank_scores(scores, by, k).select(*by, "category", "term", "chi2", F.col("rank").cast("int").alias("rank"))


def dictionary(top: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct selected terms (the merged dictionary)."""
    by = by or []
    return top.select(*by, "term").distinct()


def shared_terms(top: DataFrame) -> DataFrame:
    """Terms selected for two or more categories, with those categories and the best rank."""
    return (
        top.groupBy("term")
        .agg(
            F.countDistinct("category").alias("n_categories"),
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.min("rank").cast("int").alias("best_rank"),
        )
        .filter(F.col("n_categories") >= 2)
    )


def category_pair_overlap(top: DataFrame) -> DataFrame:
    """Shared selected terms and Jaccard index for every pair of categories.

    The result has one row per pair of categories with selected terms, so the table
    of categories (one row each) is joined with itself. Shared counts come from each
    term's own categories (at most one row per category and term), grouped by pair.
    """
    cats = materialize(top.groupBy("category").agg(F.count(F.lit(1)).alias("n_selected")))
    sizes_a = cats.select(F.col("category").alias("category_a"), F.col("n_selected").alias("n_a"))
    sizes_b = cats.select(F.col("category").alias("category_b"), F.col("n_selected").alias("n_b"))
    all_pairs = sizes_a.join(sizes_b, F.col("category_a") < F.col("category_b"))
    per_term = top.groupBy("term").agg(F.array_sort(F.collect_set("category")).alias("cats"))
    shared = (
        per_term.filter(F.size("cats") >= 2)
        .select(F.posexplode("cats").alias("i", "category_a"), "cats")
        .select("category_a", F.explode(F.slice("cats", F.col("i") + 2, F.size("cats"))).alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    joined = (
        all_pairs.join(shared, ["category_a", "category_b"], "left")
        .withColumn("n_shared", F.coalesce("n_shared", F.lit(0)).cast("long"))
    )
    return joined.select(
        "category_a",
        "category_b",
        "n_shared",
        (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("jaccard"),
    )


def dictionary_category_profile(top: DataFrame, pair_counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Documents of every category containing every dictionary term, zeros included.

    ``pair_counts`` is ``term, category, n_tc``; ``sizes`` is ``category, n_c`` for
    every category. The result has a row for each dictionary term and category, which
    is what a profile is; both tables have one row per term or category.
    """
    terms = materialize(dictionary(top).select("term"))
    grid = terms.crossJoin(materialize(sizes.select("category", "n_c")))
    observed = pair_counts.join(terms, "term", "left_semi")
    return (
        grid.join(observed, ["term", "category"], "left")
        .select(
            "term",
            "category",
            F.coalesce("n_tc", F.lit(0)).cast("long").alias("n_tc"),
            (F.coalesce("n_tc", F.lit(0)) / F.col("n_c")).alias("share"),
        )
    )


def dictionary_size_budget(scores: DataFrame, budget: int = 1000) -> DataFrame:
    """Largest per-category cut k whose merged dictionary has at most ``budget`` terms.

    The dictionary at cut k holds at least k terms, so no k above the budget
    can qualify and only ranks up to ``budget + 1`` are computed (a bounded
    top-k per category). The size at cut k is the number of terms whose best
    rank over categories is at most k.
    """
    limit = budget + 1
    ranked = rank_scores(scores, k=limit)
    best = ranked.groupBy("term").agg(F.min("rank").alias("best_rank"))
    per_rank = best.groupBy("best_rank").agg(F.count(F.lit(1)).alias("n_new"))
    most_scores = scores.filter(F.col("category").isNotNull() & F.col("term").isNotNull() & F.col("chi2").isNotNull())
    most = most_scores.groupBy("category").agg(F.count(F.lit(1)).alias("m")).agg(F.max("m").alias("K"))
    # At most budget + 2 candidate cuts, so the running total is a window over
    # one small partition whose size is set by the budget, not by the data.
    cuts = F.sequence(F.lit(0), F.least(F.coalesce(F.col("K"), F.lit(0)).cast("int"), F.lit(limit)))
    candidates = most.select(F.explode(cuts).alias("k"))
    sized = (
        candidates.join(per_rank.withColumnRenamed("best_rank", "k"), "k", "left")
        .withColumn(
            "n_terms",
            F.sum(F.coalesce("n_new", F.lit(0))).over(
                Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )
    return sized.filter(F.col("n_terms") <= budget).agg(
        F.max("k").cast("int").alias("k"), F.max_by("n_terms", "k").cast("long").alias("n_terms")
    )


def dictionary_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Terms in exactly one of two dictionaries: ``added`` (only after) or ``removed``."""
    b = before.select("term").distinct().withColumn("in_before", F.lit(True))
    a = after.select("term").distinct().withColumn("in_after", F.lit(True))
    both = b.join(a, "term", "full_outer")
    return both.filter(F.col("in_before").isNull() | F.col("in_after").isNull()).select(
        "term", F.when(F.col("in_after").isNull(), F.lit("removed")).otherwise(F.lit("added")).alias("change")
    )
