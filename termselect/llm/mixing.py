"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of copies it should have. Of all rates
between 0 and a limit that give each source its target number of words, entropy
balancing takes those closest to 1. They are exponentially tilted in the
document's size, with one multiplier per source, which maximises a convex dual.

Newton's method finds the multipliers. Documents of one source and size have the
same rate, so each step runs over counts by source and size, not over documents.
Rates are then rounded into whole copies, from the largest size to the smallest,
each size making up for the rounding error so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termselect.llm.words import read_documents, word_count
from termselect.plans.materialize import materialize

MAX_COPIES = 2
# Share of a source's target that a Newton solution may miss; rounding makes up for it.
TOLERANCE = 1e-4
MAX_STEPS = 60
# Documents of one source and size that are ranked together.
RANK_ROWS = 200


def weighted_targets(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """Target words of each source (columns source_no from 0, source_size): adds target.

    Sources weigh ``weights`` in turn and share ``share`` times all words. No target
    exceeds ``MAX_COPIES`` times its source's size; what is above is shared anew by
    weight. That is one common level: each target is the smaller of its limit and
    level times weight, and the level follows from running sums in the order in
    which sources reach their limit. There is one row per source.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    s = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(MAX_COPIES)).withColumn("full", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy()
    upto = Window.orderBy("full", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * share
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    level = (total - F.coalesce(F.sum("limit").over(upto), F.lit(0.0))) / open_weight
    # The first source that stays below its limit sets the level.
    levels = s.withColumn("level", level).withColumn("level", F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "source_no", "level"))).over(everything)["level"])
    target = F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight")))
    return levels.select("source_no", "source_size", target.alias("target"))


def _rate(multiplier, size):
    """Tilted rate of a document: 1 at multiplier 0, always between 0 and MAX_COPIES."""
    return F.lit(float(MAX_COPIES)) / (1 + (MAX_COPIES - 1) * F.exp(F.least(F.lit(700.0), -multiplier * size)))


def balance(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Multiplier of every source: columns source_no, target, mean and multiplier.

    ``counts`` has source_no, size and n (documents of that size); ``targets`` has
    source_no, source_size and target. Each step sums words and their slope by source
    and takes a Newton step, or halves the interval known to hold the answer where
    that step leaves it. A source whose target is its limit gets all copies.
    """
    means = counts.groupBy("source_no").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    state = targets.join(means, "source_no").select(
        "source_no", "target", "mean",
        F.when(F.col("target") >= F.col("source_size") * MAX_COPIES * (1 - 1e-9), F.lit(float("inf"))).otherwise(F.lit(0.0)).alias("multiplier"),
        F.lit(-float("inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(False).alias("done"),
    )
    state = materialize(state.withColumn("done", (F.col("multiplier") > 0) | (F.col("target") <= 0)))
    for _ in range(MAX_STEPS):
        if state.where("not done").isEmpty():
            break
        size = F.col("size") / F.col("mean")
        rate = _rate(F.col("multiplier"), size)
        words = F.col("n") * F.col("size") * rate
        sums = counts.join(state.where("not done"), "source_no").groupBy("source_no").agg(
            # Decimal sums do not depend on the order of the rows, so reruns agree.
            F.sum(words.cast("decimal(28,6)")).cast("double").alias("words"),
            F.sum((words * (1 - rate / MAX_COPIES) * size).cast("decimal(28,6)")).cast("double").alias("slope"),
        )
        now = state.join(sums, "source_no", "left").withColumn("over", F.col("words") - F.col("target"))
        now = now.withColumn("low", F.when(F.col("over") < 0, F.col("multiplier")).otherwise(F.col("low")))
        now = now.withColumn("high", F.when(F.col("over") > 0, F.col("multiplier")).otherwise(F.col("high")))
        reach = 4 * F.greatest(F.lit(1.0), F.abs("multiplier"))
        step = F.least(reach, F.greatest(-reach, F.try_divide(-F.col("over"), F.col("slope"))))
        newton = F.col("multiplier") + F.coalesce(step, -F.signum("over") * reach)
        half = (F.col("low") + F.col("high")) / 2
        close = F.abs("over") <= TOLERANCE * F.col("target")
        state = materialize(
            now.select(
                "source_no", "target", "mean",
                F.when(F.col("done") | close, F.col("multiplier")).when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(half).alias("multiplier"),
                "low", "high", (F.col("done") | close).alias("done"),
            )
        )
    return state.select("source_no", "target", "mean", "multiplier")


def _round_copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each size of one source, largest first, carrying the error in words."""
    cells = cells.sort_values("size", ascending=False, ignore_index=True)
    copies = np.zeros(len(cells), np.int64)
    error = float(cells["target"].iloc[0]) - float((cells["n"] * cells["size"] * cells["rate"]).sum())
    for i, (size, n, rate) in enumerate(zip(cells["size"].tolist(), cells["n"].tolist(), cells["rate"].tolist())):
        wanted = n * size * rate + error
        copies[i] = min(MAX_COPIES * n, max(0, round(wanted / size)))
        error = wanted - copies[i] * size
    return pd.DataFrame({"source_no": cells["source_no"], "size": cells["size"], "n": cells["n"], "copies": copies})


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """Copies of every document so that each source comes to its target number of words.

    ``docs`` has doc_id, text and source. Returns doc_id, key (hash of the row's
    doc_id, source and text), size (words), source_size, target and copies, one row per row of
    ``docs``. Sources are taken in code-point order, null last as a source of its own.
    Documents without words get one copy. The result does not depend on the order or
    partitioning of the rows.
    """
    key = F.xxhash64("doc_id", "source", "text").alias("key")
    sized = materialize(docs.select("doc_id", "source", key, word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1))
    targets = materialize(weighted_targets(sources.select("source_no", "source_size"), weights, share))
    numbered = sized.join(sources.select(F.col("source").alias("name"), "source_no"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    counts = materialize(numbered.where("size > 0").groupBy("source_no", "size").agg(F.count("*").alias("n")))

    cells = counts.join(balance(counts, targets), "source_no")
    cells = cells.select("source_no", "size", "n", "target", _rate(F.col("multiplier"), F.col("size") / F.col("mean")).alias("rate"))
    # One row per size of a source: as many as its longest text has words at most.
    copies = materialize(cells.groupBy("source_no").applyInPandas(_round_copies, "source_no int, size long, n long, copies long"))

    # Documents of one size share its copies evenly. Which ones get one more is decided by
    # hash order, in groups of bounded size that each have their part of the remainder.
    shared = numbered.join(copies, ["source_no", "size"], "left").withColumn("part", F.pmod(F.col("key"), (F.floor(F.col("n") / RANK_ROWS) + 1)))
    parts = shared.where("size > 0").groupBy("source_no", "size", "part").agg(F.count("*").alias("rows"), F.first("n").alias("n"), F.first("copies").alias("copies"))
    upto = F.sum("rows").over(Window.partitionBy("source_no", "size").orderBy("part"))
    extra = F.col("copies") % F.col("n")
    quota = F.floor(upto * extra / F.col("n")) - F.floor((upto - F.col("rows")) * extra / F.col("n"))
    quotas = parts.select("source_no", "size", "part", quota.alias("quota"))
    place = F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy("key", "doc_id"))
    ranked = shared.where("size > 0").withColumn("place", place).join(quotas, ["source_no", "size", "part"])
    taken = ranked.select("source_no", "doc_id", "key", "size", (F.floor(F.col("copies") / F.col("n")) + (F.col("place") <= F.col("quota")).cast("int")).alias("copies"))
    empty = numbered.where("size = 0").select("source_no", "doc_id", "key", "size", F.lit(1).cast("long").alias("copies"))
    return taken.union(empty).join(targets, "source_no").select("doc_id", "key", "size", "source_size", "target", "copies")


def take_copies(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, columns as they are named."""
    copies = materialize(mix_sources(docs, weights, share).where("copies > 0").select("key", "copies"))
    row = docs.select(F.xxhash64("doc_id", "source", "text").alias("key"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    # Rows that repeat one another share a key: each key's copies are summed and its text is taken once.
    total = copies.groupBy("key").agg(F.sum("copies").alias("copies"))
    once = row.join(total, "key").dropDuplicates(["key"])
    return once.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every row of ``documents``.

    Columns: doc_id, size, source_size, target (of the document's source) and taken
    (words, repeats counted).
    """
    mixed = mix_sources(read_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
