"""Running document counts, and the top terms, over a stream of reviews.

Each arriving review is turned into its count keys: one ``N`` key, one ``C``
key for its category, and a ``T`` and a ``TC`` key per distinct term. A single
streaming ``groupBy(kind, term, category).count()`` keeps the running counts
in the state store, which the query checkpoint makes durable across
restarts. No watermark is used: a review counts whenever it arrives, however
old its review date, so the state holds one row per key (bounded by the
vocabulary times the categories, not by the number of reviews).

In update mode each micro-batch emits the keys whose count changed, with
their new totals. ``foreachBatch`` replaces those rows in the published counts
table (a new version is written and then published), and can then rescore
and publish the top-k table. Replacing values rather than adding them makes a
replayed batch harmless, so a restart never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termselect.functions.tokens import is_term, raw_tokens
from termselect.operators.selection import DEFAULT_K, top_terms
from termselect.operators.text import labeled_documents
from termselect.plans.staged import scores_from_counts
from termselect.sources.stages import COUNTS_SCHEMA, load_stage, replace_rows, save_stage

COUNT_KEYS = ["kind", "term", "category"]


def count_keys(docs: DataFrame, stopwords: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """``kind, term, category`` rows: the count keys of every document.

    Works on batch and streaming DataFrames alike; counting these rows by key
    gives the four count families in one aggregation.
    """
    null = F.lit(None).cast("string")
    distinct = F.array_distinct(raw_tokens(text_col))
    per_doc = docs.select("category", F.explode(F.concat(distinct, F.array(null))).alias("term"))
    per_doc = per_doc.filter(F.col("term").isNull() | is_term(F.col("term"), stopwords or []))
    keys = F.when(
        F.col("term").isNull(),
        F.array(
            F.struct(F.lit("N").alias("kind"), null.alias("term"), null.alias("category")),
            F.struct(F.lit("C").alias("kind"), null.alias("term"), F.col("category").alias("category")),
        ),
    ).otherwise(
        F.array(
            F.struct(F.lit("T").alias("kind"), F.col("term").alias("term"), null.alias("category")),
            F.struct(F.lit("TC").alias("kind"), F.col("term").alias("term"), F.col("category").alias("category")),
        )
    )
    return per_doc.select(F.explode(keys).alias("k")).select("k.kind", "k.term", "k.category")


def running_counts(reviews: DataFrame, stopwords: list[str] | None, text_col: str = "review_text", category_col: str = "category") -> DataFrame:
    """Streaming aggregation of the count keys of labelled reviews."""
    docs = labeled_documents(reviews, text_col, category_col)
    return count_keys(docs, stopwords).groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("n_docs"))


def start_count_stream(
    reviews: DataFrame,
    stopwords: list[str] | None,
    counts_dir: str,
    checkpoint: str,
    top_dir: str | None = None,
    k: int = DEFAULT_K,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``counts_dir`` (and, if given, the top-k table ``top_dir``) current."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        replace_rows(spark, counts_dir, batch, COUNT_KEYS, COUNTS_SCHEMA)
        if top_dir is not None:
            counts = load_stage(spark, counts_dir, COUNTS_SCHEMA)
            save_stage(top_terms(scores_from_counts(counts), k), top_dir)

    writer = (
        running_counts(reviews, stopwords)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

