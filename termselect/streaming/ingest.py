"""Watching the input: arrivals per day and category, and vocabulary growth.

Both run on the review stream with the day taken from ``ingested_at`` (UTC),
the time a record reached the platform. Late records count on the day they
arrived, so no record is ever dropped and no watermark is set; the state
holds one row per (day, category) and one per term, bounded by the calendar
and the vocabulary.

Results are published with ``foreachBatch`` by replacing the changed rows of
a table (see ``replace_rows``), which makes replayed batches harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from termselect.functions.tokens import is_term, raw_tokens
from termselect.operators.text import class_label
from termselect.sources.stages import load_stage, replace_rows

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("ingest_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("n_reviews", T.LongType()),
    ]
)

FIRST_DAY_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("first_date", T.DateType()),
    ]
)


def ingest_date(col: str = "ingested_at"):
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def daily_counts(reviews: DataFrame) -> DataFrame:
    """``ingest_date, category, n_reviews``: arrivals per UTC day and class label."""
    return reviews.groupBy(ingest_date().alias("ingest_date"), class_label("category").alias("category")).agg(
        F.count(F.lit(1)).alias("n_reviews")
    )


def first_days(reviews: DataFrame, stopwords: list[str] | None, text_col: str = "review_text") -> DataFrame:
    """``term, first_date``: the earliest arrival day of a review containing the term."""
    terms = reviews.select(
        ingest_date().alias("day"), F.explode(F.array_distinct(raw_tokens(text_col))).alias("term")
    ).filter(is_term(F.col("term"), stopwords or []))
    return terms.groupBy("term").agg(F.min("day").alias("first_date"))


def new_terms_per_day(first: DataFrame, days: DataFrame) -> DataFrame:
    """``ingest_date, n_new_terms, n_terms_total`` for every day with arrivals.

    ``days`` lists the arrival days. The running total is a window over the
    days, one row per calendar day, so its single partition stays small.
    """
    per_day = first.groupBy(F.col("first_date").alias("ingest_date")).agg(F.count(F.lit(1)).alias("n_new_terms"))
    all_days = days.select("ingest_date").distinct()
    joined = all_days.join(per_day, "ingest_date", "left").withColumn(
        "n_new_terms", F.coalesce("n_new_terms", F.lit(0)).cast("long")
    )
    w = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn("n_terms_total", F.sum("n_new_terms").over(w).cast("long"))


def _start(df: DataFrame, table_dir: str, keys: list[str], schema: T.StructType, checkpoint: str, available_now: bool) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_rows(batch.sparkSession, table_dir, batch, keys, schema)

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_daily_counts(reviews: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(daily_counts(reviews), table_dir, ["ingest_date", "category"], DAILY_SCHEMA, checkpoint, available_now)


def start_first_days(
    reviews: DataFrame, stopwords: list[str] | None, table_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    return _start(first_days(reviews, stopwords), table_dir, ["term"], FIRST_DAY_SCHEMA, checkpoint, available_now)


def published(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    return load_stage(spark, table_dir, schema)
