"""Streaming ingestion of raw review lines with a quarantine side output.

Files of raw lines arrive in a folder. Two Structured Streaming queries read
the same source with the declared line schema: one appends the strictly valid
records to the review table, the other appends skipped lines (with their
reason) to the quarantine table. Both write with the file sink, whose commit
log and the query checkpoint make each line land exactly once, whatever the
batching and however often the queries are stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from termselect.sources.review_lines import quarantine_review_lines, scan_reviews

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Streaming DataFrame of raw lines arriving as files in ``source_dir``."""
    reader = spark.readStream.schema(LINE_SCHEMA).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def start_review_scan(
    lines: DataFrame,
    reviews_dir: str,
    quarantine_dir: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two queries (kept records, quarantined lines); return them."""
    kept = scan_reviews(lines, keep_columns=["line_id"])
    bad = quarantine_review_lines(lines, keep_columns=["line_id", "file_name", "line_no"])
    queries = []
    for name, df, out in (("reviews", kept, reviews_dir), ("quarantine", bad, quarantine_dir)):
        writer = (
            df.writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries
