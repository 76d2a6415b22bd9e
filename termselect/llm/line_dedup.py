"""Removal of passages of several lines that repeat anywhere in the corpus.

A passage is two lines or more, or one long line. Every text is cut into its least
passages, which overlap: one from each line on and one up to each line. However short
a repeated passage is and whatever stands around it, its least passages repeat with it
and cover all of its lines.

Passages are told apart by 128-bit digests. The first occurrence (by doc_id, then
position) stays, later ones are removed. Only digests and positions are shuffled,
never text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.llm.words import WORD, read_documents
from termselect.plans.materialize import materialize


@dataclass(frozen=True)
class LineChunks:
    """The least passage that can be removed: lines that are not blank and their characters, or words of a single line."""

    min_lines: int = 2
    min_chars: int = 60
    min_words: int = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _row_key(doc_id: Column, text: Column) -> Column:
    """Tells rows apart that share a doc_id but not the text."""
    return F.xxhash64(doc_id, text)


def least_passages(text: str, rule: LineChunks) -> Iterator[tuple[int, int, bytes]]:
    """The least passages of a text: first line (from 1), number of lines and digest.

    From each line on, and up to each line, it is the shortest one that is long enough,
    so together they cover any longer passage from its first line to its last.
    """
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line and not line.isspace()]
    alone = {i for i in filled if len(lines[i]) >= 2 * rule.min_words - 1 and len(WORD.findall(lines[i])) >= rule.min_words}
    ends = list(accumulate((len(lines[i]) + 1 for i in filled), initial=0))
    found = {(i, i) for i in alone}
    first = 0
    for last in range(len(filled)):
        before = first
        while last - first + 1 >= rule.min_lines and ends[last + 1] - ends[first] > rule.min_chars:
            first += 1
        # Lines that are passages by themselves need no longer ones.
        starts = range(min(before, max(first - 1, 0)), first)
        found.update((filled[start], filled[last]) for start in starts if not alone.issuperset(filled[start : last + 1]))
    for start, end in sorted(found):
        yield start + 1, end - start + 1, blake2b("\n".join(lines[start : end + 1]).encode(), digest_size=16).digest()


def _passages(rows: DataFrame, rule: LineChunks) -> DataFrame:
    """Least passages of all rows (doc_id, key, text): columns digest and at, a struct of doc_id, key, start and lines."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *passage) for i, text in enumerate(batch["text"]) for passage in least_passages(text.as_py(), rule)]
            row, start, lines, digest = zip(*found) if found else ((), (), (), ())
            own = pa.array(row, pa.int32())
            columns = [batch["doc_id"].take(own), batch["key"].take(own), pa.array(start, pa.int32()), pa.array(lines, pa.int32()), pa.array(digest, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "start", "lines", "digest"])

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, key long, start int, lines int, digest binary"
    return rows.mapInArrow(cut, schema).select("digest", F.struct("doc_id", "key", "start", "lines").alias("at"))


def _joined(spans: Column) -> Column:
    """Spans in order; those that touch or overlap become one."""

    def join(rows: pd.Series) -> pd.Series:
        joined = []
        for own in rows:
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["start"] + s["lines"]) for s in own):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            joined.append([{"start": start, "lines": end - start} for start, end in merged])
        return pd.Series(joined, dtype=object)

    return F.pandas_udf(join, "array<struct<start int, lines int>>")(spans)


def repeated_chunks(docs: DataFrame, rule: LineChunks = LineChunks()) -> DataFrame:
    """The later copies of passages: one row per document that has some.

    Columns: key (of doc_id and text) and spans, an array of structs start (line
    number from 1) and lines, in order, neither touching nor overlapping. Null and empty
    texts have none. A copy that overlaps the first occurrence stays with it.
    """
    rows = docs.where("text is not null").select("doc_id", _row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    found = materialize(_passages(rows, rule))
    first = found.groupBy("digest").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first <> last")
    copies = found.join(first.select("digest", "first"), "digest").where("at.key <> first.key or at.start >= first.start + first.lines")
    spans = copies.groupBy("at.key").agg(F.collect_set(F.struct("at.start", "at.lines")).alias("spans"))
    return spans.select("key", _joined(F.col("spans")).alias("spans"))


def _with_spans(docs: DataFrame, rule: LineChunks) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with its text and the spans to remove (null if none)."""
    spans = materialize(repeated_chunks(docs, rule))
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    keyed = docs.select(row, docs["text"].alias("text"), _row_key(docs["doc_id"], docs["text"]).alias("key"))
    return keyed.join(spans, "key", "left")


def drop_repeated_lines(docs: DataFrame, rule: LineChunks = LineChunks()) -> DataFrame:
    """``docs`` without later copies of passages; all columns stay as they are named.

    ``n_chars``, where there is such a column, follows the text. A document of which
    nothing is left but white space is dropped: all it held stands elsewhere.
    """
    kept = F.filter(_lines(F.col("text")), lambda line, i: ~F.exists("spans", lambda s: (i + 1 >= s["start"]) & (i + 1 < s["start"] + s["lines"])))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    done = _with_spans(docs, rule).select("row", "spans", text.alias("left"))
    done = done.where("spans is null or left rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    new = {"text": F.col("left"), "n_chars": F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("left")) if "n_chars" in docs.columns else None}
    return done.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """What line deduplication removes from every row of ``documents``.

    Columns: doc_id, n_lines, n_removed_lines, and removed, the ranges of removed
    lines (numbered from 1) as ``first-last`` joined by commas. Null texts have no lines.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    rows = docs.select("doc_id", F.coalesce(F.size(_lines(F.col("text"))), F.lit(0)).alias("n"), _row_key(F.col("doc_id"), F.col("text")).alias("key"))
    marked = rows.join(repeated_chunks(docs), "key", "left")
    ranges = F.transform("spans", lambda s: F.concat_ws("-", s["start"].cast("string"), (s["start"] + s["lines"] - 1).cast("string")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["lines"])
    return marked.select(
        "doc_id",
        F.greatest("n", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).alias("n_removed_lines"),
        F.coalesce(F.array_join(ranges, ","), F.lit("")).alias("removed"),
    )
