"""Removal of long byte strings that repeat anywhere in the corpus, by suffix order.

In a suffix array the longest earlier match of a suffix is found at its neighbours with
smaller positions. Here suffixes are compared up to ``window`` bytes. Equal ones are then
neighbours in order of position, and a suffix has an earlier match exactly if the one
before it is equal.

A suffix array of the whole corpus would have a row for every byte. So texts are first cut
into runs of windows that share an anchor (see ``anchors``), one run for every seventy
bytes or so. Only runs with equal anchors can hold equal windows:

* runs whose whole text repeats are settled by counting them;
* runs with the anchor, but not the text, of others are gathered by anchor, and suffix
  arrays over their text find the windows that repeat;
* where an anchor has too many different runs to gather, as around a very common passage,
  the windows' hashes are counted instead, which combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.llm.anchors import BLOCK_BYTES, RollingHash, anchor_runs
from termselect.llm.words import read_documents
from termselect.plans.materialize import materialize


@dataclass(frozen=True)
class RepeatedStrings:
    """Length in bytes of the strings that may not repeat, and whether the first copy stays."""

    window: int = 200
    keep_first: bool = True
    gathered_runs: int = 10_000  # runs in one suffix array


RUN = "anchor long, hash long, id long, tag int, start long, more int"


def _blocks(texts: list[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into blocks: their bytes, and for each byte its text and its offset there.

    Blocks of a long text overlap by a window, less one byte.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0

    def joined():
        lengths = [len(p) for _, _, p in parts]
        text = np.repeat([i for i, _, _ in parts], lengths)
        offset = np.concatenate([np.arange(at, at + n) for (_, at, _), n in zip(parts, lengths)])
        return np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), text, offset

    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - window + 1), BLOCK_BYTES - window + 1):
            part = text[at : at + BLOCK_BYTES]
            if len(part) < window:
                continue
            if size + len(part) > BLOCK_BYTES:
                yield joined()
                parts, size = [], 0
            parts.append((i, at, part))
            size += len(part)
    if parts:
        yield joined()


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one anchor: ``start`` is the first window's offset, ``more`` the number of further ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash()
        for batch in batches:
            ids, tags = batch["id"].to_numpy(zero_copy_only=False), batch["tag"].to_numpy(zero_copy_only=False)
            for data, text, offset in _blocks(batch["bytes"].to_pylist(), window):
                last = text[window - 1 :]
                inside = (text[: len(last)] == last) & (offset[window - 1 :] - offset[: len(last)] == window - 1)
                starts, ends, anchor, run = anchor_runs(hashes, data, window, inside)
                own = text[starts]
                columns = [anchor.view(np.int64), run.view(np.int64), ids[own], tags[own], offset[starts], (ends - starts).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "hash", "id", "tag", "start", "more"])

    return docs.mapInArrow(cut, RUN)


def _equal_neighbours(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In suffix order, ties by position: whether the suffix before, and the one after, is equal."""
    order = np.argsort(rank, kind="stable")
    same = rank[order][1:] == rank[order][:-1]
    before, after = np.zeros(len(rank), bool), np.zeros(len(rank), bool)
    before[order[1:]], after[order[:-1]] = same, same
    return before, after


def suffix_ranks(data: np.ndarray, window: int) -> np.ndarray:
    """Rank of the first ``window`` bytes of every suffix that has as many, by doubling from seven bytes."""
    length = min(7, window)
    n = len(data) - length + 1
    letters = np.zeros(n, np.int64)
    for i in range(length):
        letters = letters << 8 | data[i : n + i]
    ranks = np.unique(letters, return_inverse=True)[1]
    while length < window:
        step = min(length, window - length)
        pairs = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        ranks, length = np.unique(pairs, return_inverse=True)[1], length + step
    return ranks


def _as_ranges(hit: np.ndarray, run: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Neighbouring window starts in one run as ranges: the index of the run, first and last start."""
    at = np.flatnonzero(hit)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (run[at[1:]] != run[at[:-1]])
    first, last = at[new], at[np.append(new[1:], True)] if len(at) else at
    return pd.DataFrame({"run": run[first], "first": start[first], "last": start[last]})


def _repeated_in_runs(runs: pd.DataFrame, window: int, keep_first: bool) -> pd.DataFrame:
    """Ranges of repeated windows among runs gathered by anchor, from one suffix array over their text."""
    runs = runs.sort_values(["id", "tag", "start"], ignore_index=True)
    data = np.frombuffer(b"".join(runs["bytes"]), np.uint8)
    lengths = runs["bytes"].str.len().to_numpy()
    windows = lengths - window + 1
    begins = np.cumsum(lengths) - lengths
    run = np.repeat(np.arange(len(runs)), windows)
    inner = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    before, after = _equal_neighbours(suffix_ranks(data, window)[begins[run] + inner])
    found = _as_ranges(before if keep_first else before | after, run, runs["start"].to_numpy()[run] + inner)
    return pd.DataFrame({"id": runs["id"].to_numpy()[found["run"]], "tag": runs["tag"].to_numpy()[found["run"]], "first": found["first"], "last": found["last"]})


def _repeated_by_hash(runs: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """The same for anchors with very many runs: windows are counted by anchor and hash."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash()
        for batch in batches:
            for anchor, id_, tag, start, data in zip(*(batch[c].to_pylist() for c in ("anchor", "id", "tag", "start", "bytes"))):
                hashes.load(np.frombuffer(data, np.uint8))
                found = hashes.grams(window).view(np.int64)
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(n, anchor)), pa.array(np.full(n, id_)), pa.array(np.full(n, tag, np.int32)), pa.array(np.arange(start, start + n))],
                    names=["hash", "anchor", "id", "tag", "first"],
                )

    windows = runs.mapInArrow(split, "hash long, anchor long, id long, tag int, first long").withColumn("at", F.struct("id", "tag", "first"))
    seen = windows.groupBy("anchor", "hash").agg(F.count("*").alias("n"), F.min("at").alias("earliest")).where("n > 1").drop("n")
    found = windows.join(seen, ["anchor", "hash"])
    return (found.where("at <> earliest") if keep_first else found).select("id", "tag", "first", F.col("first").alias("last"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with id and tag, which tell apart rows that share a doc_id, and their text in UTF-8."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select("doc_id", F.coalesce(docs["doc_id"], F.lit(-1)).cast("long").alias("id"), F.hash(text).alias("tag"), text.cast("binary").alias("bytes"))


def repeated_strings(docs: DataFrame, rule: RepeatedStrings = RepeatedStrings()) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) with strings that repeat: columns id, tag, bytes and spans.

    ``spans`` are the parts to remove, structs of start and end (byte offsets, end
    exclusive), in order, neither touching nor overlapping. A row that repeats another has
    all of its text repeated. Null and short texts have no spans and no row here.
    """
    window, texts = rule.window, _keyed(docs)
    long_ = texts.where(F.octet_length("bytes") >= window).drop("doc_id")
    runs = _runs(long_, window)
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = materialize(runs.join(anchors, "anchor"))
    place = F.struct("id", "tag", "start").alias("at")
    kinds = materialize(shared.groupBy("anchor", "hash", "more").agg(F.count("*").alias("copies"), F.min(place).alias("earliest")))

    # Whole runs that repeat, and one run of each kind where an anchor has several kinds.
    whole = shared.join(kinds.where("copies > 1").select("anchor", "hash", "more", "earliest"), ["anchor", "hash", "more"]).select("anchor", "more", place, "earliest")
    whole = (whole.where("at <> earliest") if rule.keep_first else whole).select("at", "more", F.lit(0).cast("long").alias("kinds"), F.lit(0).cast("long").alias("anchor"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = kinds.join(several, "anchor").select(F.col("earliest").alias("at"), "more", "kinds", "anchor")
    marks = whole.union(open_).groupBy("at.id", "at.tag").agg(F.collect_list(F.struct("at.start", "more", "kinds", "anchor")).alias("marks"))
    marked = materialize(long_.join(marks, ["id", "tag"]))

    one = marked.select("id", "tag", "bytes", F.explode(F.filter("marks", lambda m: m["kinds"] > 0)).alias("m"))
    cut = F.expr(f"substring(bytes, cast(m.start as int) + 1, m.more + {window})").alias("bytes")
    gathered = materialize(one.select("m.anchor", "m.kinds", "id", "tag", "m.start", cut))
    arrays = gathered.where(F.col("kinds") <= rule.gathered_runs)
    number = arrays.count() // rule.gathered_runs + 1
    keep_first = rule.keep_first

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        return _repeated_in_runs(group, window, keep_first)

    small = arrays.groupBy(F.pmod("anchor", F.lit(number)).alias("part")).applyInPandas(repeated, "id long, tag int, first long, last long")
    large = _repeated_by_hash(gathered.where(F.col("kinds") > rule.gathered_runs), window, keep_first)
    ranges = small.union(large).groupBy("id", "tag").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    settled = F.transform(F.filter("marks", lambda m: m["kinds"] == 0), lambda m: F.struct(m["start"].alias("first"), (m["start"] + m["more"]).alias("last")))
    none = F.from_json(F.lit("[]"), "array<struct<first long, last long>>")
    found = marked.select("id", "tag", "bytes", settled.alias("settled")).join(ranges, ["id", "tag"], "left")
    found = found.select("id", "tag", "bytes", F.concat("settled", F.coalesce("ranges", none)).alias("windows")).where("size(windows) > 0")
    return found.select("id", "tag", "bytes", _merged(F.col("windows"), window).alias("spans"))


def _merged(windows: Column, window: int) -> Column:
    """Union of the bytes under ranges of windows, as spans."""

    def merge(ranges: pd.Series) -> pd.Series:
        merged = []
        for own in ranges:
            first, last = np.array([(r["first"], r["last"]) for r in own]).T
            order = np.argsort(first, kind="stable")
            first, reach = first[order], np.maximum.accumulate(last[order] + window)
            new = np.append(True, first[1:] > reach[:-1])
            merged.append([{"start": s, "end": e} for s, e in zip(first[new].tolist(), reach[np.append(new[1:], True)].tolist())])
        return pd.Series(merged, dtype=object)

    return F.pandas_udf(merge, "array<struct<start long, end long>>")(windows)


def kept_bytes(data: Column, spans: Column) -> Column:
    """The bytes outside of the spans, joined."""

    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        kept = []
        for text, own in zip(texts, removed):
            edges = [0, *(edge for s in own for edge in (s["start"], s["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.Series(kept, dtype=object)

    return F.pandas_udf(cut, "binary")(data, spans)


def substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every row of ``documents`` without strings of 200 bytes that repeat, all copies removed.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256
    (of the remaining bytes).
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = repeated_strings(docs, RepeatedStrings(keep_first=False))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    cut = found.select("id", "tag", removed.alias("n"), F.size("spans").alias("spans"), F.sha2(kept_bytes(F.col("bytes"), F.col("spans")), 256).alias("sha"))
    cut = materialize(cut.dropDuplicates(["id", "tag"]))
    rows = _keyed(docs).select("doc_id", "id", "tag", F.octet_length("bytes").cast("long").alias("n_bytes"), F.sha2("bytes", 256).alias("whole"))
    return rows.join(cut, ["id", "tag"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("sha", "whole").alias("kept_sha256")
    )
