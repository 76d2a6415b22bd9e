"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Documents whose sets reach a given
Jaccard similarity are linked, and linked documents form groups.

Candidates come from hash tables, as in banded MinHash, but the keys are tensored:
two small collections of sub-keys are computed and every pair of one sub-key from
each makes the key of one table. ``bands ** 2`` tables so need only
``2 * bands * rows`` minhashes instead of ``2 * bands ** 2 * rows``.

Hot groups are never expanded into all their pairs:

1. Documents with equal sets become one node by an aggregation.
2. In each bucket every node is compared with one centre only. Full sets confirm
   the links, and the links give first components.
3. Buckets whose nodes still lie in several components get a second centre, the node
   with the most neighbours. In a group of edited copies that is a text near the
   original, which the copies resemble more than they resemble each other.
4. Buckets that are still open are completed: nodes outside
   the bucket's largest component are joined with nodes of other components on the
   rarest shingles of their sets. Two sets that reach the least similarity share at
   least one of these, so no link is lost, while a passage that many otherwise
   different documents share makes no pairs.

After that every two similar nodes that share a bucket are in one component.
At the default settings two documents at
exactly 0.8 are missed with a probability of 0.001, and more similar ones far less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.llm.components import connected_components
from termselect.llm.hashing import WordHasher, mix
from termselect.llm.words import read_documents, slices
from termselect.plans.materialize import materialize

SLICE_CHARS = 2_000_000
# Shingles are counted in so many cells, which bounds the table of counts for any corpus.
CELLS = 1 << 20


@dataclass(frozen=True)
class NearDuplicates:
    """Settings: words in a shingle, least similarity in percent, and the tables."""

    shingle: int = 5
    percent: int = 80
    bands: int = 12  # sub-keys in each of the two collections
    rows: int = 3  # minhashes in a sub-key


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The set of each text as sorted hashes of its distinct shingles.

    A-Z count as lower case. A text with fewer words than a shingle has its whole
    sequence of words as the only one; a text without words has an empty set.
    """
    for words in WordHasher(fold_case=True).texts(texts):
        if not len(words):
            yield words
            continue
        length = min(size, len(words))
        shingles = np.full(len(words) - length + 1, length, np.uint64)
        for i in range(length):
            shingles = mix(shingles + words[i : len(words) - length + 1 + i])
        yield np.unique(shingles)


def sub_keys(sets: list[np.ndarray], rule: NearDuplicates) -> np.ndarray:
    """Sub-keys of non-empty sets, one row each: first those of the left collection, then the right."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    shingles = np.concatenate(sets)
    seeds = mix(np.arange(1, 2 * rule.bands * rule.rows + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.empty((len(sets), 2 * rule.bands), np.uint64)
    for band in range(2 * rule.bands):
        key = np.full(len(sets), band, np.uint64)
        for seed in seeds[band * rule.rows : (band + 1) * rule.rows]:
            key = mix(key + np.minimum.reduceat((shingles ^ (seed >> np.uint64(7))) * seed, starts))
        keys[:, band] = key
    return keys.view(np.int64)


def sketch(text: Column, rule: NearDuplicates) -> Column:
    """Struct of a text's set: its size, a digest of the whole set, and the two collections of sub-keys."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        longs = pa.list_(pa.int64())
        for texts in batches:
            sizes, digests, left, right = [], [], [], []
            for part in slices((text.as_py() for text in texts), SLICE_CHARS):
                sets = list(shingle_sets(part, rule.shingle))
                full = [s for s in sets if len(s)]
                keys = iter(sub_keys(full, rule) if full else [])
                for s in sets:
                    own = next(keys) if len(s) else None
                    sizes.append(len(s))
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    left.append(None if own is None else own[: rule.bands])
                    right.append(None if own is None else own[rule.bands :])
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(left, longs), pa.array(right, longs)]
            yield pa.StructArray.from_arrays(columns, ["n_shingles", "set", "left", "right"])

    kind = "n_shingles long, set binary, left array<long>, right array<long>"
    return F.arrow_udf(run, kind)(text)


def full_set(text: Column, rule: NearDuplicates) -> Column:
    """Struct of a text's set: its digest and its packed sorted hashes."""

    def run(texts: pa.Array) -> pa.Array:
        parts = slices((text.as_py() for text in texts), SLICE_CHARS)
        packed = [s.tobytes() for part in parts for s in shingle_sets(part, rule.shingle)]
        digests = [hashlib.blake2b(p, digest_size=16).digest() for p in packed]
        return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(packed, pa.binary())], ["set", "shingles"])

    # Spark copies a deterministic function into a filter on its result, and would hash every text twice.
    return F.arrow_udf(run, "set binary, shingles binary").asNondeterministic()(text)


def similar(a: Column, b: Column, rule: NearDuplicates) -> Column:
    """Whether two packed sets reach the least similarity, in whole numbers."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left, right):
            both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
            union = len(np.unique(both))
            found.append(100 * (len(both) - union) >= rule.percent * union)
        return pa.array(found, pa.bool_())

    return F.arrow_udf(run, "boolean")(a, b)


def _full_sets(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Columns node and shingles (its packed set) of every node in the pairs (a, b)."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "set", "first_id")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(needed, F.col("id").eqNullSafe(F.col("first_id")))
    hashed = texts.select("node", F.col("set").alias("wanted"), full_set(F.col("text"), rule).alias("full"))
    return materialize(hashed.where("full.set = wanted").groupBy("node").agg(F.first("full.shingles").alias("shingles")))


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: NearDuplicates) -> DataFrame:
    """The pairs (a, b) of nodes that the full sets confirm as links."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return materialize(both.where(similar(F.col("set_a"), F.col("set_b"), rule)).select("a", "b"))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(CELLS)).astype(np.int64)


def cell_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all packed sets fall into each cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                counts[_cells(np.frombuffer(packed.as_buffer(), np.uint64))] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])

    found = sets.select("shingles").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_shingles(sets: DataFrame, rule: NearDuplicates) -> DataFrame:
    """The rarest shingles of each packed set, so many that two similar sets must share one.

    Adds columns size (of the set), place (from 0, rarest first) and shingle, one row
    per shingle. All sets are ordered alike: by the count of the shingle's cell, then
    by the shingle. The order decides only how many pairs are tried, not which are found.
    """
    counts = sets.sparkSession.sparkContext.broadcast(cell_counts(sets))

    def run(packed: pa.Array) -> pa.Array:
        sizes, rare = [], []
        for one in packed:
            own = np.frombuffer(one.as_buffer(), np.uint64)
            order = np.lexsort((own, counts.value[_cells(own)]))
            sizes.append(len(own))
            rare.append(own[order[: len(own) * (100 - rule.percent) // 100 + 1]].view(np.int64))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(rare, pa.list_(pa.int64()))], ["size", "rare"])

    found = sets.withColumn("own", F.arrow_udf(run, "size long, rare array<long>")("shingles")).drop("shingles")
    return found.select("*", "own.size", F.posexplode("own.rare").alias("place", "shingle")).drop("own")


def _open_buckets(buckets: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows (key, node) of buckets whose nodes lie in several components.

    Adds part (the node's component so far), and the bucket's size and largest component (main).
    """
    members = buckets.select("key", "node").join(parts, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part"))
    counts = members.groupBy("key", "part").count()
    main = F.max_by("part", F.struct("count", "part")).alias("main")
    largest = counts.groupBy("key").agg(main, F.sum("count").alias("size"), F.count("*").alias("parts"))
    return materialize(members.join(largest.where("parts > 1").drop("parts"), "key"))


def _to_hubs(open_: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes with the best connected node of their open buckets, if that is in another component."""
    weights = open_.groupBy("node").agg(F.sum("size").alias("weight"))
    best = F.max_by(F.struct("node", "part"), F.struct("weight", "node")).alias("hub")
    pairs = open_.join(open_.join(weights, "node").groupBy("key").agg(best), "key").where("part <> hub.part")
    return pairs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()


def _across(open_: DataFrame, sets: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Pairs (a, b) of nodes in open buckets that share no component and may be similar."""
    open_ = open_.groupBy("node").agg(F.first("part").alias("part"), F.max(F.col("part") != F.col("main")).alias("outside"))
    rare = materialize(rarest_shingles(materialize(sets.join(open_, "node")), rule))
    x = rare.where("outside").select("shingle", *[F.col(c).alias(f"{c}_x") for c in ("node", "part", "size", "place")])
    # The first shingle two sets share leaves this many that they can have in common.
    common = F.least(F.col("size") - F.col("place"), F.col("size_x") - F.col("place_x"))
    enough = (100 + rule.percent) * common >= rule.percent * (F.col("size") + F.col("size_x"))
    pairs = x.join(rare, (x["shingle"] == rare["shingle"]) & (F.col("part") != F.col("part_x")) & enough)
    return materialize(pairs.select(F.least("node_x", "node").alias("a"), F.greatest("node_x", "node").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Group of near duplicates of every row of ``docs`` (columns doc_id and text).

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group.
    Documents without words are in a group of their own. A repeated row is in the
    group of its twin; rows that share a doc_id but not the text are told apart.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(docs.select("doc_id", sketch(F.col("text"), rule).alias("s")).select("doc_id", "s.*"))
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("set")
        .agg(F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("n_shingles", "left", "right")])
        .withColumn("node", F.monotonically_increasing_id())
    )

    tables = nodes.select("node", "right", F.explode("left").alias("l")).select("node", "l", F.explode("right").alias("r"))
    keys = tables.select("node", F.xxhash64("l", "r").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last")
    buckets = materialize(keys.join(shared.select("key", "centre"), "key"))

    tried = materialize(buckets.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct())
    sets = _full_sets(tried, nodes, docs, rule)
    links = _confirmed(tried, sets, rule)
    parts = connected_components(links)

    open_ = _open_buckets(buckets, parts)
    hubs = materialize(_to_hubs(open_).join(tried, ["a", "b"], "left_anti"))
    links, tried = links.union(_confirmed(hubs, sets, rule)), tried.union(hubs)
    open_ = _open_buckets(open_, connected_components(links))

    more = _confirmed(_across(open_, sets, rule).join(tried, ["a", "b"], "left_anti"), sets, rule)
    parts = connected_components(links.union(more))

    named = nodes.join(parts, "node", "left").select("set", "first_id", F.coalesce("component", "node").alias("part"))
    ids = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    found = materialize(named.join(ids, "part").select("set", "component_id"))
    return sketches.join(found, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``.

    The document with the smallest doc_id stays. Rows without a doc_id cannot stand
    for a group and are kept. Exact repetitions of a row are dropped.
    """
    first = near_duplicate_groups(docs, rule).where("doc_id = component_id").select(F.col("doc_id").alias("kept id")).distinct()
    row = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    kept = row.join(first, F.col("id") == F.col("kept id"), "left").where("id is null or `kept id` is not null")
    return kept.dropDuplicates(["id", "hash"]).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of words.

    Columns: doc_id, n_shingles, component_id (smallest doc_id of the group) and
    kept, true for the document that stands for its group.
    """
    groups = near_duplicate_groups(read_documents(spark, folder), NearDuplicates(shingle=2))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
