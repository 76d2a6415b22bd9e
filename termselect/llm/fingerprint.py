"""Document fingerprints that tell how two versions of a text differ.

A text is cut into paragraphs (long lines into pieces that end with a sentence), and
each paragraph's digest is added to three cells of an invertible Bloom lookup sketch.
Subtracting the sketches of two texts cancels what they share. Peeling then recovers
the digests that differ: a cell left with one digest gives it away, taking it out of
its other cells exposes the next, and so on.

A sketch of fixed size recovers about a dozen differences. When cells are left over,
the comparison is tried again with a larger sketch of many blocks, each for a few of
the digests; a block that still fails is tried again with larger tables.

Only SQL functions are used, on arrays within a row; the one thing that is joined
across rows is the text of a neighbouring document in the edit report.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termselect.llm.words import read_documents
from termselect.plans.materialize import materialize

TABLES = 3
CELLS = 8  # in each table of a fingerprint
# A block's tries: cells in each of its tables, and the first bit of a digest that picks them.
TRIES = ((8, 16), (64, 16), (256, 40))
BLOCK_LOAD = 6  # digests in a block, on average
ROUNDS = 8
PIECE = r"[^\n]{1,160}[^\n.!?]*[.!?]*"
CHECK_BITS = 0xFFFF


def _check(digest: Column) -> Column:
    """The digest with its low bits replaced by a checksum of the others."""
    high = digest.bitwiseAND(F.lit(~CHECK_BITS))
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(CHECK_BITS)))


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs; null and empty texts have none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: _check(F.xxhash64(p))))


def _places(size: int, bit: int) -> Column:
    """The cells of a block with ``size`` cells a table: the shift that picks a digest's bits, and the cell."""
    places = [(bit + 8 * table, cell) for table in range(TABLES) for cell in range(size)]
    return F.from_json(F.lit(json.dumps([{"shift": s, "cell": c} for s, c in places])), "array<struct<shift int, cell long>>")


def _in(digest: Column, place: Column, size: int) -> Column:
    """Whether a digest goes to a place."""
    return F.call_function("shiftrightunsigned", digest, place["shift"]).bitwiseAND(F.lit(size - 1).cast("long")) == place["cell"]


def _cells(add: Column, remove: Column | None = None, size: int = CELLS, bit: int = 16) -> Column:
    """A block: for each cell the number of digests in it and their exclusive or."""

    def cell(place: Column) -> Column:
        one = lambda digests: F.filter(digests, lambda d: _in(d, place, size))
        xor = lambda digests, start: F.aggregate(digests, start, lambda x, d: x.bitwiseXOR(d))
        zero = F.lit(0).cast("long")
        if remove is None:
            return F.transform(F.array(one(add)), lambda a: F.struct(F.size(a).alias("n"), xor(a, zero).alias("x")))[0]
        both = F.array(F.struct(one(add).alias("a"), one(remove).alias("b")))
        return F.transform(both, lambda s: F.struct((F.size(s["a"]) - F.size(s["b"])).alias("n"), xor(s["b"], xor(s["a"], zero)).alias("x")))[0]

    return F.transform(_places(size, bit), cell)


def _subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda p, q: F.struct((p["n"] - q["n"]).alias("n"), p["x"].bitwiseXOR(q["x"]).alias("x")))


def _peel(block: Column, size: int = CELLS, bit: int = 16) -> Column:
    """Number of digests recovered from a difference of blocks; null if some are left."""

    def single(state: Column) -> Column:
        # One digest may be alone in several cells, always with the same sign.
        alone = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (_check(c["x"]) == c["x"]))
        return F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.array_distinct(alone).alias("single"))

    def take(state: Column) -> Column:
        def cell(c: Column, place: Column) -> Column:
            own = F.filter(state["single"], lambda s: _in(s["x"], place, size))
            return F.aggregate(own, c, lambda x, s: F.struct((x["n"] - s["n"]).alias("n"), x["x"].bitwiseXOR(s["x"]).alias("x")))

        taken = F.struct(F.zip_with(state["cells"], _places(size, bit), cell).alias("cells"), (state["found"] + F.size(state["single"])).alias("found"))
        return F.when(F.size(state["single"]) > 0, taken).otherwise(F.struct(state["cells"].alias("cells"), state["found"].alias("found")))

    # An array of one element names an intermediate value, so that it is computed once.
    turn = lambda state, _: F.transform(F.array(single(state)), take)[0]
    start = F.struct(block.alias("cells"), F.lit(0).alias("found"))
    done = lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0)), s["found"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, done)


def _larger(a: Column, b: Column) -> Column:
    """Number of differing digests by a sketch of many blocks; null if a block fails every try."""
    blocks = F.floor((F.size(a) + F.size(b)) / BLOCK_LOAD) + 1
    part = lambda digests, k: F.filter(digests, lambda d: F.pmod(F.call_function("shiftrightunsigned", d, F.lit(40)), blocks) == k)
    sides = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.struct(part(a, k).alias("a"), part(b, k).alias("b")))
    found = F.transform(sides, lambda s: F.coalesce(*[_peel(_cells(s["a"], s["b"], *own), *own) for own in TRIES]))
    return F.aggregate(found, F.lit(0), lambda total, n: total + n)


def likeness(a: Column, b: Column, cells_a: Column, cells_b: Column) -> Column:
    """Shared part (0 to 1) of the paragraphs of two texts, from their digests and fingerprint cells.

    Two texts without paragraphs are alike.
    """
    differ = F.coalesce(_peel(_subtract(cells_a, cells_b)), _larger(a, b))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(F.transform(F.array(differ), lambda d: (total - d) / (total + d))[0])


def as_text(cells: Column) -> Column:
    """A fingerprint's cells as a string: number and digests of each in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat(F.hex(c["n"]), F.lit("."), F.hex(c["x"]))), "-")


def _neighbours(docs: DataFrame) -> DataFrame:
    """For each distinct row: the row that follows it by descending doc_id, and the length of the one before.

    ``docs`` has doc_id, key and n_chars; the row before comes with its doc_id. The order is found by range partitions; what
    follows the last row of each comes from a table with one row per partition. After
    the last row comes the first.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("key")]
    ids = docs.select("doc_id", "key", "n_chars").dropDuplicates(["key"])
    ids = materialize(ids.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    at = F.struct("key", "n_chars", "doc_id")
    inside = Window.partitionBy("part").orderBy(*order)
    near = ids.select("part", "key", F.lead("key").over(inside).alias("next"), F.lag(at).over(inside).alias("before"))
    first = near.where("before is null").select("part", F.col("key").alias("first"))
    last = ids.join(near.where("next is null").select("key"), "key").select("part", at.alias("last"))
    parts, every = first.join(last, "part"), Window.orderBy("part")
    whole = Window.partitionBy()
    edges = parts.select(
        "part",
        F.coalesce(F.lead("first").over(every), F.min_by("first", "part").over(whole)).alias("after"),
        F.coalesce(F.lag("last").over(every), F.max_by("last", "part").over(whole)).alias("ahead"),
    )
    linked = near.join(edges, "part").select("key", F.coalesce("next", "after").alias("next"), F.coalesce("before", "ahead").alias("before"))
    return materialize(linked.select("key", F.col("before.key").alias("before"), F.col("before.n_chars").alias("n_chars"), F.col("before.doc_id").alias("doc_id")))


def edit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are.

    The edited text has its last third replaced by the start of the next document by
    descending doc_id. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text and to the
    next document). A null text counts as empty; rows that repeat one another count as one
    document in the order and each get its result.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, folder).select("doc_id", text.alias("text"))
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    order = _neighbours(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.length("text").cast("long").alias("n_chars")))
    # Both joins take the same two columns of the documents, so the texts are shuffled once.
    sent = keyed.join(order, "key").select(
        F.col("before").alias("key"), "doc_id", "n_chars",
        F.expr("substring(text, 1, cast(floor(n_chars / 3) as int))").alias("start"),
        paragraph_digests(F.col("text")).alias("next"),
    )
    both = keyed.join(sent.dropDuplicates(["key"]), "key")
    edited = F.concat(F.expr("substring(text, 1, cast(n_chars - floor(n_chars / 3) as int))"), "start")
    both = both.select("doc_id", "n_chars", "text", edited.alias("edited"), "next")
    digests = materialize(
        both.select(
            "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("edited"), "next",
        )
    )
    cells = digests.withColumns({f"{c}_cells": _cells(F.col(c)) for c in ("own", "edited", "next")})
    near = lambda other: likeness(F.col("own"), F.col(other), F.col("own_cells"), F.col(f"{other}_cells"))
    return cells.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own_cells")).alias("fingerprint"),
        as_text(F.col("edited_cells")).alias("edited_fingerprint"), near("edited").alias("near_edited"), near("next").alias("near_next"),
    )
