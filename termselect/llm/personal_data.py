"""Personal data: patterns, and terms that give protected people away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Taking
those out is not enough if other words still tell whose they were: a rare name next to
the same address in document after document. How strongly a term reveals an entity is
estimated from the corpus as the information gained on it, ``log2(P(entity | term) /
P(entity))``. The first probability is smoothed, so that a single line proves nothing.
Terms above the thresholds are found wherever they stand and replaced by a general label,
like the data themselves.

Only SQL functions are used. Counts are combined before each shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.llm.words import read_documents
from termselect.plans.materialize import broadcast_if_small, materialize

# A match starts at the start of a run of such characters or where the last match ended:
# if it fails there, it fails everywhere in the run. That keeps long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
TERM_SPLIT = r"[^\p{L}'’-]+"
# Matches of a text whose positions are counted together; see ``spans``.
BLOCK = 128


@dataclass(frozen=True)
class Disclosure:
    """When a term reveals an entity."""

    min_share: float = 0.6  # smoothed probability of the entity where the term stands
    min_bits: float = 5.0  # information gained on the entity
    min_letters: int = 3


def spans(text: Column, pattern: Column | str) -> Column:
    """Matches of a pattern, leftmost and not overlapping: structs of start, end (code points) and value.

    What stands between matches gives their positions. They are counted in blocks, each
    from where the one before ends, because adding to an array copies it.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    sized = lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), sized)
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())
    empty = F.from_json(F.lit("[]"), "array<struct<start int, end int, value string>>")
    last = lambda ends, first: F.when(F.size(ends) > 0, F.element_at(ends, -1)).otherwise(first)

    def place(block: Column, offset: Column) -> Column:
        def add(found: Column, pair: Column) -> Column:
            start = last(found["end"], offset) + pair["gap"]
            return F.concat(found, F.array(F.struct(start.alias("start"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value"))))

        return F.aggregate(block, empty, add)

    def place_blocks(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(pairs) / BLOCK).cast("int")), lambda i: F.slice(pairs, i * BLOCK + 1, F.lit(BLOCK)))
        length = lambda block: F.aggregate(block, F.lit(0), lambda total, p: total + p["gap"] + F.length(p["value"]))
        offsets = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + length(block))))
        return F.flatten(F.zip_with(blocks, F.slice(offsets, F.lit(1), F.size(blocks)), place))

    whole = lambda pairs: F.when(F.size(pairs) <= BLOCK, place(pairs, F.lit(0))).otherwise(place_blocks(pairs))
    # An array of one element names the matches, so that they are searched for once.
    return F.transform(F.array(pairs), whole)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weigh(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    weighed = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), weigh)
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def base_spans(text: Column) -> Column:
    """Personal data of a text by kind: a struct with an array of spans for each of ``KINDS``."""
    number = text.rlike("[0-9]")
    none = F.from_json(F.lit("[]"), "array<struct<start int, end int, value string>>")
    find = lambda worth, pattern, valid: F.when(worth, F.filter(spans(text, pattern), lambda s: valid(s["value"]))).otherwise(none)
    part = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.lit(0)) <= 255)
    return F.struct(
        find(F.contains(text, F.lit("@")), EMAIL, lambda v: F.lit(True)).alias("email"),
        find(text.rlike(r"[0-9]\.[0-9]+\.[0-9]"), IP, lambda v: F.forall(F.split(v, r"\."), part)).alias("ip"),
        find(number, CARD, lambda v: F.length(_digits(v)).between(13, 19) & _luhn(_digits(v))).alias("card"),
        find(text.rlike(r"\+[0-9]"), PHONE, lambda v: F.length(_digits(v)).between(9, 15)).alias("phone"),
    )


def _terms(text: Column, rule: Disclosure) -> Column:
    """Distinct words of letters of a text, in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), TERM_SPLIT), lambda w: F.length(w) >= rule.min_letters))


def revealing_terms(rows: DataFrame, known: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Terms that reveal entities and the rows that have them: columns key and terms (array).

    ``rows`` has the key and text of all rows; ``known`` has key, text and found
    (``base_spans``) of those with personal data. An entity is a value of any kind.

    Evidence for a term is the number of different lines that it shares with the entity,
    however often they are copied; evidence against it, the documents in which it stands
    without the entity. Documents are counted for every term before anything is joined, so
    a common word is one row of the join and not one for each of its documents.
    """
    entities = known.select("key", "text", F.explode(F.array_distinct(F.concat(*[F.col(f"found.{kind}.value") for kind in KINDS]))).alias("entity"))
    lines = entities.select("key", "entity", F.explode(F.filter(F.split("text", "\n"), lambda line: F.contains(line, F.col("entity")))).alias("line"))
    beside = lines.select("key", "entity", F.xxhash64("line").alias("line"), F.explode(_terms(F.replace("line", F.col("entity"), F.lit(" ")), rule)).alias("term"))
    beside = materialize(beside)
    count = lambda what: beside.select("entity", "term", what).distinct().groupBy("entity", "term")
    lines_with_both = count("line").agg(F.count("*").alias("lines"))
    together = count("key").agg(F.count("*").alias("both")).join(lines_with_both, ["entity", "term"])
    # One line is half a proof at most.
    together = materialize(together.where(F.col("lines") / (F.col("lines") + 1) >= rule.min_share))

    terms = rows.select("key", F.explode(_terms(F.col("text"), rule)).alias("term"))
    with_term = terms.groupBy("term").agg(F.count("*").alias("with_term"))
    with_entity = beside.select("entity", "key").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    scored = together.join(with_term, "term").join(with_entity, "entity")
    share = F.col("lines") / (F.col("lines") + F.col("with_term") - F.col("both") + 1)
    bits = F.log2(share * F.lit(rows.count()) / F.col("with_entity"))
    revealing = broadcast_if_small(scored.where((share >= rule.min_share) & (bits >= rule.min_bits)).select("term").distinct())
    return terms.join(revealing, "term").groupBy("key").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Personal data in every row of ``docs``: columns row (a struct of all its columns), text, found and terms.

    ``found`` has the spans of each kind, ``terms`` the spans of revealing terms. Null and
    empty texts have none. Rows that repeat one another get the same spans.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    rows = docs.select(row, F.coalesce(docs["text"], F.lit("")).alias("text"), F.xxhash64(docs["doc_id"], docs["text"]).alias("key"))
    some = " or ".join(f"size(found.{kind}) > 0" for kind in KINDS)
    known = materialize(rows.select("key", "text", base_spans(F.col("text")).alias("found")).where(some))
    terms = broadcast_if_small(revealing_terms(rows.select("key", "text"), known.dropDuplicates(["key"]), rule))
    word = lambda term: F.concat(F.lit(r"(?iu)(?<![\p{L}'’-])\Q"), term, F.lit(r"\E(?![\p{L}'’-])"))
    at = F.flatten(F.transform("terms", lambda term: spans(F.col("text"), word(term))))
    none = F.from_json(F.lit("[]"), "array<struct<start int, end int, value string>>")
    found = rows.join(terms, "key", "left").select("row", "text", base_spans(F.col("text")).alias("found"), F.coalesce(at, none).alias("terms"))
    return found


def _all_spans(kinds: dict[str, Column]) -> Column:
    """Spans of several kinds in one array: structs of start, order, end and kind."""

    def named(order: int, kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.concat(*[named(order, kind, found) for order, (kind, found) in enumerate(kinds.items())])


def sanitise(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with personal data and revealing terms replaced by labels such as ``[EMAIL]``.

    Where spans overlap, the one that starts first is labelled and what is left of the
    others goes with it. All columns stay as they are named; ``n_chars`` follows the text.
    """
    found = find_personal_data(docs, rule)
    every = F.array_sort(_all_spans({**{kind: F.col(f"found.{kind}") for kind in KINDS}, "term": F.col("terms")}))

    def replace(state: Column, s: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        kept = F.substring(F.col("text"), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        text = F.concat(state["text"], kept, F.when(s["start"] >= state["at"], label).otherwise(F.lit("")))
        return F.struct(text.alias("text"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    clean = F.aggregate(every, start, replace, lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    done = found.select("row", F.when(F.size(every) == 0, F.col("row.text")).otherwise(clean).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return done.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _listed(kinds: dict[str, Column]) -> Column:
    """Spans as ``kind:start:end``, by kind in the order given, then by start, joined by commas."""

    def listed(kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*[listed(kind, found) for kind, found in kinds.items()]), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``.

    Columns: doc_id, the number of matches of each kind, base_sha256 (of the list of
    matches) and spans (matches and revealing terms, as ``kind:start:end``).
    """
    found = find_personal_data(read_documents(spark, folder).select("doc_id", "text"))
    base = {kind: F.col(f"found.{kind}") for kind in KINDS}
    terms = F.array_sort("terms")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[F.size(f"found.{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed({**base, "term": terms}).alias("spans"),
    )
