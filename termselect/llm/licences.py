"""Licence scans: parts of documents compared with licence templates.

Texts are normalised to lower-case words, across lines and paragraphs. The parts of a text
that are most like a template are compared with it by the Dice coefficient of their sets
of neighbouring word pairs. Only templates of which the text has enough pairs anywhere are
searched for. Everything runs row by row in SQL functions, without a shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.llm.licence_texts import TEMPLATES
from termselect.llm.words import read_documents

THRESHOLD = 0.8
SHORT = 20  # word pairs of a short notice
# A licence that a text denies: without these words the notice is not like a template.
DENIED = r"\bnot\s++(?:licensed|released)\s++under(?:\s++(?:the|an?|cc)\b)?"
NOT_A_WORD = "[^a-z0-9.]+|\\.(?![0-9])"


def template_pairs(text: str) -> list[str]:
    """Distinct word pairs of a template, normalised as documents are."""
    words = [w for w in re.split(NOT_A_WORD, text.lower()) if w]
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _templates(threshold: float) -> Column:
    """The templates with the number of their pairs that a text needs at least, and those it must have.

    A short notice of another version differs in one pair only, so the version has to be there.
    """
    rows = []
    for name, text in TEMPLATES:
        pairs = template_pairs(text)
        must = [p for p in pairs if re.search(" [0-9.]+$", p)] if len(pairs) <= SHORT else []
        rows.append({"name": name, "must": must, "least": math.ceil(threshold * len(pairs) / (2 - threshold) - 1e-9), "pairs": pairs})
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<name string, must array<string>, least int, pairs array<string>>>")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _windows(pairs: Column, template: Column, threshold: float) -> Column:
    """Windows of a text's word pairs that are like a template: structs of start and end (from 0, inclusive).

    A window of L pairs, k of them in the template of n, has 2k / (L + n) >= threshold
    exactly if the sum of 2 - threshold for each of the k and -threshold for each other
    one is threshold * n or more. The windows with the largest sums are found in one pass.
    """
    size = F.size(template["pairs"])
    gain = F.lit(2.0 - threshold)
    hits = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(template["pairs"], p), i)), lambda i: i.isNotNull())
    none = F.from_json(F.lit("[]"), "array<struct<start int, end int>>")
    state = lambda start, last, total, best, end, found: F.struct(
        start.cast("int").alias("start"), last.cast("int").alias("last"), total.cast("double").alias("total"), best.cast("double").alias("best"), end.cast("int").alias("end"), found.alias("found")
    )
    enough = lambda s: s["best"] >= threshold * size - 1e-9
    closed = lambda s: F.when(enough(s), F.concat(s["found"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))).otherwise(s["found"])

    def add(s: Column, i: Column) -> Column:
        left = s["total"] - threshold * (i - s["last"] - 1)
        total = left + gain
        better = total > s["best"]
        longest = (2 - threshold) / threshold * size
        return F.when((left <= 0) | (enough(s) & (i - s["start"] >= longest) & (i - s["end"] > 1)), state(i, i, gain, gain, i, closed(s))).otherwise(
            state(s["start"], i, total, F.greatest(total, s["best"]), F.when(better, i).otherwise(s["end"]), s["found"])
        )

    zero = F.lit(0)
    return F.aggregate(hits, state(zero, F.lit(-1), zero, zero, zero, none), add, closed)


def licence_matches(text: Column, threshold: float = THRESHOLD) -> Column:
    """Array of matches of a text, structs of dice, licence, part, start and end; null and empty texts have none.

    Parts are runs of words, whatever lines and paragraphs they stand in; start and end
    count them. Where parts overlap, the best match counts; of equal ones the last by name.
    """
    templates = _templates(threshold)
    known = F.from_json(F.lit(json.dumps(sorted({p for _, t in TEMPLATES for p in template_pairs(t)}))), "array<string>")
    claimed = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), DENIED, "not")
    words = F.filter(F.split(claimed, NOT_A_WORD), lambda w: w != "")

    def compare(pairs: Column, t: Column, window: Column) -> Column:
        part = F.slice(pairs, window["start"] + 1, window["end"] - window["start"] + 1)
        own, size = F.array_distinct(part), F.size(t["pairs"])
        # A single word tells versions apart in a short notice, so one that lacks some words does not count as shorter.
        length = F.when(size <= SHORT, F.greatest(F.size(own), size)).otherwise(F.size(own))
        dice = 2.0 * F.size(F.array_intersect(own, t["pairs"])) / (length + size)
        dice = F.when(F.size(F.array_except(t["must"], own)) == 0, dice).otherwise(0.0)
        words = F.concat_ws(" ", F.transform(part, lambda p: F.substring_index(p, " ", 1)), F.substring_index(F.element_at(part, -1), " ", -1))
        return F.struct(dice.alias("dice"), t["name"].alias("licence"), words.alias("part"), window["start"].alias("start"), window["end"].alias("end"))

    def sized(w: Column, size: Column) -> Column:
        """A window, and its first and last parts of a template's size: common pairs beside a notice may have made it longer."""
        span = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        return F.array(span(w["start"], w["end"]), span(w["start"], F.least(w["end"], w["start"] + size - 1)), span(F.greatest(w["start"], w["end"] - size + 1), w["end"]))

    def search(pairs: Column) -> Column:
        near = _let(F.array_intersect(pairs, known), lambda own: F.filter(templates, lambda t: F.size(F.array_intersect(own, t["pairs"])) >= t["least"]))

        def compared(near: Column) -> Column:
            windows = F.array_distinct(F.flatten(F.transform(near, lambda t: F.flatten(F.transform(_windows(pairs, t, threshold), lambda w: sized(w, F.size(t["pairs"])))))))
            return _let(windows, lambda own: F.flatten(F.transform(near, lambda t: F.transform(own, lambda w: compare(pairs, t, w)))))

        return F.filter(_let(near, compared), lambda m: m["dice"] >= threshold)

    def best(found: Column) -> Column:
        return F.filter(found, lambda m: ~F.exists(found, lambda o: (o["start"] <= m["end"]) & (o["end"] >= m["start"]) & (o > m)))

    paired = _let(words, lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))
    return _let(_let(paired, search), lambda found: F.array_distinct(best(found)))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in every row of ``documents``.

    Columns: doc_id, licences (names in order, joined by commas), n_notices (distinct
    parts that match) and dice (of the best match; null without one).
    """
    found = read_documents(spark, folder).select("doc_id", licence_matches(F.col("text")).alias("found"))
    names = F.array_join(F.array_sort(F.array_distinct("found.licence")), ",")
    return found.select("doc_id", names.alias("licences"), F.size(F.array_distinct("found.part")).cast("long").alias("n_notices"), F.array_max("found.dice").alias("dice"))
