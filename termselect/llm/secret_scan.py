"""Secret scans: known patterns, and strings in the format of known credentials.

Patterns find values assigned to names such as ``password``, access keys and long
hexadecimal strings. These labelled credentials train one probabilistic automaton per
kind. Every other long string with letters and digits is then scored by the automata
and reported if it fits a format as well as held-out credentials do.

Texts are scanned once, row by row. The automata are trained on a bounded sample
(``sample`` credentials of each kind, chosen by hash); scoring covers every candidate.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termselect.llm.automaton import FormatAutomaton
from termselect.llm.words import read_documents
from termselect.plans.materialize import materialize

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A run that is long enough is matched from its start, so the least length can stand in the pattern.
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
BASE_KINDS = ("assign", "access", "hex")
LONGEST_EXAMPLE = 200
SPAN = "array<struct<start long, rank int, end long, kind string, value string>>"


def scan(text: str | None) -> list[tuple[int, int, int, str, str]]:
    """Spans of a text (start, rank of the kind, end, kind, value): base kinds, then candidates outside of them."""
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), "access", m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex", m[0]) for m in HEX.finditer(text)]
    found.sort()
    others, i, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(found) and found[i][0] < m.end():
            reach = max(reach, found[i][2])
            i += 1
        if reach <= m.start() and not m[0].isalpha() and any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0]):
            others.append((m.start(), 3, m.end(), "format", m[0]))
    return sorted(found + others)


def _spans(text: Column) -> Column:
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "rank", "end", "kind", "value"), s)) for s in scan(text)] for text in texts], dtype=object)

    return F.pandas_udf(run, SPAN)(text)


def train_formats(credentials: DataFrame, sample: int) -> list[tuple[FormatAutomaton, float]]:
    """An automaton for each kind of credential and the score that held-out ones reach.

    ``credentials`` has kind and value. At most ``sample`` values of each kind are used,
    those with the smallest hashes; every fifth is held out.
    """
    few = F.row_number().over(Window.partitionBy("kind").orderBy("hash", "value")) <= sample
    values = credentials.where(F.length("value") <= LONGEST_EXAMPLE).select("kind", "value", F.xxhash64("value").alias("hash")).distinct()
    by_kind: dict[str, list[str]] = {}
    for row in values.withColumn("few", few).where("few").orderBy("kind", "hash", "value").select("kind", "value").collect():
        by_kind.setdefault(row["kind"], []).append(row["value"])
    formats = []
    for examples in by_kind.values():
        held = examples[::5]
        automaton = FormatAutomaton([e for i, e in enumerate(examples) if i % 5] or examples)
        scores = sorted(map(automaton.score, held))
        formats.append((automaton, scores[len(scores) // 20]))
    return formats


def find_secrets(docs: DataFrame, sample: int = 1_000) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text): columns doc_id and spans.

    ``spans`` is an array of structs start, rank, end, kind and value in order of start
    (code points). Null and empty texts have none. Without labelled credentials only the
    patterns count.
    """
    scanned = materialize(docs.select("doc_id", _spans(F.col("text")).alias("spans")))
    some = scanned.where("size(spans) > 0").select(F.explode("spans").alias("s")).select("s.kind", "s.value")
    formats = train_formats(some.where("kind <> 'format'"), sample)

    def fits(values: pd.Series) -> pd.Series:
        return pd.Series([[any(a.score(v) >= least for a, least in formats) for v in own] for own in values], dtype=object)

    candidates = F.transform(F.filter("spans", lambda s: s["kind"] == "format"), lambda s: s["value"])
    judged = scanned.where("exists(spans, s -> s.kind = 'format')").select("doc_id", "spans", candidates.alias("values"))
    judged = judged.withColumn("fits", F.pandas_udf(fits, "array<boolean>")("values"))
    good = F.map_from_entries(F.array_distinct(F.arrays_zip("values", "fits")))
    judged = judged.select("doc_id", F.filter("spans", lambda s: (s["kind"] != "format") | F.element_at(good, s["value"])).alias("spans"))
    return scanned.where("not exists(spans, s -> s.kind = 'format')").union(judged)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of ``documents``.

    Columns: doc_id, the number of matches of each pattern, base_sha256 (of the list of
    those matches) and spans (all secrets, as ``kind:start:end``).
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "format")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
