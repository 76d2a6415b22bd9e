"""Line-first quality rules: clean the lines, then judge the document by what is left.

Each line is held against three rules and removed if it fails one:

* punctuation: prose has sentences that end, on the line or, where lines are wrapped,
  on one that follows, and does not hang symbols or doubled exclamation marks on its words;
* navigation: menus are short labels between separators;
* boilerplate: notices about cookies, scripts, rights and the like.

A document that loses more than a given share of its words is rejected, as is one
that fails the base rules (too few words, or too many inside repeated passages).
Everything is decided row by row, so there is no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.llm.words import WORD, read_documents, slices

SYMBOLS = "#*$%&|<>"
WINDOW = 8
# A sentence mark, perhaps followed by closing quotes or brackets, at the end of a word.
SENTENCE_END = re.compile(r"[.!?:;…؟।]['\"”’»)\]]*(?:\s|$)|[。！？]")
MENU_SEPARATOR = re.compile(r"\s(?:[|>»•·/]|->)(?=\s|$)")
BOILERPLATE = (
    "enable javascript",
    "javascript is disabled",
    "javascript is required",
    "use cookies",
    "uses cookies",
    "accept cookies",
    "cookie policy",
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "lorem ipsum",
    "skip to content",
    "skip to main content",
    "subscribe to our newsletter",
    "click here to",
    "share on facebook",
    "share on twitter",
    "page not found",
)
# Characters of text measured together.
SLICE_CHARS = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are between 0 and 1."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_decorated: float = 0.3  # words of a line that carry symbols or doubled marks
    menu_separators: int = 2
    menu_words: float = 3.0  # words between separators, on average
    max_lost: float = 0.5  # words of the document on removed lines
    min_width: int = 40  # characters of the longest line of a wrapped paragraph

    def goes_on(self, line: str, words: list[str], following: list[str], width: int) -> bool:
        """Whether a sentence without an end on its line goes on in the following one.

        It does if that starts in lower case, or if its first word did not fit on the line.
        """
        if len(words) > self.menu_words and following[0].lstrip("'\"“‘«([")[:1].islower():
            return True
        return width >= self.min_width and len(line.rstrip()) + 1 + len(following[0]) > width

    def ended(self, lines: list[tuple[str, list[str]]]) -> list[bool]:
        """For each line and its words, whether a sentence ends on it or its sentence ends on a following line.

        A line without words ends a paragraph, and no sentence goes on beyond it.
        """
        ended = [SENTENCE_END.search(line) is not None for line, _ in lines]
        start = 0
        for end in [i for i, (_, words) in enumerate(lines) if not words] + [len(lines)]:
            if not all(ended[start:end]):
                width = max(len(line.rstrip()) for line, _ in lines[start:end])
                for i in range(end - 2, start - 1, -1):
                    ended[i] = ended[i] or (ended[i + 1] and self.goes_on(*lines[i], lines[i + 1][1], width))
            start = end + 1
        return ended

    def line_passes(self, line: str, words: list[str]) -> bool:
        """Whether a line with at least one word, whose sentence ends, is kept."""
        if any(c in line for c in SYMBOLS) or "!!" in line or "??" in line:
            decorated = sum(not w.isalnum() and ("!!" in w or "??" in w or any(c in w for c in SYMBOLS)) for w in words)
            if decorated > self.max_decorated * len(words):
                return False
        separators = len(MENU_SEPARATOR.findall(line))
        if separators >= self.menu_separators and len(words) - separators <= self.menu_words * (separators + 1):
            return False
        lower = line.lower()
        return not any(phrase in lower for phrase in BOILERPLATE)


def repeated_words(texts: list[list[str]]) -> np.ndarray:
    """For each text, its words inside passages of ``WINDOW`` words found twice or more in it.

    Passages are named by doubling: equal pairs of words get equal numbers, then
    pairs of pairs, then pairs of those, so no passage is ever copied.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_of = np.repeat(np.arange(len(texts)), lengths)
    if len(text_of) <= WINDOW:
        names = np.zeros(0, np.int64)
        text_of = text_of if len(texts) else np.zeros(0, np.int64)
    else:
        names = pd.factorize(np.array([w for words in texts for w in words], dtype=object))[0].astype(np.int64)
        step = 1
        while step < WINDOW:
            names = pd.factorize(names[:-step] * (names.max() + 1) + names[step:])[0].astype(np.int64)
            step *= 2
    inside = np.flatnonzero(text_of[: len(names)] == text_of[len(text_of) - len(names) :])
    own = pd.factorize(names[inside] * len(texts) + text_of[inside])[0]
    twice = inside[np.bincount(own, minlength=1)[own] > 1]
    change = np.bincount(twice, minlength=len(text_of) + 1) - np.bincount(twice + WINDOW, minlength=len(text_of) + 1)
    covered = np.cumsum(change)[:-1] > 0
    return np.bincount(text_of[covered], minlength=len(texts))


def measure(texts: list[str | None], rules: QualityRules) -> list[tuple]:
    """Counts of each text, whether it fails the base rules, the verdict and the cleaned text."""
    every = [[(line, WORD.findall(line)) for line in (text or "").split("\n")] for text in texts]
    lines = [[(line, found) for line, found in own if found] for own in every]
    words = [[w for _, found in own for w in found] for own in lines]
    rows = []
    for text, split, own, found, repeated in zip(texts, every, lines, words, repeated_words(words).tolist()):
        failed = len(found) < rules.min_words or 100 * repeated > rules.max_repeated_percent * len(found)
        kept = [(line, part) for (line, part), ended in zip(split, rules.ended(split)) if part and ended and rules.line_passes(line, part)]
        lost = len(found) - sum(len(part) for _, part in kept)
        rows.append(
            (
                len(found),
                sum(map(len, found)),
                sum(map((text or "").count, SYMBOLS)),
                len(own) - len({line for line, _ in own}),
                repeated,
                failed,
                not failed and lost <= rules.max_lost * len(found),
                lost,
                "\n".join(line for line, _ in kept),
            )
        )
    return rows


QUALITY_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lost_words long, cleaned string"
)


def quality(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Struct column with the counts, the verdict and the cleaned text of a text column.

    A null or empty text has no words and is rejected. ``cleaned`` holds the lines
    that pass, in order; it is also given for rejected texts.
    """

    def run(texts: pd.Series) -> pd.DataFrame:
        names = [field.split(" ")[0] for field in QUALITY_TYPE.split(", ")]
        return pd.DataFrame([row for part in slices(texts, SLICE_CHARS) for row in measure(part, rules)], columns=names)

    # Spark copies a deterministic function into a filter on its result, and would judge every text twice.
    return F.pandas_udf(run, QUALITY_TYPE).asNondeterministic()(text)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, with their cleaned text; all columns stay as they are named.

    ``n_chars``, where there is such a column, follows the cleaned text.
    """
    judged = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), quality(docs["text"]).alias("quality"))
    new = {"text": F.col("quality.cleaned"), "n_chars": F.length("quality.cleaned").cast("long")}
    return judged.where("quality.kept").select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every row of ``documents``."""
    judged = read_documents(spark, folder).select("doc_id", quality(F.col("text")).alias("q"))
    return judged.select("doc_id", *[f"q.{field.split(' ')[0]}" for field in QUALITY_TYPE.split(", ")[:-1]])
