"""Column expressions that turn review text into terms.

A term is a maximal run of characters between separators in the case-folded
text, at least two code points long, not a stopword, and counted once per
document. Every step here is a built-in Spark function, so tokenising runs in
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from termselect.functions.casefold import fold_case_col, strip_pattern

# The fixed delimiter characters, besides white space and decimal digits:
# all ASCII punctuation except < > ^ | , plus the euro sign and the section sign.
DELIMITER_CHARS = "()[]{}.!?,;:+=-_\"'`~#@&*%€$§\\/"

MIN_TERM_LENGTH = 2

# Unicode white space as in Python's str.isspace: the separators (general
# category Z) and the controls U+0009..U+000D, U+001C..U+001F and U+0085.
WHITE_SPACE_CLASS_BODY = r"\p{Z}\x{9}-\x{D}\x{1C}-\x{1F}\x{85}"

# Decimal digits added in Unicode 14.0 and 15.0 (Kawi, Tangsa, Nag Mundari),
# which the Unicode tables of JDK 17 predate; \p{Nd} covers all older ones.
RECENT_DIGITS = r"\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"


@lru_cache(maxsize=1)
def separator_pattern() -> str:
    """Java regex matching one run of separators.

    Separators are Unicode white space, every Unicode decimal digit and the
    characters of ``DELIMITER_CHARS``. Property classes keep the character
    test constant-time; a long list of explicit ranges would be tested one by
    one for every character of the text.
    """
    delims = "".join(f"\\x{{{ord(c):X}}}" for c in DELIMITER_CHARS)
    return f"[{WHITE_SPACE_CLASS_BODY}\\p{{Nd}}{RECENT_DIGITS}{delims}]+"


def strip_white_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, as ``str.strip()``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, strip_pattern(), "")


def raw_tokens(text: Column | str) -> Column:
    """Fold the text and cut it at separator runs; empty pieces removed.

    Null text gives an empty array.
    """
    c = F.col(text) if isinstance(text, str) else text
    folded = fold_case_col(F.coalesce(c, F.lit("")))
    return F.array_remove(F.split(folded, separator_pattern(), -1), "")


def long_enough(tokens: Column, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Keep tokens of at least ``min_length`` code points, order and repeats kept."""
    return F.filter(tokens, lambda t: F.length(t) >= min_length)


def without_stopwords(tokens: Column, stopwords: list[str]) -> Column:
    """Drop tokens equal to a stopword; order and repeats kept."""
    if not stopwords:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(list(stopwords)))


def term_set(text: Column | str, stopwords: list[str], min_length: int = MIN_TERM_LENGTH) -> Column:
    """The document's terms: distinct, in order of first occurrence."""
    return F.array_distinct(without_stopwords(long_enough(raw_tokens(text), min_length), stopwords))


def is_term(term: Column, stopwords: list[str], min_length: int = MIN_TERM_LENGTH) -> Column:
    """Predicate on one exploded token: long enough and not a stopword.

    Used after ``explode`` so the test runs as a plain, code-generated filter.
    """
    cond = F.length(term) >= min_length
    if stopwords:
        cond = cond & ~term.isin(list(stopwords))
    return cond
