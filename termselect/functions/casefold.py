"""Full Unicode case folding as a JVM-side column expression.

Spark's ``lower`` is simple lower-casing, not case folding: it keeps ``ß``, final
sigma, the long s, the micro sign, ligatures and a few hundred other characters
that full case folding (CaseFolding.txt, statuses C and F) maps elsewhere.

Texts without any of these characters, such as nearly all English ones, are only
lower-cased. A text of ASCII letters is known by its length in bytes, any other by one
scan for a character class.

For the rest, the fold is built from three built-in functions so that it stays inside
Spark's generated code, with no Python in the hot path:

1. ``lower`` handles almost every character (and ASCII takes a fast path);
2. one ``translate`` applies every one-to-one folding mapping to what is left;
3. a short chain of ``replace`` calls applies the one-to-many mappings
   (``ß`` to ``ss``, ``ﬁ`` to ``fi`` and so on), only on rows that hold one,
   found by one scan of the raw text for a small character class.

The tables are derived at import time from Python's ``str.casefold``, which
implements the same Unicode case folding, so nothing is hand-copied. Folding a
lower-cased character gives the same result as folding the original one
(``casefold(lower(c)) == casefold(c)`` for every code point), which is what
makes step 2 correct after step 1.
"""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _code_points():
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        yield chr(cp)


@lru_cache(maxsize=1)
def folding_tables() -> tuple[dict[str, str], dict[str, str]]:
    """Return (one-to-one, one-to-many) folding maps for every changed code point."""
    single: dict[str, str] = {}
    multi: dict[str, str] = {}
    for ch in _code_points():
        folded = ch.casefold()
        if folded == ch:
            continue
        if len(folded) == 1:
            single[ch] = folded
        else:
            multi[ch] = folded
    return single, multi


def _char_class(chars, merge_gap: int = 1) -> str:
    """A Java regex character class of the given characters, as ranges.

    Code points less than ``merge_gap`` apart share one range, which gives a
    superset with fewer ranges (each range is one test per character).
    """
    cps = sorted(ord(c) for c in chars)
    parts = []
    start = prev = cps[0]
    for cp in cps[1:] + [None]:
        if cp is not None and cp - prev <= merge_gap:
            prev = cp
            continue
        parts.append(f"\\x{{{start:X}}}" if start == prev else f"\\x{{{start:X}}}-\\x{{{prev:X}}}")
        if cp is not None:
            start = prev = cp
    return "[" + "".join(parts) + "]"


@lru_cache(maxsize=1)
def _plan():
    single, multi = folding_tables()
    src = "".join(single)
    dst = "".join(single[c] for c in single)
    # Every key is a single code point, so the order of the replacements does
    # not matter. Only keys that are their own lower case can still be present
    # after ``lower`` (``lower`` maps the upper-case keys onto them), which
    # keeps the chain of replacements, and the generated code, short.
    present = [k for k in multi if k.lower() == k]
    multi_items = sorted((k, multi[k]) for k in present)
    # The guard looks at the raw text, which holds either a key or a
    # character that lower-cases to one. A covering superset with a handful
    # of ranges keeps the scan cheap; the replacements do the exact work.
    raw = set(multi) | {ch for ch in _code_points() if len(ch.lower()) == 1 and ch.lower() in multi}
    # Lower-casing folds the letters of the old blocks alone. The capital sigma depends on
    # its place in the word, and newer letters may be unknown to the JVM.
    unlike = {ch for ch in _code_points() if ch.lower() != ch.casefold()} | {ch for ch in [*single, *multi] if ord(ch) >= 0x530}
    special = sorted(unlike | {"\u03a3", "\u0130"})
    # Exact where accented Latin letters lie, few wide ranges beyond. The common punctuation
    # marks from U+2000 on and the Han and Hangul letters lie between these.
    borders = ["", "\u0130", "\u2000", chr(sys.maxunicode)]
    blocks = [[ch for ch in special if start <= ch < end] for start, end in zip(borders, borders[1:])]
    ranges = [_char_class(block, gap)[1:-1] for block, gap in zip(blocks, (1, 4096, 8192))]
    special_class = f"[{''.join(ranges)}]"
    return src, dst, multi_items, _char_class(raw, merge_gap=256), special_class


def fold_case_col(col: Column | str) -> Column:
    """Full Unicode case folding of a string column; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst, multi_items, raw_multi_class, special_class = _plan()
    lower = F.lower(c)
    folded = F.translate(lower, src, dst)
    expanded = folded
    for key, value in multi_items:
        expanded = F.replace(expanded, F.lit(key), F.lit(value))
    # Only rows holding a character with a one-to-many folding need the chain
    # of replacements. The test reads the raw text, so the one-to-one fold is
    # computed once per row, in whichever branch is taken.
    plain = (F.octet_length(c) == F.char_length(c)) | ~c.rlike(special_class)
    return F.when(plain, lower).when(c.rlike(raw_multi_class), expanded).otherwise(folded)


def white_space_class() -> str:
    """Java regex class of Unicode white space, as Python's ``str.isspace``.

    That is: the space, line and paragraph separators (general category Z),
    U+0009 to U+000D, U+001C to U+001F and U+0085.
    """
    return r"[\p{Z}\x{9}-\x{D}\x{1C}-\x{1F}\x{85}]"


def strip_pattern() -> str:
    """Regex removing leading and trailing Unicode white space."""
    ws = white_space_class()
    return f"^{ws}+|{ws}+$"


