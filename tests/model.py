"""A small, independent model of term selection in plain Python.

Written from the rules of the job, not from the Spark code: ``str.casefold``
for folding, a walk over the characters for splitting, ``json.loads`` for the strict
scan and ``fractions.Fraction`` for exact chi-square values. The tests
compare the Spark results with it on small tables.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

# Characters that separate terms, besides white space and decimal digits.
PUNCTUATION = frozenset("()[]{}.!?,;:+=-_\"'`~#@&*%€$§\\/")


def separates(letter):
    return letter.isspace() or letter.isdecimal() or letter in PUNCTUATION


def fold(text):
    return None if text is None else text.casefold()


def raw_tokens(text):
    """Runs of letters that do not separate, in text order."""
    return ["".join(run) for gap, run in groupby(fold(text or ""), separates) if not gap]


def terms(text, stopwords=frozenset(), min_length=2):
    """Each term once, where it first stands."""
    return list(dict.fromkeys(w for w in raw_tokens(text) if len(w) >= min_length and w not in stopwords))


def label(value, default="Unknown"):
    return default if value is None else value.strip()


def stopword_set(lines):
    return {line.strip().casefold() for line in lines if line.strip().casefold()}


def counts(docs, stopwords=frozenset()):
    """docs: iterable of (category, text). Returns N, n_c, n_t, n_tc."""
    n = 0
    n_c, n_t, n_tc = Counter(), Counter(), Counter()
    for category, text in docs:
        n += 1
        n_c[category] += 1
        for t in terms(text, stopwords):
            n_t[t] += 1
            n_tc[(t, category)] += 1
    return n, n_c, n_t, n_tc


def exact_scores(n, n_c, n_t, n_tc):
    out = {}
    for (t, c), a in n_tc.items():
        nt, nc = n_t[t], n_c[c]
        if not (0 < nt < n and 0 < nc < n):
            continue
        out[(c, t)] = Fraction(n * (n * a - nt * nc) ** 2, nt * (n - nt) * nc * (n - nc))
    return out


def top_k(scores, k=75):
    by_cat = defaultdict(list)
    for (c, t), v in scores.items():
        by_cat[c].append((-v, t))
    out = {}
    for c, items in by_cat.items():
        for rank, (neg, t) in enumerate(sorted(items)[:k], start=1):
            out[(c, t)] = (float(-neg), rank)
    return out


def report_lines(top):
    by_cat = defaultdict(list)
    for (c, t), (v, r) in top.items():
        by_cat[c].append((r, f"{t}:{v!r}"))
    lines = [c + " " + " ".join(p for _, p in sorted(items)) for c, items in sorted(by_cat.items())]
    lines.append(" ".join(sorted({t for (_, t) in top})))
    return lines


def _json_text(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def scan_line(line, keep_empty=False):
    """(kept, reason, category, text) for one raw line."""
    if not line.strip():
        return False, "blank", None, None
    try:
        value = json.loads(line.strip(" \t\r\n"))
    except ValueError:
        return False, "invalid_json", None, None
    if not isinstance(value, dict):
        return False, "not_object", None, None
    if not value:
        if keep_empty:
            return True, "empty_object", "", ""
        return False, "empty_object", None, None
    cat = value.get("category")
    text = value.get("reviewText")
    missing = "" if keep_empty else "Unknown"
    category = missing if cat is None else (cat.strip() if isinstance(cat, str) else _json_text(cat))
    text = "" if text is None else (text if isinstance(text, str) else _json_text(text))
    return True, None, category, text


def typed_record(line):
    """The typed review row of a kept line, or None for a skipped line."""
    ok, _, category, text = scan_line(line)
    if not ok:
        return None
    value = json.loads(line.strip(" \t\r\n"))

    def string(key):
        v = value.get(key)
        return v if isinstance(v, str) else None

    def integer(key):
        v = value.get(key)
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    def number(key):
        v = value.get(key)
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    helpful = value.get("helpful")
    if not (isinstance(helpful, list) and all(isinstance(x, int) and not isinstance(x, bool) for x in helpful)):
        helpful = None
    return {
        "reviewer_id": string("reviewerID"),
        "asin": string("asin"),
        "reviewer_name": string("reviewerName"),
        "helpful": helpful,
        "review_text": text,
        "overall": number("overall"),
        "summary": string("summary"),
        "unix_review_time": integer("unixReviewTime"),
        "review_time": string("reviewTime"),
        "category": category,
    }
