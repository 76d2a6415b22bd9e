"""Duplicate removal against brute force on small made-up corpora."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from termselect.llm import near_dedup
from termselect.llm.line_dedup import LineChunks, drop_repeated_lines
from termselect.llm.near_dedup import NearDuplicates, drop_near_duplicates, near_duplicate_groups
from termselect.llm.substring_dedup import RepeatedStrings, repeated_strings

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "u")]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())


# The second case has many copies of one text on both sides of the least similarity.
@pytest.mark.parametrize("texts, copies, changed_share", [(12, 6, 0.03), (1, 120, 0.07)])
def test_near_duplicate_groups_equal_all_pairs(spark, texts, copies, changed_share):
    rng = random.Random(4)
    rows = []
    for _ in range(texts):
        base = [rng.choice(WORDS) for _ in range(60)]
        for _ in range(copies):
            copy = [rng.choice(WORDS) if rng.random() < changed_share else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, rows[0][1]), (904, rows[0][1])]
    group = {i: i for i, _ in rows}
    sets = {i: shingles(text) for i, text in rows}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(group, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = near_duplicate_groups(docs, NearDuplicates(shingle=2)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    kept = drop_near_duplicates(docs, NearDuplicates(shingle=2))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_edited_copies_are_compared_with_their_original_first(spark, monkeypatch):
    rng, rows = random.Random(8), []
    for _ in range(6):
        base = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(100)]
        # Made-up copies with four changed words: all are similar to the original, few to each other.
        copies = [[w + "x" if i in changed else w for i, w in enumerate(base)] for changed in (rng.sample(range(100), 4) for _ in range(60))]
        rows += [(len(rows) + i, " ".join(words)) for i, words in enumerate([*copies, base])]
    tried, across = [], near_dedup._across

    def counted(*args):
        tried.append(across(*args))
        return tried[-1]

    monkeypatch.setattr(near_dedup, "_across", counted)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), NearDuplicates(shingle=2)).collect()
    assert {r["component_id"] for r in found} == set(range(0, len(rows), 61))
    assert tried[0].count() < len(rows)  # a group has 1,830 pairs


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("gathered_runs", [10_000, 2])
def test_repeated_strings_equal_brute_force(spark, keep_first, gathered_runs):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcde é") for _ in range(n)) for n in (90, 300, 500, 205)]
    rows = [(i, "".join(rng.choice(passages)[rng.randrange(60) :] if rng.random() < 0.7 else "xyz " * rng.randrange(80) for _ in range(rng.randrange(4)))) for i in range(40)]
    rows += [(100, None), (101, "")]
    window, count, first = 200, Counter(), {}
    raw = {i: (text or "").encode() for i, text in rows}
    for i in sorted(raw):
        for p in range(len(raw[i]) - window + 1):
            count[raw[i][p : p + window]] += 1
            first.setdefault(raw[i][p : p + window], (i, p))
    wanted = {}
    for i, data in raw.items():
        gone = {q for p in range(len(data) - window + 1) for w in [data[p : p + window]] if (first[w] != (i, p) if keep_first else count[w] > 1) for q in range(p, p + window)}
        if gone:
            wanted[i] = gone
    found = repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), RepeatedStrings(window, keep_first, gathered_runs)).collect()
    assert {r["id"]: {q for s in r["spans"] for q in range(s["start"], s["end"])} for r in found} == wanted


@pytest.mark.parametrize("keep_first", [True, False])
def test_long_texts_do_not_repeat_themselves(spark, keep_first):
    rng = random.Random(12)
    text = "".join(rng.choices("abcdefgh ", k=2_200_000))
    copied = text[1_048_300:1_048_600]
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert repeated_strings(docs, RepeatedStrings(keep_first=keep_first)).count() == 0
    docs = spark.createDataFrame([(1, text), (2, copied)], "doc_id long, text string")
    found = {r["id"]: [tuple(s) for s in r["spans"]] for r in repeated_strings(docs, RepeatedStrings(keep_first=keep_first)).collect()}
    assert found == ({2: [(0, 300)]} if keep_first else {1: [(1_048_300, 1_048_600)], 2: [(0, 300)]})


@pytest.mark.parametrize("keep_first", [True, False])
def test_runs_with_similar_hashes_are_not_taken_as_equal(spark, keep_first):
    rng = random.Random(7)
    start = "".join(rng.choice("abcdefgh ") for _ in range(192))
    # Both texts have one anchor, and hashes that agree in their upper 32 bits.
    docs = spark.createDataFrame([(1, start + "10026682"), (2, start + "10335337")], "doc_id long, text string")
    assert repeated_strings(docs, RepeatedStrings(keep_first=keep_first)).count() == 0


def test_later_copies_of_passages_are_removed(spark):
    rng = random.Random(6)
    line = lambda: " ".join(rng.choice(WORDS) for _ in range(9)) + "."
    passage = [line() for _ in range(14)]
    own = {i: [line() for _ in range(4)] for i in range(3)}
    rows = [(i, "\n".join(own[i][:2] + passage + own[i][2:]), i) for i in own] + [(7, None, 0), (8, "", 0), (9, "\n".join(own[0][:2] + passage + own[0][2:]), 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    kept = {r["doc_id"]: r for r in drop_repeated_lines(docs, LineChunks()).collect()}
    assert kept[0]["text"] == rows[0][1]
    for i in (1, 2):
        left = kept[i]["text"].split("\n")
        assert set(own[i]) <= set(left) and len(left) < 12 and kept[i]["spans"] == i
    assert kept[7]["text"] is None and kept[8]["text"] == ""
    assert 9 not in kept or len(kept[9]["text"]) < len(rows[0][1]) / 3


def test_short_passages_are_removed_whole(spark):
    rng = random.Random(13)
    line = lambda words: " ".join(rng.choice(WORDS) for _ in range(words)) + "."
    passages = [[line(60)]] + [[line(rng.choice([3, 25, 60])) for _ in range(n)] + [line(25)] for n in (1, 2, 3, 4, 5) for _ in range(8)]
    passages += [["- " + line(4) for _ in range(6)], [line(12), "", line(12)]]
    rows, own = [], {}
    for passage in passages:
        for _ in range(2):
            own[len(rows)] = [line(12) for _ in range(6)]
            rows.append((len(rows), "\n".join(own[len(rows)][:3] + passage + own[len(rows)][3:])))
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert kept[i] == ("\n".join(own[i]) if i % 2 else text)


def test_lines_next_to_their_own_copy_stay(spark):
    line = "The same line stands here again and again, for all to read."
    # A single short line that repeats elsewhere is no passage.
    rows = [(1, "\n".join([line] * 5)), (2, "It rained.\n\n" + line + "\n\nIt snowed.")]
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: line + "\n" + line, 2: rows[1][1]}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == repeated_strings(empty).count() == drop_repeated_lines(empty).count() == 0
