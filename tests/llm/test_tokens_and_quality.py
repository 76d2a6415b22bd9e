"""Encoding against the tokenizer library, quality counts against plain Python."""

from __future__ import annotations

import random
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termselect.llm.bpe import BpeCodec, WordBpe, default_tokenizer
from termselect.llm.quality import QualityRules, clean_documents, measure, quality, repeated_words

# Made-up texts with special tokens, marks, long runs and scripts of several kinds.
TEXTS = [
    None, "", " \n\t", "a<|endoftext|>b <|startoftext|>", "ΣΑΣ ΌΣΟΣ İstanbul ﬁn don't I'LL 12345 x²③", "étude ́x á̧",
    "日本語テキスト🎉👩‍👩‍👧", "a" * 5000, "\x1c\x1d a\x85b\xa0c d", "!!!???...---===", "<|endoftext|", "the the the",
]


def test_encoding_equals_the_tokenizer_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(default_tokenizer())
    codec = BpeCodec(spark, default_tokenizer())
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    coded = rows.withColumn("ids", codec.encode(F.col("text")))
    found = {r["doc_id"]: r for r in coded.withColumn("decoded", codec.decode(F.col("ids"))).collect()}
    for i, text in enumerate(TEXTS):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == wanted
        assert found[i]["decoded"] == library.decode(wanted, skip_special_tokens=False)


def test_known_words_are_not_encoded_again(monkeypatch):
    with open(default_tokenizer(), encoding="utf-8") as f:
        bpe = WordBpe(f.read())
    known = bpe.encode(["old mill"])[0]
    asked, encode_words = [], bpe.encode_words
    monkeypatch.setattr(bpe, "encode_words", lambda words: encode_words(asked.extend(words) or asked))
    again = bpe.encode(["Old Mill, river"])[0]
    assert sorted(asked) == [",", "river"]
    assert again.startswith(known)


def test_many_new_words_are_encoded_together():
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(default_tokenizer())
    with open(default_tokenizer(), encoding="utf-8") as f:
        bpe = WordBpe(f.read())
    # Made-up words of common endings, accents and signs, one of them very long.
    rng = random.Random(2)
    parts = ["the", "tion", "ing", "ed", "Er", "ciÓn", "ß", "ΣΑΣ", "'s", "7", "...", "日本", "x"]
    words = ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(3000)] + ["ab" * 3000]
    for word, ids in zip(words, bpe.encode(words)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_arrays_follow_many_words_letter_by_letter(monkeypatch):
    with open(default_tokenizer(), encoding="utf-8") as f:
        bpe = WordBpe(f.read())
    # Made-up words, more than are followed one by one.
    words = [f"{a}{b}{c}" for a in "abcdefgh" for b in ("on", "er", "st", "ing") for c in "klmnopqrst"]
    alone, finish = [], bpe._merges._finish
    monkeypatch.setattr(bpe._merges, "_finish", lambda data, last, starts, *rest: finish(data, last, alone.extend(starts) or starts, *rest))
    bpe.encode(words)
    assert len(alone) < len(words) / 2


def test_repeated_words_equal_a_count_of_windows():
    rng = random.Random(1)
    texts = [[rng.choice("abc"[: 1 + i % 3]) for _ in range(rng.randrange(40))] for i in range(300)]
    for words, found in zip(texts, repeated_words(texts)):
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        assert found == len({j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)})


def test_lines_are_cleaned_before_documents_are_judged(spark):
    prose = "The river rose in spring and the old mill stood under water for a week.\n"
    # Made-up pages: prose with a menu and a notice, and a page that is mostly menu.
    more = "By summer the lake was low again and people walked across to the far bank.\n"
    mixed = prose + "Home | Shop | News | Contact\n" + more + "We use cookies to improve this site."
    menu = "Home | Shop | News | Contact | Help\n" + "About | Jobs | Press | Legal | Map | Login\n" + "It rained."
    rows = [(1, mixed, 9), (2, menu, 9), (3, None, None), (4, "", 0)]
    kept = clean_documents(spark.createDataFrame(rows, "doc_id long, text string, quality int")).collect()
    assert [(r["doc_id"], r["quality"]) for r in kept] == [(1, 9)]
    assert "Home" not in kept[0]["text"] and "cookies" not in kept[0]["text"] and "lake" in kept[0]["text"]


def test_wrapped_prose_is_kept_whole():
    sentence = "In the spring of that year the river rose higher than anyone in the valley could remember, and the Old Mill, "
    sentence += "which Tom Baker and his sons had only just repaired with timber from Upper Marsh, stood under water for most of a week."
    rows = textwrap.wrap(sentence, 60)
    # Made-up page: menus and a headline around the prose.
    menu = ["Home", "Shop", "News and Events"]
    text = "\n".join([*menu, "The Flood of the Century", *rows, "", *menu, ""])
    cleaned = measure([text], QualityRules())[0]
    assert cleaned[6] and cleaned[8].split("\n") == rows


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert empty.select(quality(F.col("text"))).count() == 0


def test_every_text_is_judged_once(spark, capsys):
    clean_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
