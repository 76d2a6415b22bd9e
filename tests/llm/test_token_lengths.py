"""Token counts against the tokenizer library."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from termselect.llm import token_lengths
from termselect.llm.token_lengths import TokenCounter, default_tokenizer, token_length_report

# Made-up texts with special tokens, long runs, control characters and scripts of several kinds.
TEXTS = [
    None, "", " ", "  \n\t ", "a<|endoftext|>b <|endoftext|>", "<|endoftext|", "don't I'LL we've 12345 x²③", "étude é ́", "日本語テキスト🎉👩‍👩‍👧",
    "a" * 3000, "ab" * 2000, "\x1c\x1d a\x85b\xa0c  d", "!!!???...---===", "the the  the   the\n\n\nthe", "　x  y",
]


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(default_tokenizer())


def test_counts_equal_the_library(library, monkeypatch):
    monkeypatch.setattr(token_lengths, "REMEMBERED_PIECES", 5)
    with open(default_tokenizer(), encoding="utf-8") as f:
        counter = TokenCounter(f.read())
    texts = [t or "" for t in TEXTS] + ["".join(t or " " for t in TEXTS) * 2]
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_equals_the_library(spark, data_dir, library, name):
    docs = spark.read.parquet(f"{data_dir}/{name}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    wanted = []
    for doc_id, text in docs:
        n = len(library.encode(text, add_special_tokens=False).ids)
        wanted.append((doc_id, len(text.encode()), n, n > 512))
    assert sorted(tuple(r) for r in token_length_report(spark, os.path.join(data_dir, name)).collect()) == sorted(wanted)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_length_report(spark, str(tmp_path)).collect() == []
