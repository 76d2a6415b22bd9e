"""Number of byte-level BPE tokens of a text, without making the tokens.

Every merge joins two neighbouring symbols into one, so a piece of text has as many
tokens as it has bytes less the merges it undergoes. The merges are played out on a
linked list of symbols with a heap of the neighbours that can still merge: the pair of
the lowest rank goes first, of equal pairs the leftmost. A pair that an earlier merge
has broken up is passed over when its turn comes. A piece of n bytes takes n log n
steps, also where a text is one run of letters.

A worker remembers the counts of short pieces up to a fixed number and then starts
afresh, so its memory is bounded for any vocabulary and results never depend on it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.llm.bpe import byte_letters
from termselect.llm.long_texts import parts
from termselect.llm.words import read_documents

# How byte-level tokenizers of this kind cut text into pieces before merging.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
# No piece and no special token reaches from a letter over a single space behind it.
BORDER = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED_PIECES = 300_000
REMEMBERED_CHARS = 40


class PieceCounts(dict):
    """Token count of each piece of text, worked out when first asked for."""

    def __init__(self, merges: list):
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self._rank = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._letters = dict(enumerate(byte_letters()))

    def __missing__(self, piece: str) -> int:
        count = self.tokens(piece.encode().decode("latin-1").translate(self._letters))
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def tokens(self, letters: str) -> int:
        """Symbols that are left of a piece (in byte letters) when nothing can merge any more."""
        rank, size = self._rank, len(letters)
        symbols = list(letters)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank[pair], i) for i, pair in enumerate(zip(letters, letters[1:])) if pair in rank]
        heapify(heap)
        merges = 0
        while heap:
            lowest, i = heappop(heap)
            j = after[i]
            if j == size or rank.get((symbols[i], symbols[j])) != lowest:
                continue
            merges += 1
            symbols[i] += symbols[j]
            symbols[j] = ""  # no pair has an empty part, so what waits here is passed over
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
                if (right := rank.get((symbols[i], symbols[after[i]]))) is not None:
                    heappush(heap, (right, i))
            if before[i] >= 0 and (left := rank.get((symbols[before[i]], symbols[i]))) is not None:
                heappush(heap, (left, before[i]))
        return size - merges


class TokenCounter:
    """Counts tokens as a byte-level BPE file gives them; special tokens count as one each."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._cut = regex.compile(PIECE).findall
        self._counts = PieceCounts(spec["model"]["merges"])

    def count(self, text: str) -> int:
        """Number of tokens of a text."""
        total, count = 0, self._counts.__getitem__
        for part in parts(text, BORDER):
            plain = self._special.split(part) if self._special else [part]
            total += len(plain) - 1 + sum(sum(map(count, self._cut(p))) for p in plain)
        return total


def default_tokenizer() -> str:
    """The byte-level BPE file of the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_length(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text column as a long; a null text has none.

    The tokenizer file is broadcast (a vocabulary has a fixed size of a few MB), so only
    the machine that starts the job needs it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(spec.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    return F.arrow_udf(run, "long")(text)


def token_length_report(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Which documents are longer than a model's window of ``limit`` tokens.

    Columns: doc_id, n_bytes (UTF-8), n_tokens and over_limit, one row per row of
    ``documents``. Empty and null texts have no tokens.
    """
    docs = read_documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_length(spark, F.col("text"), default_tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
