"""BPE encoding and decoding over a trie of distinct words.

Texts are cut into words, and the distinct words of a batch are encoded together:
they are laid out as a trie, and words that share a prefix share its encoding (see
``merges``).

Texts are encoded per row without a shuffle. A worker remembers the words it has
met up to a fixed number and then starts afresh, so memory stays bounded for any
vocabulary and the result never depends on what was remembered.

Token ids are kept as packed little-endian unsigned 32-bit integers, the layout
of token files for training.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.llm.merges import END, Merges
from termselect.llm.words import read_documents, slices

# Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
# Characters of text whose new words are laid out as one trie.
SLICE_CHARS = 500_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Bytes that print as themselves keep their letter; the others take the
    code points from 256 upwards in order.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


def token_names(spec: dict) -> dict[int, str]:
    """Name of every token id of a tokenizer file."""
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def decode(packed: bytes | None, names: dict[int, str]) -> str:
    """The tokens' names joined by spaces, as a tokenizer file without a decoder asks for."""
    return " ".join(map(names.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def ascii_pattern(pattern: str) -> re.Pattern | None:
    """The same pattern for ASCII text, which is searched faster; None if it names other kinds of letters."""
    kinds = {r"\s": r"\x20\x09-\x0D", r"\p{L}": "A-Za-z", r"\p{N}": "0-9"}
    plain = re.sub(r"\[[^]]*\]", lambda found: re.sub(r"\\s|\\p\{[LN]\}", lambda kind: kinds[kind[0]], found[0]), pattern)
    return None if re.search(r"\\[a-wyzA-Z]", plain) else re.compile(plain)


class WordBpe:
    """A vocabulary with word ends, read from a tokenizer file's JSON text.

    The file gives the vocabulary, the merges in order of priority, the pattern
    that cuts text into words and the special tokens. Text is composed (NFC) and
    lower-cased letter by letter; white space is dropped.
    """

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._ascii_pieces = ascii_pattern(split["pattern"]["Regex"]) or self._pieces
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        byte = {letter: b for b, letter in enumerate(byte_letters())}
        tokens = {
            i: bytes(map(byte.__getitem__, t.removesuffix(suffix))) + (END if t.endswith(suffix) else b"")
            for t, i in vocab.items()
            if t not in self.special
        }
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self._merges = Merges(tokens, [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs])
        self.forget()

    def forget(self) -> None:
        """Forget the words met so far."""
        self._words = {token: i.to_bytes(4, "little") for token, i in self.special.items()}

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each distinct word with its packed token ids."""
        ordered = sorted(set(words))
        return zip(ordered, self._merges.encode(ordered))

    def _cut(self, text: str) -> list[str]:
        """Cut a text into special tokens and composed, lower-case words."""
        words = []
        for part in self._specials.split(text) if self._specials else (text,):
            if part in self.special:
                words.append(part)
            elif part.isascii():
                words += self._ascii_pieces.findall(part.lower())
            else:
                # A capital sigma is lower-cased by itself, whether or not it ends a word.
                words += self._pieces.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return words

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of each text; a null text is encoded as an empty one."""
        found = [self._cut(text or "") for text in texts]
        if len(self._words) > REMEMBERED_WORDS:
            self.forget()
        self._words.update(self.encode_words(set().union(*found).difference(self._words)))
        return [b"".join(map(self._words.__getitem__, own)) for own in found]


def by_slices(column: pa.Array, change: Callable[[list], list], kind: pa.DataType) -> pa.Array:
    """A changed column; only about ``SLICE_CHARS`` characters or bytes of it are Python objects at a time."""
    values = (value.as_py() for value in column)
    return pa.concat_arrays([pa.array([], kind), *(pa.array(change(part), kind) for part in slices(values, SLICE_CHARS))])


class BpeCodec:
    """Encoding and decoding of columns with one tokenizer file.

    The file is read once, and its tables are broadcast (a vocabulary has a fixed size
    of a few MB), so only the machine that starts the job needs the file.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            text = f.read()
        vocabulary = spark.sparkContext.broadcast(WordBpe(text))
        names = spark.sparkContext.broadcast(token_names(json.loads(text)))

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = copy(vocabulary.value)
            bpe.forget()  # the words met are the task's own and go with it
            for texts in batches:
                yield by_slices(texts, bpe.encode, pa.binary())

        def name(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for packed in batches:
                yield by_slices(packed, lambda part: [decode(ids, names.value) for ids in part], pa.string())

        self._encode = F.arrow_udf(encode, "binary")
        self._decode = F.arrow_udf(name, "string")

    def encode(self, text: Column) -> Column:
        """Packed token ids (little-endian unsigned 32-bit) of a text column."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The decoded text of a column of packed token ids; null gives an empty text."""
        return self._decode(ids)


def token_count(ids: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")


def default_tokenizer() -> str:
    """The word-end BPE file of the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document and return digests of both results.

    Columns: doc_id, n_tokens, ids_sha256 (of the packed ids), decoded_sha256 (of
    the decoded text in UTF-8). One row per row of ``documents``.
    """
    codec = BpeCodec(spark, default_tokenizer())
    coded = read_documents(spark, folder).select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id",
        token_count(F.col("ids")).alias("n_tokens"),
        F.sha2(F.col("ids"), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )
