"""Phrases whose words stand together more often than their parts would suggest.

Phrases of two to four words are found per language in two steps.

1. A search scores all candidates by the hashes of their words. Whatever occurs often has
   parts that occur as often, so words are counted first, then pairs of frequent words, then
   phrases of frequent pairs. What is frequent is marked in a bit map of fixed size: a mark
   by chance costs work and changes no result.
2. The phrases that can be among the best, and their parts, are laid out as a double-array
   trie, which is broadcast. A task follows all positions of its texts through the trie at
   once, word by word, names the phrases and counts how often each state is reached. The
   counts of all tasks are added up.

So the texts are read a fixed number of times, however many phrases are frequent; only very
many equal scores at the end of the ranking take more than one trie. Words are compared by
64-bit hashes, which take their language in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termselect.llm.hashing import mix
from termselect.llm.long_texts import parts
from termselect.llm.trie import Trie
from termselect.llm.words import read_documents
from termselect.operators.selection import first_rows
from termselect.plans.materialize import materialize

LONGEST = 4
# Marks that end a piece of text; phrases never cross them. The rest are words and blanks.
PIECE_END = re.compile(r"[.,;:!?\x0A-\x0D]")
_KIND = np.zeros(256, np.uint8)
_KIND[[*b" \t"]] = 1
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15

# Letters of text hashed together, and words whose phrases are counted together.
BLOCK_CHARS = 1_000_000
BLOCK_WORDS = 1_000_000
# Phrases of one trie (about), and the places of a bit map less one.
TRIE_PHRASES = 500_000
MAP_MASK = (1 << 26) - 1

WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


class Block(NamedTuple):
    """Words of some texts in order."""

    data: np.ndarray  # the texts' bytes, A-Z in lower case
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray  # of word and language, never 0
    follows: np.ndarray  # whether the next word stands in the same piece
    text: np.ndarray  # number of the text in the block
    salts: np.ndarray  # hash of each word's language
    langs: list[str]


class WordReader:
    """Splits and hashes the words of many texts by a few array operations."""

    def __init__(self):
        self._powers = self._back = np.ones(1, np.uint64)
        self._salts: dict[str, int] = {}

    def _salt(self, lang: str) -> int:
        if lang not in self._salts:
            self._salts[lang] = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
        return self._salts[lang]

    def block(self, langs: list[str], texts: list[str]) -> Block:
        raw = [text.encode() for text in texts]
        data = _SMALL[np.frombuffer(b"\n".join(raw), np.uint8)]
        if len(data) > len(self._powers):
            self._powers, self._back = np.full((2, len(data)), 1, np.uint64)
            self._powers[1:], self._back[1:] = _BASE, pow(_BASE, -1, 2**64)
            np.cumprod(self._powers, out=self._powers)
            np.cumprod(self._back, out=self._back)
        kind = np.full(len(data) + 2, 2, np.uint8)
        kind[1:-1] = _KIND[data]
        edges = np.flatnonzero((kind[1:] == 0) != (kind[:-1] == 0))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * self._powers[: len(data)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self._back[starts]
        text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts, side="right")
        salts = np.array([self._salt(lang) for lang in langs], np.uint64)[text]
        hashes = np.maximum(mix(hashes ^ salts), np.uint64(1)).view(np.int64)
        breaks = np.cumsum(kind[1:-1] == 2, dtype=np.int32)
        follows = np.zeros(len(starts), bool)
        follows[:-1] = breaks[starts[1:]] == breaks[starts[:-1]]
        return Block(data, starts, ends, hashes, follows, text, salts.view(np.int64), langs)

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        """Blocks of texts of the batches' columns lang and text; long texts are cut between pieces."""
        langs, texts, size = [], [], 0
        for batch in batches:
            for lang, whole in zip(batch.column(0), batch.column(1)):
                lang = lang.as_py()
                for text in parts(whole.as_py(), PIECE_END, BLOCK_CHARS):
                    langs.append(lang)
                    texts.append(text)
                    size += len(text) + 1
                    if size >= BLOCK_CHARS:
                        yield self.block(langs, texts)
                        langs, texts, size = [], [], 0
        if texts:
            yield self.block(langs, texts)


def _keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One hash for each phrase of ``length`` words at some positions."""
    key = hashes[starts].view(np.uint64)
    for i in range(1, length):
        key = mix(key * np.uint64(_BASE) + hashes[starts + i].view(np.uint64))
    return key.view(np.int64)


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & MAP_MASK
    return marks[bit >> 6] >> (bit & 63) & 1 == 1


Count = Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[list[np.ndarray]]]


def _frequent(texts: DataFrame, least: int, columns: list[str], count: Count) -> DataFrame:
    """What occurs ``least`` times: the columns that name it, and n.

    ``count`` takes the hashes of some words, whether the next word follows in the same
    piece, and their languages. It gives the values of the columns and their numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            for found in count(*map(np.concatenate, zip(*held))):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], [*columns, "n"])

        held, size = [], 0
        for block in WordReader().blocks(batches):
            held.append((block.hashes, block.follows, block.salts))
            size += len(block.hashes)
            if size >= BLOCK_WORDS:
                yield from counted()
                held, size = [], 0
        if held:
            yield from counted()

    found = texts.mapInArrow(run, ", ".join(f"{c} long" for c in (*columns, "n")))
    return materialize(found.groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _map_of(frequent: DataFrame) -> np.ndarray:
    """The bit map of a column ``key``. Its size is fixed, and so is what reaches the driver."""
    bit = F.col("key").bitwiseAND(F.lit(MAP_MASK))
    marks = frequent.select(bit.alias("bit")).select(F.shiftright("bit", 6).alias("cell"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("mark"))
    cells = marks.groupBy("cell").agg(F.bit_or("mark").alias("marks")).toArrow()
    marked = np.zeros(MAP_MASK + 1 >> 6, np.int64)
    marked[cells["cell"].to_numpy()] = cells["marks"].to_numpy()
    return marked


def _search(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The frequent words (key, salt, n) and the frequent phrases of more words (w1 to w4, n).

    A word's key is its hash, and its salt that of its language. Pairs are first counted by
    one hash each, which takes half the room; the phrases made of frequent ones are then
    counted with all their words.
    """
    context = texts.sparkSession.sparkContext

    def words(hashes, follows, salts):
        key, first, n = np.unique(hashes, return_index=True, return_counts=True)
        yield [key, salts[first], n]

    def pairs(hashes, follows, salts):
        at = np.flatnonzero(follows)
        at = at[_marked(known_words.value, hashes[at]) & _marked(known_words.value, hashes[at + 1])]
        yield list(np.unique(_keys(hashes, at, 2), return_counts=True))

    def phrases(hashes, follows, salts):
        at = np.flatnonzero(follows)
        follows[at] = _marked(known_pairs.value, _keys(hashes, at, 2))
        for length in range(2, LONGEST + 1):
            whole = follows[: max(0, len(follows) - length + 2)].copy()
            for i in range(1, length - 1):
                whole &= follows[i : i + len(whole)]
            starts = np.flatnonzero(whole)
            _, first, n = np.unique(_keys(hashes, starts, length), return_index=True, return_counts=True)
            found = starts[first]
            yield [hashes[found + i] if i < length else np.zeros(len(found), np.int64) for i in range(LONGEST)] + [n]

    single = _frequent(texts, least, ["key", "salt"], words)
    known_words = context.broadcast(_map_of(single))
    known_pairs = context.broadcast(_map_of(_frequent(texts, least, ["key"], pairs)))
    return single, _frequent(texts, least, WORDS, phrases)


def _follow(texts: DataFrame, trie: Broadcast, n_phrases: int) -> DataFrame:
    """How often each phrase of a trie occurs: id, lang, phrase, n. A null phrase counts all words of a language.

    The broadcast holds the trie and the ids of its phrases. A task names a phrase once,
    when it first meets it, and gives all counts at its end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found, counts, langs=None, phrases=None) -> pa.RecordBatch:
            none = pa.nulls(len(counts), pa.string())
            columns = [none.cast(pa.int64()) if found is None else pa.array(ids[found]), pa.array(counts, pa.int64())]
            columns += [none if langs is None else pa.array(langs, pa.string()), none if phrases is None else pa.array(phrases, pa.string())]
            return pa.RecordBatch.from_arrays(columns, ["id", "n", "lang", "phrase"])

        phrases, ids = trie.value
        counts, place = np.zeros((2, n_phrases), np.int64)
        named = np.zeros(n_phrases, bool)
        words: dict[str, int] = {}
        for block in WordReader().blocks(batches):
            for lang, n in zip(block.langs, np.bincount(block.text, minlength=len(block.langs)).tolist()):
                words[lang] = words.get(lang, 0) + n
            numbers = phrases.numbers(block.hashes)
            at = np.arange(len(numbers))
            states = np.zeros(len(numbers), np.int64)
            for length in range(1, LONGEST + 1):
                states = phrases.step(states, numbers[at + length - 1])
                at, states = at[states >= 0], states[states >= 0]
                full = phrases.ends[states]
                counts += np.bincount(full[full >= 0], minlength=n_phrases)
                place[full[full >= 0]] = at[full >= 0]
                new = np.unique(full[full >= 0])
                new = new[~named[new]]
                named[new] = True
                first = place[new]
                spans = zip(block.starts[first].tolist(), block.ends[first + length - 1].tolist())
                names = [b" ".join(block.data[i:j].tobytes().split()).decode() for i, j in spans]
                yield rows(new, np.zeros(len(new), np.int64), [block.langs[t] for t in block.text[first].tolist()], names)
                if length < LONGEST:
                    on = block.follows[at + length - 1]
                    at, states = at[on], states[on]
        reached = np.flatnonzero(counts)
        yield rows(reached, counts[reached])
        yield rows(None, list(words.values()), list(words))

    found = texts.mapInArrow(run, "id long, n long, lang string, phrase string")
    by_lang = F.when(F.col("id").isNull(), F.col("lang"))
    return found.groupBy("id", by_lang.alias("all")).agg(F.sum("n").alias("n"), F.max("lang").alias("lang"), F.max("phrase").alias("phrase")).select("id", "lang", "phrase", "n")


def _named(texts: DataFrame, phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts of given phrases (columns id and w1 to w4) by a trie, and the number of words of every language.

    Returns id, lang, phrase (single spaces between its words) and n; and lang and n.
    """
    context = texts.sparkSession.sparkContext
    n_tries = max(1, -(-phrases.count() // TRIE_PHRASES))
    found = []
    for i in range(n_tries):
        own = phrases.where(F.pmod("id", F.lit(n_tries)) == i).toArrow()
        trie = Trie(np.stack([own[c].to_numpy() for c in WORDS], axis=1))
        found.append(materialize(_follow(texts, context.broadcast((trie, own["id"].to_numpy())), own.num_rows)))
    return reduce(DataFrame.unionByName, found).where("phrase is not null"), found[0].where("phrase is null").select("lang", "n")


def _best(words: DataFrame, phrases: DataFrame, covered: int, k: int) -> DataFrame:
    """Phrases that can be among the ``k`` best of their language: id, left, right and score.

    Takes the tables of ``_search``. Left and right are the ids of the parts of the worst
    cut. Phrases that equal the last of the best in score and occurrences are all given, as
    only their names tell which comes first.
    """
    part = lambda start, length: F.xxhash64(F.slice("words", start, length))
    phrases = phrases.select("id", F.col("n").alias("a"), F.expr("filter(array(w1, w2, w3, w4), w -> w <> 0)").alias("words"))
    phrases = phrases.withColumn("size", F.size("words"))
    counts = phrases.select("id", F.col("a").alias("n"), F.lit(None).cast("long").alias("salt"))
    counts = counts.unionByName(words.select(F.xxhash64(F.array("key")).alias("id"), "n", "salt"))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("id", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    scored = cuts.join(counts.toDF("left", "l", "salt"), "left").join(counts.select("id", "n").toDF("right", "r"), "right")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    above, below = (F.lit(2_000_000).cast("decimal(7,0)") * wide("a")).cast("decimal(38,0)"), (wide("l") + wide("r")).cast("decimal(38,0)")
    scored = scored.withColumn("score", ((above - above % below) / below).cast("long"))
    # The first word of a phrase, which the first cut parts off, knows its language.
    worst = scored.groupBy("id", "a").agg(F.min(F.struct("score", "cut", "left", "right")).alias("worst"), F.max("salt").alias("salt"))

    inner = phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    longer = inner.select(part(F.col("start"), F.col("length")).alias("id"), F.col("a").alias("longer")).groupBy("id").agg(F.max("longer").alias("longer"))
    own = worst.join(longer, "id", "left").where(F.coalesce(wide("longer") * 100 < wide("a") * covered, F.lit(True)))

    own = materialize(own.select("salt", "id", "a", "worst.score", "worst.left", "worst.right"))
    first = first_rows(own.select("salt", "id", "score", "a"), ["salt"], [F.desc("score"), F.desc("a")], k)
    last = first.groupBy("salt").agg(F.min(F.struct("score", "a")).alias("last"))
    return materialize(own.join(last, "salt").where(F.struct("score", "a") >= F.col("last")).select("id", "left", "right", "score"))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, k: int = 2000) -> DataFrame:
    """The ``k`` phrases of each language that hold together best, in rank order.

    ``docs`` has the columns lang (null: ``und``) and text (null: empty). A phrase of a
    occurrences is cut in two at every word border. With l and r occurrences of the parts,
    the cut scores 2,000,000 a / (l + r), rounded down; the worst cut counts, of equal ones
    the first. A phrase is left out where a longer one takes up ``covered`` percent of its
    occurrences. Equal scores go by occurrences, then by phrase.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. A
    repeated row counts again; empty texts add nothing; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words, phrases = _search(texts, least)
    phrases = phrases.withColumn("id", F.xxhash64(F.expr("filter(array(w1, w2, w3, w4), w -> w <> 0)")))
    best = _best(words, phrases, covered, k)

    single = words.select(F.xxhash64(F.array("key")).alias("id"), F.col("key").alias("w1"), *[F.lit(0).cast("long").alias(w) for w in WORDS[1:]])
    wanted = best.select(F.explode(F.array("id", "left", "right")).alias("id")).distinct()
    counts, totals = _named(texts, materialize(phrases.select("id", *WORDS).unionByName(single).join(wanted, "id")))
    found = best.join(counts.withColumnRenamed("n", "a"), "id")
    found = found.join(counts.select("id", "n").toDF("left", "l"), "left").join(counts.select("id", "n").toDF("right", "r"), "right")
    ranked = first_rows(found.select("lang", "phrase", "a", "l", "r", "score"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], k)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of ``documents``, as ``collocations`` returns them."""
    return collocations(read_documents(spark, folder))
