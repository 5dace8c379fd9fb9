"""Phrases whose words occur together more often than apart, by exact counts.

A suffix pointer names a place in a task's words; a multikey quicksort brings
pointers with the same next words together, so the size of an equal partition
is a phrase's count there. Counts meet by the hash of their leading words.
Partitions that stay infrequent over the whole corpus are abandoned before the
next word is looked at: a phrase is never more frequent than its parts. The
hashes only choose what is counted; the counts that decide are kept by text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bitmaps import bitmap_of, may_hold
from .common import read_corpus_table, stage
from .shingles import mixed

LONGEST, LEAST_COUNT, COVERED_PERCENT, PHRASES = 4, 30, 80, 2000
#: Words that a task holds at once, the longest text it splits at once, and partitions that are sorted outright.
BLOCK_WORDS, SLICE_BYTES, SMALL_PARTITION = 1 << 22, 1 << 20, 1 << 15
#: A filter gets 64 bits a phrase, within 8 KB and 128 MB. A fuller one only lets more phrases through to be counted.
FEWEST_BITS, MOST_BITS = 16, 30
#: Ranks are found in so many groups a language first, and single words are joined in so many copies.
GROUPS, COPIES = 256, 16

_BREAK = b"\xff"
_SPLIT = bytes.maketrans(b".,;:!?\n\v\f\r", _BREAK * 10)
_PLACES = np.random.default_rng(23).integers(1, 1 << 63, LONGEST, dtype=np.uint64) | np.uint64(1)


class Numbers(dict):
    """Numbers the words of one language as they appear; 0 ends a piece of text."""

    def __init__(self, language: str, known: list[tuple[str, bytes]], hashes: list[int]):
        super().__init__({_BREAK: 0})
        self.language, self.known, self.hashes = language, known, hashes
        self.seed = zlib.crc32(language.encode())

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.known)
        self.known.append((self.language, word))
        self.hashes.append(xxhash.xxh64_intdigest(word, self.seed))
        return number


@dataclass
class Block:
    """Words of many texts in a row, as numbers into ``known``, which holds language and word."""

    words: np.ndarray
    known: list[tuple[str, bytes]]
    hashes: np.ndarray

    def phrase_hashes(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from every place on."""
        count = max(0, len(self.words) - size + 1)
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total += self.hashes[self.words[k : count + k]] * _PLACES[k]
        return mixed(total)

    def starts(self, size: int, filters: list[np.ndarray]) -> np.ndarray:
        """Places where ``size`` words follow within a piece whose shorter parts all may be frequent."""
        word = self.words != 0
        going = word[:-1] & word[1:]
        for shorter, bitmap in enumerate(filters[: size - 1], 2):
            going[going] = may_hold(bitmap, self.phrase_hashes(shorter)[going])
            if shorter < size:
                going = going[:-1] & going[1:]
        return np.flatnonzero(going)

    def phrase(self, place: int, size: int) -> bytes:
        return b" ".join([self.known[w][1] for w in self.words[place : place + size]])


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The words of all texts in blocks of bounded size; a longer text has one of its own."""
    known, hashes, numbers, held, size = [("", b"")], [0], {}, [], 0

    def closed() -> Block:
        return Block(np.concatenate([[0], *held]).astype(np.int32), known, np.array(hashes, np.uint64))

    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.cast(pa.binary()).as_py()
            if language not in numbers:
                numbers[language] = Numbers(language, known, hashes)
            at = 0
            while at < len(text):
                gap = re.compile(rb"[ \t]").search(text, at + SLICE_BYTES) if len(text) - at > SLICE_BYTES else None
                upto = gap.start() if gap else len(text)
                words = text[at:upto].lower().translate(_SPLIT).replace(_BREAK, b" \xff ").split()
                held.append(np.fromiter(map(numbers[language].__getitem__, words), np.int32, len(words)))
                size, at = size + len(words), upto
            held.append(np.zeros(1, np.int32))
            if size >= BLOCK_WORDS:
                yield closed()
                known, hashes, numbers, held, size = [("", b"")], [0], {}, [], 0
    if held:
        yield closed()


def sort_suffixes(words: np.ndarray, pointers: np.ndarray, depth: int) -> np.ndarray:
    """Pointers ordered by the ``depth`` words from there on, by multikey three-way quicksort."""
    ordered, waiting = [pointers[:0]], [(pointers, 0)]
    while waiting:
        part, at = waiting.pop()
        if at == depth:
            ordered.append(part)
        elif len(part) <= SMALL_PARTITION:
            ordered.append(part[np.lexsort([words[part + k] for k in range(depth - 1, at - 1, -1)])])
        else:
            here = words[part + at]
            pivot = np.sort(here[:: len(here) // 31])[16]
            waiting += [(part[here > pivot], at), (part[here == pivot], at + 1), (part[here < pivot], at)]
    return np.concatenate(ordered)


def phrase_counts(block: Block, size: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of every different phrase of ``size`` words at ``starts``, and how often it occurs."""
    order = sort_suffixes(block.words, starts, size)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([block.words[order[1:] + k] != block.words[order[:-1] + k] for k in range(size)], axis=0)
    first = np.flatnonzero(new)
    return order[first], np.diff(first, append=len(order))


def _hashed_counts(size: int, filters: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            places, counts = phrase_counts(block, size, block.starts(size, filters.value))
            yield pa.record_batch([pa.array(block.phrase_hashes(size)[places].view(np.int64)), pa.array(counts)], names=["phrase", "n"])

    return run


def _text_counts(longest: int, filters: Broadcast) -> Callable:
    """Counts by text: all words of a language (size 0), each word, and phrases that may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            single = np.bincount(block.words, minlength=len(block.known))[1:]
            languages, words = pa.array([l for l, _ in block.known[1:]]), [w for _, w in block.known[1:]]
            table = pa.table({"lang": languages, "n": single}).group_by("lang").aggregate([("n", "sum")])
            yield _batch(table["lang"].to_pylist(), [b""] * len(table), 0, table["n_sum"].to_numpy())
            yield _batch(languages, words, 1, single)
            for size in range(2, longest + 1):
                places, counts = phrase_counts(block, size, block.starts(size, filters.value))
                yield _batch([block.known[w][0] for w in block.words[places]], [block.phrase(p, size) for p in places.tolist()], size, counts)

    return run


def _batch(languages, phrases: list[bytes], size: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(languages, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                            pa.array(np.full(len(phrases), size, np.int32)), pa.array(counts.astype(np.int64))],
                           names=["lang", "phrase", "size", "n"])


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and exact count ``n`` of all phrases found ``least`` times or more.

    A row of size 0 holds the number of all words of its language. Words are
    parted by blanks and tabs, count in lower case (A-Z), and phrases never
    cross ``. , ; : ! ?`` or a line's end. A null text is empty, a null
    language is ``und``; repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    filters: list[np.ndarray] = []
    for size in range(2, longest):
        counts = texts.mapInArrow(_hashed_counts(size, spark.sparkContext.broadcast(filters)), "phrase long, n long")
        # Tasks have counted already, so rows go straight to where their hash meets.
        kept = stage(counts.repartition("phrase").groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("phrase"), "phrases")
        bits = min(MOST_BITS, max(FEWEST_BITS, kept.count().bit_length() + 6))
        filters.append(bitmap_of(kept, "phrase", bits))
    counts = texts.mapInArrow(_text_counts(longest, spark.sparkContext.broadcast(filters)), "lang string, phrase string, size int, n long")
    return stage(counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
                 .where((F.col("size") == 0) | (F.col("n") >= least)), "phrase-counts")


def _words(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def score_cuts(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` of the weakest cut of every phrase of two words or more.

    A cut scores ``floor(2000000 * a / (l + r))`` for the counts of the phrase,
    its first part and the rest; of equal scores the cut after fewest words counts.
    """
    split = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = split.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    # A common word is part of very many phrases; its count is joined in copies, each for some of them.
    copies = F.when(F.col("size") == 1, F.sequence(F.lit(0), F.lit(COPIES - 1))).otherwise(F.array(F.lit(0)))
    parts = phrases.where("size > 0").select("lang", F.col("phrase").alias("part"), F.explode(copies).alias("copy"), "n")
    for side, count in (("left", "l"), ("right", "r")):
        copy = F.when(F.instr(side, " ") > 0, 0).otherwise(F.pmod(F.xxhash64("phrase"), F.lit(COPIES))).cast("int")
        cuts = cuts.withColumn("copy", copy).join(parts.select("lang", F.col("part").alias(side), "copy", F.col("n").alias(count)),
                                                  ["lang", side, "copy"]).drop("copy", side)
    exact = "cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))"
    cuts = cuts.withColumn("score", F.expr(exact))
    weakest = F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "k"))
    return cuts.groupBy("lang", "phrase").agg(weakest.alias("cut")).select("lang", "phrase", "cut.*")


def covered_phrases(phrases: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """``lang`` and ``phrase`` of those that mostly occur inside one longer phrase."""
    split = phrases.where("size > 1").select("lang", "phrase", "size", "n", F.split("phrase", " ").alias("words"))
    inner = split.where("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("first"))
    longer = inner.select("lang", _words(F.col("first"), F.col("length")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "most")}
    return split.join(longer, ["lang", "phrase"]).where(exact["most"] * 100 >= exact["n"] * percent).select("lang", "phrase")


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
                      least: int = LEAST_COUNT, percent: int = COVERED_PERCENT, top: int = PHRASES) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Candidates are phrases of two to ``longest`` words found ``least`` times or
    more (see :func:`frequent_phrases`). They are ranked by :func:`score_cuts`,
    then count, then text. Those that lie inside a longer candidate in
    ``percent`` of cases or more are left out. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    phrases = frequent_phrases(docs, text_col, lang_col, longest, least)
    scored = score_cuts(phrases).join(covered_phrases(phrases, percent), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))
    leading = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(phrases.where("size = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return mine_collocations(read_corpus_table(spark, tables_dir, "documents"))
