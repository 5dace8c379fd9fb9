"""Byte-pair encoding of texts into token ids, and back.

Reads a tokenizer file that marks the last symbol of a word. A word is encoded
in one pass: an Aho-Corasick automaton finds the longest token at every place,
and tokens are taken from left to right. Two neighbours may only stand together
if merging would leave their border open; a table keeps the answer for every
pair met. Where a token fails, its next shorter prefix is tried, and where none
is left, the token before it is taken back. A beginning of a word has only one
valid encoding, so no place is tried twice and the time is linear.

Words repeat, so each task keeps the ids of those it has seen.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import read_corpus_table

VOCABULARY = "word_bpe_49k.json"
#: What a task remembers of words and of pairs of tokens, and the longest text it splits at once.
KNOWN_WORDS, KNOWN_PAIRS, SLICE_CHARS = 1 << 18, 1 << 18, 1 << 18
#: Moves the last symbol of a word out of the alphabet of all others.
_WORD_END = 0x1000


class NewCharacter(ValueError):
    """A word holds a character that this Python's Unicode tables do not know."""


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary: itself where it prints, else one from 256 on."""
    prints = [33 <= b < 127 or 161 <= b < 173 or b >= 174 for b in range(256)]
    return [chr(b) if prints[b] else chr(256 + b - sum(prints[:b])) for b in range(256)]


class Merges:
    """The vocabulary of a tokenizer file as an automaton, and which tokens may be neighbours."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"]

        def symbols(token: str) -> str:
            return token[: -len(suffix) - 1] + chr(ord(token[-len(suffix) - 1]) + _WORD_END) if token.endswith(suffix) else token

        self.ids = {symbols(token): number for token, number in model["vocab"].items()}
        self.tokens = {number: token for token, number in self.ids.items()}
        self.ranks, self.halves = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[symbols(left)], self.ids[symbols(right)]
            self.ranks[pair] = rank
            self.halves[self.ids[symbols(left + right)]] = pair
        self.longest = ahocorasick.Automaton()
        for token, number in self.ids.items():
            self.longest.add_word(token, (len(token), number))
        self.longest.make_automaton()
        self.shorter, self.edge = cache(self._shorter), cache(self._edge)
        self.pairs: dict[tuple[int, int], bool] = {}

    def _shorter(self, token: int) -> int | None:
        """The longest token that ``token`` begins with."""
        text = self.tokens[token]
        return next((self.ids[text[:end]] for end in range(len(text) - 1, 0, -1) if text[:end] in self.ids), None)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one edge of a token while it is built, latest first, and the merge that ends each state."""
        states = [(token, float("inf"))]
        while token in self.halves:
            pair = self.halves[token]
            token = pair[side]
            states.append((token, self.ranks[pair]))
        return states

    def may_meet(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two tokens open.

        Of merges of the same rank the leftmost comes first, so one inside
        ``left`` goes before one across the border, and that before one in ``right``.
        """
        for a, until_a in self.edge(left, 1):
            for b, until_b in self.edge(right, 0):
                rank = self.ranks.get((a, b))
                if rank is not None and rank < until_a and rank <= until_b:
                    return False
        return True

    def encode(self, word: str) -> list[int]:
        """Token ids of a word given in characters that stand for bytes."""
        word = word[:-1] + chr(ord(word[-1]) + _WORD_END)
        longest: list[int | None] = [None] * (len(word) + 1)
        for end, (size, token) in self.longest.iter(word):
            longest[end - size + 1] = token
        found: list[int] = []
        closed = bytearray(len(word) + 1)
        at, token = 0, longest[0]
        while at < len(word):
            if token is None:
                closed[at] = True
                token = found.pop()
                at -= len(self.tokens[token])
                token = self.shorter(token)
                continue
            end = at + len(self.tokens[token])
            if closed[end] or found and not self.pair_fits(found[-1], token):
                token = self.shorter(token)
            else:
                found.append(token)
                at, token = end, longest[end]
        return found

    def pair_fits(self, left: int, right: int) -> bool:
        fits = self.pairs.get((left, right))
        if fits is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            fits = self.pairs[left, right] = self.may_meet(left, right)
        return fits


class WordIds(dict):
    """Ids of a word as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, merges: Merges):
        self.merges, self.characters = merges, byte_characters()

    def __missing__(self, word: str) -> bytes:
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            raise NewCharacter(word)
        ids = self.of_bytes("".join(map(self.characters.__getitem__, word.encode())))
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def of_bytes(self, word: str) -> bytes:
        ids = self.merges.encode(word)
        return struct.pack(f"<{len(ids)}i", *ids)


class BytePairs:
    """A tokenizer file, ready to encode and decode."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.path = path
        self.words = WordIds(Merges(spec["model"]))
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: np.array([t["id"]], "<i4").tobytes() for t in spec["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        parts = self.parts.split(text) if "<|" in text else [text]
        return b"".join(self.special[part] if number % 2 else self._encode_plain(part) for number, part in enumerate(parts))

    def _encode_plain(self, text: str) -> bytes:
        found, at = [], 0
        while at < len(text):
            upto = len(text)
            if upto - at > SLICE_CHARS:
                gap = regex.compile(r"\s").search(text, at + SLICE_CHARS)
                upto = gap.end() if gap else upto
            found.append(self._encode_slice(text[at:upto]))
            at = upto
        return b"".join(found)

    def _encode_slice(self, text: str) -> bytes:
        # A capital sigma counts alike wherever it stands in a word.
        lower = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        try:
            return b"".join(map(self.words.__getitem__, self.word.findall(lower)))
        except NewCharacter:
            # The library's own Unicode tables decide.
            library = load_library(self.path)
            words = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))
            return b"".join(self.words.of_bytes(word) for word, _ in words)


load_library = cache(Tokenizer.from_file)


@cache
def offset_table(path: str) -> pa.Array:
    """All tokens end to end, each with a space behind it, and where each begins."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    names = {number: token for token, number in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([names[i] + " " for i in range(len(names))], pa.string())


def decode_ids(table: pa.Array, ids: np.ndarray) -> bytes:
    """The tokens of ``ids`` in UTF-8, parted by a space."""
    found = bytearray()
    for first in range(0, len(ids), SLICE_CHARS):
        found += table.take(pa.array(ids[first : first + SLICE_CHARS])).buffers()[2]
    return bytes(found[:-1])


@cache
def load_byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: Column, tokenizer: str | None = None) -> Column:
    """Token ids of each text, as an array; a null text is empty.

    The ids are those that the tokenizers library gives for the same file
    without adding special tokens. Special tokens written in a text count as
    such. Texts of any length are encoded in full.
    """
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        pairs = load_byte_pairs(path)
        found, ends = bytearray(), [0]
        for text in texts:
            found += pairs.encode(text.as_py() or "")
            ends.append(len(found) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, "<i4")))

    # Marked so, the optimizer never encodes a text twice for two uses of its ids.
    return run.asNondeterministic()(text)


def decode(ids: Column, tokenizer: str | None = None) -> Column:
    """The text of each array of token ids: the tokens as the vocabulary writes them, parted by a space.

    The file names no decoder, so nothing is joined up or taken out. A null or
    empty array gives an empty text.
    """
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("string")
    def run(arrays: pa.Array) -> pa.Array:
        table = offset_table(path)
        bounds, flat = arrays.offsets.to_numpy(), arrays.values.to_numpy()
        known = arrays.is_valid().to_numpy(zero_copy_only=False)
        texts = (decode_ids(table, flat[a:b]) if k else b"" for a, b, k in zip(bounds[:-1], bounds[1:], known))
        return pa.array(texts, pa.string(), size=len(arrays))

    return run.asNondeterministic()(ids)


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``doc`` and its token ``ids``, one row per row of ``docs``; repeated rows are encoded alike."""
    return docs.select(F.col(f"`{id_col}`").alias("doc"), encode(F.col(f"`{text_col}`"), tokenizer).alias("ids"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text they decode to."""
    encoded = encode_documents(read_corpus_table(spark, tables_dir, "documents"))
    both = encoded.select("doc", "ids", decode(F.col("ids")).alias("decoded"))
    return both.select(F.col("doc").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
