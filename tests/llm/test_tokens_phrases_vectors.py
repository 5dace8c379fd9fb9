"""Byte pairs, collocations and whitening against brute force, on rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlift.llm import byte_pairs, collocations, whitening

SCHEMA = "doc_id long, text string, lang string, ids string, phrase string, n string"


def made_up_texts() -> list[str | None]:
    """Invented words, odd characters, special tokens, and blank, null and very long texts."""
    rng = random.Random(8)
    odd = "abcaaabbing'sSTd0123 \t\n.,!?-_éßΣςİàǅﬁ漢字🎉́‍\xa0՘Ᲊ"
    texts: list[str | None] = ["".join(rng.choices(odd, k=rng.randint(0, 60))) for _ in range(300)]
    return [*texts, None, "", " \n\t", "a<|endoftext|>b <|startoftext|><|endoftext", "x" * 5000, "ab" * 3000, "Ends here. " * 150_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "clash", "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[1], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


def test_ids_and_texts_equal_those_of_the_library(docs):
    tokenizer = Tokenizer.from_file(byte_pairs.default_tokenizer())
    encoded = byte_pairs.encode_documents(docs)
    found = {r["doc"]: r for r in encoded.select("doc", "ids", byte_pairs.decode(F.col("ids")).alias("text")).collect()}
    texts = dict(enumerate(made_up_texts())) | {None: "no id"}
    assert found.keys() == texts.keys() and encoded.count() == len(texts) + 1
    for doc, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[doc]["ids"] == ids and found[doc]["text"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_and_null_tokens(spark, docs):
    assert byte_pairs.encode_documents(docs.limit(0)).count() == 0
    ids = spark.createDataFrame([(1, None), (2, []), (3, [0])], "doc long, ids array<int>")
    assert {r["doc"]: r["t"] for r in ids.select("doc", byte_pairs.decode(F.col("ids")).alias("t")).collect()} == {1: "", 2: "", 3: "!"}


def brute_collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * f[p[i : i + k]]}
        ranked = []
        for p, a in often.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        ranked = sorted(r for r in ranked if tuple(r[2].decode().split(" ")) not in covered)[:top]
        result += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(ranked, 1)]
    return sorted(result)


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 500)
    rng = random.Random(2)
    vocabulary = ["New", "york", "ÉTÉ", "été", "a", "b", "c", "d", "in\x1cside"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice("  \t \n.,;:!?\x0b") for _ in range(rng.randint(0, 80))) for _ in range(120)]
    texts += ["go go go go go " * 40, None, "", " , ", *["over and out. "] * 50]
    rows = [(i, t, rng.choice(["x", "y", None])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("phrase", F.lit("clash")).repartition(4)
    for least, top in ((3, 2000), (12, 5)):
        found = sorted(map(tuple, collocations.mine_collocations(docs, least=least, top=top).collect()))
        assert found == brute_collocations([r[:0:-1] for r in rows], least, top)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_sorted_suffixes_bring_equal_phrases_together(monkeypatch):
    monkeypatch.setattr(collocations, "SMALL_PARTITION", 40)
    words = np.random.default_rng(5).integers(1, 6, 3000).astype(np.int32)
    order = collocations.sort_suffixes(words, np.arange(2997), 4)
    assert [tuple(words[i : i + 4]) for i in order] == sorted(tuple(words[i : i + 4]) for i in range(2997))


def test_cross_products_are_exact():
    block = np.random.default_rng(6).integers(0, 1 << 45, (130, 5))
    exact = block.astype(object)
    assert (whitening.cross_products(block) == exact.T @ exact).all()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(7)
    good = (rng.normal(size=(200, 12)) * np.linspace(0.01, 3, 12) + 5).tolist()
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] * 12]
    rows = [(i, v, "clash", 1) for i, v in enumerate([*good, good[3], *odd])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, whitened int").repartition(3), np.array([*good, good[3]])


def test_whitening(vectors):
    frame, good = vectors
    done, fit, error = whitening.whiten_embeddings(frame)
    x = np.floor(1024 * good).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert fit.n == n and fit.sums == tuple(sums) and error < 1e-9
    assert fit.explained == pytest.approx((values[:8] / values.sum()).tolist(), rel=1e-9)
    rows = {r["record"]["vec_id"]: r for r in done.collect()}
    assert rows.keys() == set(range(n)) and rows[0]["record"]["x"] == "clash"
    assert all(rows[i]["deviation"] == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums)) for i in rows)
    found = np.array([rows[i]["whitened"] for i in range(n)])
    expected = (x - sums / n) @ axes[:, :8] / np.sqrt(values[:8])
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-7)


def test_whitening_without_variance_or_rows(vectors):
    frame, _ = vectors
    for rows, count in ((frame.where("vec_id = 3"), 1), (frame.limit(0), 0)):
        done, fit, error = whitening.whiten_embeddings(rows)
        assert [r["whitened"] for r in done.collect()] == [[None] * 8] * count
        assert fit.n == count and error is None and all(v == 0 for v in fit.explained)


def test_squares_of_large_numbers():
    rows = np.array([[1 << 62, -(1 << 61) + 7], [0, -3]])
    assert whitening._squares(rows) == [(1 << 124) + ((1 << 61) - 7) ** 2, 9]
