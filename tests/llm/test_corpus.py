"""Corpus operators against brute force, on small documents made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import types as T

from ledgerlift.llm import (
    decontamination, fingerprints, line_dedup, packing, passages, quality, repeated_bytes, secrets, sharding, simhash,
)
from ledgerlift.llm.bitmaps import FILTER_BITS, fitting_bits
from ledgerlift.llm.components import connected_components
from ledgerlift.session import shared_root

SCHEMA = "doc_id long, text string, source string, lang string, row string, doc string"
LONG = " ".join(f"word{i * i % 997}" for i in range(9000))


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared lines, blank, null and very long texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts: list[str | None] = [prose(rng.randint(1, 120)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5] + " end", None, "", " \t\n", LONG, LONG + " more", "ß é 漢字"]
    shared, passage = "A line that Many documents hold.", prose(60)
    texts += [f"{prose(9)}\n  {shared.upper()}\t\n{prose(5)}" for _ in range(5)]
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(3)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 7 == 0 else f"s{i % 3}", "x", "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[1], (None, "no id here", None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] is not None}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables(empty):
    labels = empty.selectExpr("doc_id", "1 quality")
    items = empty.selectExpr("doc_id item_id", "text")
    for result in (simhash.simhash_components(empty), line_dedup.drop_shared_lines(empty), passages.shared_passages(empty),
                   decontamination.find_contained_items(empty, items), quality.quality_scores(empty, labels), secrets.scan_secrets(empty),
                   packing.pack_documents(empty), sharding.shard_documents(empty), fingerprints.edited_fingerprints(empty),
                   repeated_bytes.remove_repeated_bytes(empty), simhash.keep_one_of_each(empty), quality.keep_good(empty, labels)):
        assert result.count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_simhash_components(docs, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d: fingerprint(t) for d, t in texts.items()}
    root = {d: d for d in texts}
    for _ in texts:
        for a in texts:
            root[a] = min(root[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = [r for r in simhash.simhash_components(docs).collect() if r["doc"] is not None]
    assert {(r["doc"], r["fingerprint"], r["component"]) for r in found} == {(d, f"{prints[d]:016x}", root[d]) for d in texts}
    kept = [r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(d for d in kept if d is not None) == sorted(set(root.values())) and None in kept


def test_crowded_buckets_link_like_others(spark):
    values = np.random.default_rng(1).integers(0, 1 << 40, 300)
    prints = spark.createDataFrame([(int(v ^ (1 << b)),) for v in values[:12] for b in range(0, 40, 3)], "print long").distinct()
    sizes = [connected_components(simhash.near_links(prints, bucket_rows=rows)).groupBy("root").count().count() for rows in (5, 20_000)]
    assert sizes == [12, 12]


def test_shared_lines(docs, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders: dict[str, set] = {}
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    stays = lambda doc, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == doc
    want = {d: "\n".join(x for x in t.split("\n") if stays(d, x)) for d, t in texts.items()}
    result = line_dedup.drop_shared_lines(docs)
    assert result.columns == docs.columns and result.count() == docs.count()
    assert {r["doc_id"]: r["text"] for r in result.collect() if r["doc_id"] is not None} == want
    assert want != texts


def bytes_gone(texts: dict[int, str]) -> dict[int, np.ndarray]:
    """Of each text, which bytes a string of 50 bytes covers that starts in an earlier text too."""
    seen: dict[bytes, int] = {}
    gone = {}
    for row in sorted(texts):
        data = texts[row].encode()
        gone[row] = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], row) != row:
                gone[row][i : i + 50] = True
    return gone


def test_removed_bytes(docs, texts):
    for row, gone in bytes_gone(texts).items():
        got = next(r for r in repeated_rows(docs) if r["doc"] == row)
        assert bytes(got["cut"]["kept"]) == np.frombuffer(texts[row].encode(), np.uint8)[~gone].tobytes()
        assert got["cut"]["n_spans"] == (np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum()


def test_removed_bytes_of_repetitive_texts(spark):
    made_up = dict(enumerate(["ab" * 300, "x" + "ab" * 40 + "y", "a" * 49, "a" * 500, "a" * 70 + "ab" * 200, "b" * 50, "é" * 60]))
    rows = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(list(made_up.items()), "doc_id int, text string")).collect()
    assert {r["doc"]: r["cut"]["n_removed"] for r in rows} == {row: gone.sum() for row, gone in bytes_gone(made_up).items()}


_rows: list = []


def repeated_rows(docs):
    if not _rows:
        _rows.extend(repeated_bytes.remove_repeated_bytes(docs).collect())
    return _rows


def test_passages_inside_text(docs, texts):
    found = {r["doc"] for r in passages.shared_passages(docs).collect()}
    last = sorted(texts)[-3:]
    assert set(last) <= found
    assert not found & set(sorted(texts)[10:38])


def test_similar_paragraphs_of_a_bucket_are_linked():
    rng = np.random.default_rng(5)
    frequent = rng.integers(0, 1 << 31, 9)
    sets, keys = [], []
    for group in range(60):
        base = np.concatenate((frequent, rng.integers(0, 1 << 31, 11)))
        for _ in range(rng.integers(1, 6)):
            base = base.copy()
            base[rng.integers(9, 20, 2)] = rng.integers(0, 1 << 31, 2)
            sets.append(np.unique(base[: rng.integers(17, 21)]))
            keys.append(group % 3)
    order = np.argsort(keys, kind="stable")
    keys, sets = np.array(keys)[order], [sets[i] for i in order]
    names = rng.permutation(len(sets))
    near = lambda a, b: keys[a] == keys[b] and len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))
    links = [(a, b) for a in range(len(sets)) for b in range(a) if near(a, b)]

    def groups(links):
        root = {int(n): int(n) for n in names}
        for _ in names:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    found = passages.similar_in_buckets(keys, names, pa.array([s.astype(np.int32) for s in sets], pa.list_(pa.int32())), 0.8)
    assert len(links) > 30 and groups(list(zip(*(x.tolist() for x in found)))) == groups([(int(names[a]), int(names[b])) for a, b in links])


def test_near_copies_of_a_passage_share_a_class(spark):
    # Invented prose: one passage with a word changed here and there, inside unrelated text.
    rng = random.Random(9)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=7)) for _ in range(n)]
    passage = prose(400)
    rows = []
    for doc in range(12):
        own = [*prose(30), *passage, *prose(30)]
        own[100 + 20 * doc] = "changed"
        rows.append((doc, " ".join(own)))
    table = spark.createDataFrame(rows, "doc_id int, text string")
    small, large = ({(r["doc"], r["start"], r["passage"], r["stays"]) for r in passages.shared_passages(table, bucket_rows=rows).collect()}
                    for rows in (2, 20_000))
    assert small == large and {doc for doc, *_ in small} == set(range(12))
    # A class may hold overlapping stretches of its keeper, so it is documents that are counted.
    keepers = {(passage, doc) for doc, _, passage, stays in small if stays}
    assert sorted(passage for passage, _ in keepers) == sorted({passage for _, _, passage, _ in small})


def test_whole_paragraphs_are_compared(spark):
    # Invented prose: lines of 3 to 60 words and a block of lines, copied or with one word changed, among unrelated lines.
    rng = random.Random(12)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=7)) for _ in range(n)]
    rows, wanted = [], set()
    for case in range(40):
        line = prose((3, 12, 30, 60)[case % 4])
        near = [*line[:30], "changed", *line[31:]] if len(line) == 60 else line
        for doc, own in ((2 * case, line), (2 * case + 1, near)):
            rows.append((doc, "\n".join(" ".join(x) for x in (prose(10), own, prose(10)))))
            wanted.add((doc, 10, len(line)))
    block = [prose(9) for _ in range(8)]
    for doc, word in ((100, "changed"), (101, "other")):
        words = sum(block, [])
        words[30] = word
        rows.append((doc, "\n".join([" ".join(prose(10)), "", *(" ".join(words[i : i + 9]) for i in range(0, 72, 9)), " ", *prose(1)])))
        wanted.add((doc, 10, 72))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id int, text string"), recall=0.9999).collect()
    assert wanted <= {(r["doc"], r["start"], r["words"]) for r in found}


def test_passages_are_returned_from_end_to_end(spark):
    # Invented prose: passages of 100 words inside lines of unrelated words, copied or with two words changed.
    rng = random.Random(13)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=7)) for _ in range(n)]
    rows, wanted = [], set()
    for case in range(30):
        passage = prose(100)
        near = [*passage[:20], "changed", *passage[21:80], "changed", *passage[81:]] if case % 2 else passage
        for doc, own in ((2 * case, passage), (2 * case + 1, near)):
            rows.append((doc, " ".join([*prose(30 + doc), *own, *prose(40)])))
            wanted.add((doc, 30 + doc, 100, doc % 2 == 0))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r["doc"], r["start"], r["words"], r["stays"]) for r in found} == wanted and len(found) == len(wanted)


def test_literals_reach_names_through_prefixed_names():
    # A made-up credential.
    literal = "Zk3vQ9xTt7Lm2"
    for prefix in ("self.", "this.", "config.", ""):
        text = f'{prefix}raw = "{literal}"\ndb_pwd = {prefix}raw\n'
        assert [text[start:end] for start, _, end in secrets.find_secrets(text)] == [literal]


def test_contained_items(spark, docs, texts):
    long_words = LONG.split()
    items = {1: " ".join(long_words[4000:4030]), 2: "nowhere " * 3 + "to be found here", 3: "ß é 漢字", 4: None,
             5: " ".join(long_words[100:150] + ["new"] * 3)}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r["doc"], r["item"]) for r in decontamination.find_contained_items(docs, table, block_bytes=100).collect()}
    holding = {d for d, t in texts.items() if t.startswith(LONG)}
    assert found == {(d, i) for d in holding for i in (1, 5)} | {(d, 3) for d, t in texts.items() if t == items[3]}
    left = decontamination.drop_contaminated(docs, table, block_bytes=100)
    assert {r["doc_id"] for r in left.collect()} == {*texts, None} - {d for d, _ in found}


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(60))
    rows = [(i, prose() if i % 3 else prose().upper().replace(" ", "!! "), int(bool(i % 3))) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = quality.quality_scores(table.drop("quality"), table.drop("text"))
    held = scores.where(quality.held_out(scores["doc"])).collect()
    assert len(held) > 80 and all((r["score"] >= quality.THRESHOLD) == bool(r["doc"] % 3) for r in held)


def test_the_fitted_sample_is_bounded(spark):
    docs = spark.range(5000).select("id", "id").toDF("doc_id", "other").repartition(9)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    got = quality.labelled_sample(docs, labels, "quality", "doc_id", 300).collect()
    known = [i for i in range(5000) if zlib.crc32(str(i).encode()) % 4 != 2]
    order = {r[0]: r[1] for r in docs.selectExpr("doc_id", "xxhash64(doc_id, 1)").collect()}
    assert [r["doc"] for r in got] == sorted(known, key=order.get)[:300]
    assert quality.labelled_sample(docs, labels, "quality", "doc_id", 10_000).count() == len(known)


def test_secrets_are_found_once_named():
    # Invented credentials; none is in use anywhere.
    text = 'seed = "Zk93kdQ1x"\npassword = seed\nAPI_KEY: abc12\ntoken="0123456789abcdef01234567" color = "bluish grey"'
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.find_secrets(text)]
    assert ("literal", "Zk93kdQ1x") in found and ("hex", "0123456789abcdef01234567") in found
    assert not any("bluish" in value or "abc12" in value for _, value in found)
    assert secrets.find_secrets("") == []


@pytest.mark.parametrize("text", [
    # Invented credentials in the ways that source and configuration write them; none is in use anywhere.
    'db_pwd: str = "Zk93kdQ1x"', 'db_pwd = """Zk93kdQ1x"""', "db_pwd = 'Zk93kdQ1x\\'7'", "db_pwd: |\n  Zk93kdQ1x\nport: 80",
    "<db><pwd>Zk93kdQ1x</pwd></db>", 'db_pwd = ${later}\nlater = "Zk93kdQ1x"', 'db_pwd = first + "Zk93kdQ1x"\nfirst = "a"',
    'db_pwd = "a" + last\nlast = "Zk93kdQ1x"', 'x = "Zk93kdQ1x"\ny = x\ndb_pwd = y\nx = "plain"', 'db_pwd = decode("Zk93kdQ1x")',
    'link = connect(host, db_pwd="Zk93kdQ1x")', "data:\n  file: |\n    port: 80\n    db_pwd: Zk93kdQ1x",
    'os.environ["DB_PWD"] = "Zk93kdQ1x"', '{"db_pwd": "Zk93kdQ1x", "port": 80}', "export DB_PWD=Zk93kdQ1x",
])
def test_assigned_literals_are_read(text):
    found = [text[a:b] for a, b in secrets.sensitive_literals(text)]
    assert len(found) == 1 and found[0].startswith("Zk93kdQ1x"), found


def test_harmless_assignments_are_left_alone():
    for text in ('colour = "Zk93kdQ1x"', "pwd = pwd", "a = b\nb = a\npwd = a", 'pwd == "Zk93kdQ1x"', 'pwd = """', "pwd = os.getcwd()", "pwd:"):
        assert secrets.sensitive_literals(text) == [], text


def test_long_texts_of_assignments_are_read_in_linear_time():
    started = time.process_time()
    for unit in ("a=", "pwd=f(", 'x="a', "pwd = \'\'\'", "<a>", "a:|\n ", "a:f(b,", "x=`", "a + "):
        secrets.find_secrets(unit * 50_000)
    assert time.process_time() - started < 30


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.where("doc_id != 3"), sequence=64, window=640).collect()
    own: dict[int, list] = {}
    for piece in sorted(pieces, key=lambda p: p["start"]):
        own.setdefault(piece["doc"], []).extend(np.frombuffer(piece["ids"], "<u4").tolist())
    assert own == {d: [*reader.encode(t, add_special_tokens=False).ids, 0] for d, t in texts.items() if d != 3}
    ends = np.cumsum([p["length"] for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"]))])
    assert sorted(p["sequence_id"] * 64 + p["offset"] for p in pieces) == [0, *ends[:-1]]


def test_packing_stores_token_ids_once_and_orders_turns_alone(docs, monkeypatch):
    stored = {}
    monkeypatch.setattr(packing, "stage", lambda df, job, write=packing.stage: stored.setdefault(job, write(df, job)))
    packing.pack_documents(docs)
    assert [job for job, df in stored.items() if "ids" in df.columns] == ["tokens"]
    assert stored["packing-turns"].count() <= stored["tokens"].count()


def test_packing_joins_turns_the_same_way_at_any_size(docs):
    plan = packing.pack_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [round" in plan


def test_many_sources_keep_their_proportions_in_each_window(spark):
    # Made-up documents of a token a word: 300 small sources, one of them tiny, beside one that holds two thirds.
    rows = [(i, " a" * 19, "large" if i % 3 else "tiny" if i % 3000 == 0 else f"s{i // 3 % 299}") for i in range(9000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    source = {i: s for i, _, s in rows}
    size = {s: 20 * sum(x == s for x in source.values()) for s in set(source.values())}
    window = 18_000
    for weights in (None, {"large": 1.0, "s7": 1.0}):
        pieces = packing.pack_documents(table, sequence=100, window=window, weights=weights).collect()
        assert all(p["length"] == 20 for p in pieces) and len(pieces) == 9000  # whole documents
        sent = sorted((p["sequence_id"] * 100 + p["offset"], source[p["doc"]]) for p in pieces)
        if weights:  # equal shares until the smaller queue runs out
            order = [s for _, s in sent if s in weights]
            assert abs(order[:40].count("s7") - order[:40].count("large")) <= 40
            assert [s for _, s in sent].index("s7") < window / 20
            continue
        for s, total in size.items():
            ends = np.array([at + 20 for at, x in sent if x == s])
            for upto in range(window, 180_001, window):
                due = total * upto / 180_000
                assert abs((ends <= upto).sum() * 20 - due) <= 20 + 301 * 20 * total / 180_000, (s, upto)


def test_shards(docs):
    placed = sharding.shard_documents(docs.where("length(text) < 1000"), shards=4).collect()
    sizes = {s: sum(r["size"] for r in placed if r["shard"] == s) for s in range(4)}
    assert max(sizes.values()) < 1.25 * min(sizes.values())
    for shard in sizes:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_copies_of_long_texts_are_spread(spark):
    rows = [(i, "x" * 30_000) for i in range(12)] + [(100 + i, f"{i} " + "y" * 500) for i in range(400)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), categories=(), shards=6).collect()
    assert len(placed) == len(rows)
    sizes = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(6)]
    assert max(sizes) - min(sizes) < 30_016 / 2  # half of the longest row


def test_edited_fingerprints(docs, texts):
    found = {r["doc"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    order = sorted((d for d in found), key=lambda d: (d is not None, d))
    text = texts | {None: "no id here"}
    for doc, after in zip(order, [*order[1:], order[0]]):
        cut = len(text[doc]) // 4
        edited = text[doc][: len(text[doc]) - cut] + text[after][:cut]
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_statistics_of_odd_texts():
    rows = quality.document_statistics(pa.array(["", None, "a", "A a a!\n" * 1000]))
    assert rows.shape == (4, len(quality.STATISTICS)) and np.isfinite(rows).all() and not rows[:2].any()


def test_removal_of_repeated_bytes_deletes_its_steps(spark):
    """Only what the result reads stays on disk, and only this run's own folders go."""
    rng = np.random.default_rng(4)
    texts = ["".join(map(chr, rng.integers(97, 123, 300))) for _ in range(6)]
    docs = spark.createDataFrame([(i, text + texts[0][i : 200 + i]) for i, text in enumerate(texts)], "doc_id long, text string")
    root = Path(shared_root(spark)) / "ledgerlift"
    other = root / "stretch-places" / "of-another-run"
    other.mkdir(parents=True)
    before = {path for path in root.glob("*/*")}
    done = repeated_bytes.remove_repeated_bytes(docs)
    assert {path.parent.name for path in set(root.glob("*/*")) - before} == {"repeated-ranges"} and other.exists()
    assert [r["n"] for r in done.orderBy("doc").select("cut.n_removed").toDF("n").collect()] == [0, 200, 200, 200, 200, 200]


def test_filters_grow_with_the_hashes_that_they_hold():
    assert fitting_bits(10) == FILTER_BITS and fitting_bits(1 << 26) == 30 and fitting_bits(1 << 40) == 30
    assert all(1 << fitting_bits(n) >= 8 * n for n in (1 << 22, 5_000_000, 36_000_000))
