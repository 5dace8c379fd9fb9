"""Secrets in source code, configuration and prose.

Three fixed patterns find assigned passwords and tokens, cloud access keys and
long hex strings. Beyond them the text is read as source or configuration: a
small lexer reads what is assigned to each name, be it a plain, quoted, escaped
or triple-quoted value, a sum or call of several, an indented block or the text
of an XML element. A name assigned from another name or an environment
reference gets that one's literals, wherever in the text they are defined. Each
literal is scored by how sensitive the names are that it reaches.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import keyed_texts, read_corpus_table

KINDS = ("assign", "access", "hex", "literal")
LEAST_SCORE = 1.5
#: Assigned secrets count from 6 characters, access keys from 20, hex strings from 24.
_ASSIGNED = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A name, maybe quoted, indexed or annotated with a type, and the sign that assigns to it.
_TARGET = re.compile(
    r"""(?<![\w.$-])(?P<name>[a-z_][\w.-]*+)["'`]?\]?[ \t]*+
        (?::[ \t]*+[a-z_][\w.\[\]|?]*+[ \t]*+(?==(?!=)))?(?::=|=>|=(?!=)|:)[ \t]*+""", re.A | re.I | re.X)
_VALUE = re.compile(
    r"""(?:[rbuf]{1,2}(?=["']))?
        (?:\"{3}(?P<long>.*?)\"{3}|'{3}(?P<text>.*?)'{3}|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'
        |`(?P<tick>[^`\n]*+)`|(?P<bare>\$\{[\w.]+\}|[^\s"'`,;(){}\[\]<>]+))""", re.A | re.I | re.X | re.S)
#: What leads from one value of an assignment to its next: a sum, the opening of a call or index, its next argument.
_JOINED = re.compile(r"""[ \t]+\+\s+|(?<=["'`])[ \t]*\+\s*""")
_OPENED, _NEXT = re.compile(r"[(\[][ \t]*"), re.compile(r"[ \t]*,[ \t]*")
_BLOCK_START = re.compile(r"[|>][-+0-9]*[ \t]*\n(?P<indent>[ \t]+)")
_BLOCK = re.compile(r"(?P<indent>[ \t]+)[^\n]*(?:\n(?P=indent)[^\n]*)*")
_INDENT, _LINE, _SIGN = re.compile(r"[ \t]*"), re.compile(r"\S[^\n]*"), re.compile("[=:]")
_ELEMENT = re.compile(r"<(?P<name>[a-z_][\w.:-]*+)[^<>]*+>(?P<value>[^<>]++)</", re.A | re.I)
_REFERENCE = re.compile(r"(?:\$\{?|(?:process\.env|os\.environ|env|self|this|config|settings)\.)?([a-z_][\w.-]*)\}?", re.A | re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
#: How far a part of a name suggests a secret.
SENSITIVE_PARTS = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
                   "credential": 1.0, "credentials": 1.0, "auth": 0.6, "private": 0.6, "key": 0.5, "access": 0.4, "signature": 0.5,
                   "bearer": 0.8, "session": 0.3, "salt": 0.5, "cert": 0.4}
PLACEHOLDERS = ("example", "changeme", "placeholder", "your", "xxxx", "dummy", "sample", "redacted", "none", "null", "true", "false")


def name_score(name: str) -> float:
    """How likely a variable of this name holds a secret: 0 to 1."""
    return min(1.0, sum(SENSITIVE_PARTS.get(p.lower(), 0.0) for p in _NAME_PART.findall(name)))


def literal_score(value: str) -> float:
    """How much a literal looks like generated or chosen credentials: 0 to 1."""
    if len(value) < 6 or any(c.isspace() for c in value) or value.lower().startswith(PLACEHOLDERS):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 8 + kinds / 6)


def assigned_values(text: str, at: int) -> tuple[list[tuple[int, int, bool]], int]:
    """What the assignment whose right side starts at ``at`` assigns, and where to look for the next one.

    Each value has a span and whether it may name another value. Further
    assignments may stand inside a call or an indented block, not inside a
    plain value, so hardly any text is read twice.
    """
    if opened := _BLOCK_START.match(text, at):
        line = text.rfind("\n", 0, at) + 1
        if len(opened["indent"]) > len(_INDENT.match(text, line)[0]):
            block = _BLOCK.match(text, opened.start("indent"))
            return [(*m.span(), False) for m in _LINE.finditer(text, block.start(), block.end())], block.start()
    found, call = [], 0
    while value := _VALUE.match(text, at):
        kind = value.lastgroup
        if call and kind == "bare" and _SIGN.search(value["bare"]):  # a named argument, an assignment of its own
            break
        at = value.end()
        if kind == "bare" and (opened := _OPENED.match(text, at)):  # what a call or index is given
            at = opened.end()
            call = call or at
            continue
        found.append((*value.span(kind), kind == "bare" or call > 0))
        if not (joined := _JOINED.match(text, at) or (call and _NEXT.match(text, at))):
            break
        at = joined.end()
    return found, call or at


def assignments(text: str) -> list[tuple[int, str, list[tuple[int, int, bool]]]]:
    """Place, name and values of every assignment, in order."""
    found, at = [], 0
    while target := _TARGET.search(text, at):
        values, at = assigned_values(text, target.end())
        found.append((target.start(), target["name"], values))
    if "</" in text:
        found += [(m.start(), m["name"], [(*m.span("value"), False)]) for m in _ELEMENT.finditer(text)]
        found.sort(key=lambda a: a[0])
    return found


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    A name stands for its last assignment before the place that uses it, or
    else for the first one after it.
    """
    if "=" not in text and ":" not in text and "</" not in text:
        return []
    found = assignments(text)
    scores = [name_score(name) for _, name, _ in found]
    if not any(scores):
        return []
    defined: dict[str, list[int]] = {}
    for i, (_, name, _) in enumerate(found):
        defined.setdefault(name, []).append(i)
    reached: dict[tuple[int, int], float] = {}
    seen: set[int] = set()
    for first in sorted(filter(scores.__getitem__, range(len(found))), key=lambda i: -scores[i]):
        waiting = [first]  # each assignment is followed once, for the most sensitive name that it reaches
        while waiting:
            i = waiting.pop()
            if i in seen:
                continue
            seen.add(i)
            for start, end, may_refer in found[i][2]:
                alias = _REFERENCE.fullmatch(text, start, end) if may_refer else None
                places = alias and (defined.get(alias[0]) or defined.get(alias[1]))
                if places and places != [i]:
                    before = bisect_left(places, i)
                    waiting.append(places[before - 1] if before else next((p for p in places if p > i), i))
                else:
                    reached.setdefault((start, end), scores[first])
    return [s for s, score in reached.items() if score + literal_score(text[slice(*s)]) >= LEAST_SCORE]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, index into KINDS, end)`` of every finding, in order; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(start, 3, end) for start, end in sensitive_literals(text)]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finding = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t)]
                 for t in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("doc"), batch.column("row"), pa.array(found, finding)],
                              names=["doc", "row", "findings"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``row`` and ``findings`` (kind, start, end in code points) of every document.

    A null text has none. Repeated rows are scanned one by one.
    """
    finding = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                            T.StructField("end", T.LongType())])
    return keyed_texts(docs, id_col, text_col).mapInArrow(_scan, T.StructType([
        T.StructField("doc", docs.schema[id_col].dataType), T.StructField("row", T.LongType()),
        T.StructField("findings", T.ArrayType(finding))]))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of the pattern findings, and all spans."""
    found = scan_secrets(read_corpus_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["kind"] != KINDS[-1])
    return found.select(F.col("doc").alias("doc_id"), *map(count, KINDS[:3]),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))
