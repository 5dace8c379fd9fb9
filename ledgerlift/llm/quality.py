"""A text quality classifier: boosted trees on histograms of document statistics.

Statistics are computed in numpy over many texts at a time. The trees are
fitted on a bounded sample of labelled documents, then every document is
measured and scored in one pass. Trees are kept as flat arrays, one complete binary tree a row, so that scoring is a few
vectorised steps down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import keyed_texts, read_corpus_table
from .shingles import word_hashes

MAX_FIT_ROWS = 40_000
THRESHOLD = 0.7
STATISTICS = ("log_bytes", "upper", "lower", "digit", "space", "line_break", "sentence_mark", "exclamation", "symbol",
              "bar", "bracket", "other_mark", "beyond_ascii", "word_length", "distinct_words", "repeated_next",
              "repeated_second", "words_per_line")
_GROUPS = ((range(65, 91), 0), (range(97, 123), 1), (range(48, 58), 2), (b" \t\r\v\f", 3), (b"\n", 4), (b".,;:?", 5),
           (b"!", 6), (b"#$%&*@^~", 7), (b"|", 8), (b"<>{}[]()=/\\_", 9), (range(128, 256), 11))
_KIND = np.full(256, 10)
for _codes, _group in _GROUPS:
    _KIND[list(_codes)] = _group


def document_statistics(texts: pa.Array) -> np.ndarray:
    """A row of :data:`STATISTICS` for each text; shares are of its bytes or words."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    out = np.zeros((len(values), len(STATISTICS)), np.float32)
    for first, end, rows, words in word_hashes(values):
        rows = rows - first
        n = end - first
        data = values.slice(first, n).to_pylist()
        counts = np.array([np.bincount(_KIND[np.frombuffer(t, np.uint8)], minlength=12) for t in data], np.float64)
        size = counts.sum(1)
        total = np.maximum(np.bincount(rows, minlength=n), 1)
        keyed = np.unique(words + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]

        def repeats(gap: int) -> np.ndarray:
            alike = (words[gap:] == words[:-gap]) & (rows[gap:] == rows[:-gap])
            return np.bincount(rows[gap:][alike], minlength=n) / total

        out[first:end, 0] = np.log1p(size)
        out[first:end, 1:13] = counts / np.maximum(size, 1)[:, None]
        out[first:end, 13] = (size - counts[:, 3] - counts[:, 4]) / total
        out[first:end, 14] = np.bincount(rows[keyed], minlength=n) / total
        out[first:end, 15], out[first:end, 16] = repeats(1), repeats(2)
        out[first:end, 17] = np.bincount(rows, minlength=n) / (counts[:, 4] + 1)
    return out


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: node ``i`` has children ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        tree, at = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[at, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.base - self.value[tree, node - self.feature.shape[1]].sum(1)))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
                      bins: int = 64, penalty: float = 5.0, least_weight: float = 2.0) -> BoostedTrees:
    """Fit by logistic loss; each split is the best cut of the gradient histograms of its node.

    Without rows the score is 0.5 everywhere; with one class it leans to it.
    """
    inner, leaves = 2**depth - 1, 2**depth
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    value = np.zeros((trees, leaves))
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    if not len(labels):
        return BoostedTrees(feature, threshold, value, base, depth)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(c, r) for c, r in zip(cuts.T, rows.T)])
    margin = np.full(len(labels), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            sums = np.array([[np.bincount(node * bins + b, w, width * bins).reshape(width, bins) for b in binned]
                             for w in (slope, weight)]).cumsum(-1)
            left, whole = sums[..., :-1], sums[..., -1:]
            right = whole - left
            gain = left[0] ** 2 / (left[1] + penalty) + right[0] ** 2 / (right[1] + penalty)
            gain -= whole[0] ** 2 / (whole[1] + penalty)
            gain[(left[1] < least_weight) | (right[1] < least_weight)] = 0
            best = gain.transpose(1, 0, 2).reshape(width, -1)
            chosen, cut = np.divmod(best.argmax(1), bins - 1)
            useful = best.max(1) > 1e-9
            feature[tree, first : first + width] = chosen
            threshold[tree, first : first + width] = np.where(useful, cuts[cut, chosen], np.inf)
            beyond = binned[chosen[node], np.arange(len(node))] > cut[node]
            node = 2 * node + (beyond & useful[node])
        up, down = np.bincount(node, slope, leaves), np.bincount(node, weight, leaves)
        value[tree] = rate * up / (down + penalty)
        margin += value[tree, node]
    return BoostedTrees(feature, threshold, value, base, depth)


def held_out(doc: Column) -> Column:
    """Documents never used for fitting: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = document_statistics(batch.column("text"))
        values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))
        yield pa.record_batch([*batch.columns[:3], values], names=["doc", "row", "label", "statistics"])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str, max_fit_rows: int) -> DataFrame:
    """``doc`` and ``label`` of the labelled documents to fit on: those with the smallest hashes of their ids.

    A threshold that about twice as many ids pass comes before the sort, so
    what one task gets doesn't grow with the number of tasks.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{label}`").cast("int").alias("label")).dropna()
    pairs = docs.select(F.col(f"`{id_col}`").alias("doc")).join(known, "doc").where(~held_out(F.col("doc"))).distinct()
    share = min(1.0, 2 * max_fit_rows / max(1, pairs.count()))
    order = F.xxhash64("doc", F.lit(1))
    return pairs.where(order <= int((share - 0.5) * (2**64 - 2**12))).orderBy(order, "label").limit(max_fit_rows)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                max_fit_rows: int = MAX_FIT_ROWS) -> BoostedTrees:
    """Fit on at most ``max_fit_rows`` labelled documents that aren't held out, chosen by a hash of the id.

    Repeated rows count once for each different text or label of an id.
    """
    chosen = labelled_sample(docs, labels, label, id_col, max_fit_rows)
    texts = keyed_texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc").select("doc", "row", "label", "text")
    schema = T.StructType([*texts.schema.fields[:3], T.StructField("statistics", T.ArrayType(T.FloatType()))])
    rows = (texts.mapInArrow(_measure, schema).dropDuplicates(["doc", "row", "label"])
            .orderBy(F.xxhash64("doc", F.lit(1)), "row", "label").limit(max_fit_rows).toPandas())
    x = np.stack(rows["statistics"]).astype(np.float32) if len(rows) else np.zeros((0, len(STATISTICS)), np.float32)
    return fit_boosted_trees(x, rows["label"].to_numpy(np.float64))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``row`` and ``score``, the probability of good quality, for every document.

    Null texts count as empty, and an empty text gets the score of its (all
    zero) statistics. Ids, languages and sources play no part in a score.
    Repeated rows are scored one by one.
    """
    model = fit_quality(docs, labels, id_col=id_col, text_col=text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc"), batch.column("row"), pa.array(model.score(document_statistics(batch.column("text"))))],
                                  names=["doc", "row", "score"])

    return keyed_texts(docs, id_col, text_col).mapInArrow(score, T.StructType([
        T.StructField("doc", docs.schema[id_col].dataType), T.StructField("row", T.LongType()), T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents scored below ``threshold``."""
    model = fit_quality(docs, labels, id_col=id_col, text_col=text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(document_statistics(batch.column(text_col))) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and verdict, and whether it was held out from fitting."""
    scores = quality_scores(read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "labels"))
    return scores.select(F.col("doc").alias("doc_id"), held_out(F.col("doc")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
