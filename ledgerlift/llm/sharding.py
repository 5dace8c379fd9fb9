"""Balanced shards by a k-d tree over document metadata.

Documents are points with a size. A node is cut at the weighted median of its
widest dimension, so that each side holds bytes in proportion to its shards,
until every leaf is one shard. Medians come from histograms that Spark sums
up; the driver sees a few rows for each of at most ``shards`` nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_corpus_table, stage

SHARDS = 40
ROW_BYTES = 16
SLOT_BUCKETS = 256
LARGE_ROWS = 20
_HASHES = 1 << 16


@dataclass
class Node:
    """Shards ``first`` to ``last``, and the cut between them.

    Points below ``at`` on ``dimension`` go left, those above it right, and
    those at it by rank.
    """

    first: int
    last: int
    size: float = 0.0
    dimension: int = 0
    at: int = 0
    heavy_first: bool = True
    wanted: float = 0.0
    rank: int = 0

    @property
    def middle(self) -> int:
        return self.first + (self.last - self.first + 1) // 2


def _of_node(nodes: list[Node], value, kind: str, other: int = 0) -> Column:
    """``value`` of the node that a point is in, looked up in one literal array; ``other`` for nodes not listed."""
    by = {n.first: value(n) for n in nodes}
    listed = ", ".join(repr(by.get(i, other)) for i in range(max(by) + 1))
    return F.expr(f"cast(coalesce(try_element_at(array({listed}), node + 1), {other}) as {kind})")


def _rank(heavy_first: Column) -> Column:
    """Order of points with equal coordinates: by hash, the heavy ones before or after all others."""
    return F.col("spread") + F.when(F.col("heavy"), F.when(heavy_first, -_HASHES).otherwise(_HASHES)).otherwise(0)


def _spread(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(_HASHES)).cast("int")


def points(docs: DataFrame, text_col: str = "text", categories: tuple[str, ...] = ("source", "lang"),
           shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Documents with their sizes, and the weighted points that they form.

    Equal texts form one point, so they share a shard, unless they exceed a
    whole shard; then they form as many equal points as they would fill. Where
    one such text takes over a 20th of a shard, each row is a point of its own:
    at most 20 rows a shard can be that long. ``copy`` numbers those rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    size = F.octet_length(text).cast("long") + ROW_BYTES
    rows = stage(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("record"), size.alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("hash"),
        *[_spread(F.col(f"`{c}`")).alias(f"dimension_{i}") for i, c in enumerate(categories)]), "shard-rows")
    kinds = [f"dimension_{i}" for i in range(len(categories))]
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaf = max(1, total // shards)
    large = F.col("size") * LARGE_ROWS > leaf
    copies = F.row_number().over(Window.partitionBy("hash", "crc").orderBy(F.to_json("record"))) - 1
    numbered = rows.where(~large).withColumn("copy", F.lit(None).cast("int")).unionByName(
        rows.where(large).withColumn("copy", copies))
    groups = (rows.groupBy("hash", "crc").agg(F.sum("size").alias("size"), F.max("size").alias("length"), F.count("*").alias("rows"),
                                              *[F.min(k).alias(k) for k in kinds])
              .withColumn("parts", F.ceil(F.col("size") / leaf).cast("int"))
              .withColumn("parts", F.when((F.col("parts") > 1) & (F.col("length") * LARGE_ROWS > leaf), F.col("rows").cast("int"))
                          .otherwise(F.col("parts")))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("hash", "crc", "part", "parts", (F.col("size") / F.col("parts")).alias("size"), F.array(*kinds, F.round(F.log2("length")).cast("int")).alias("place"),
                      _spread(F.struct("hash", "part")).alias("spread"),
                      (F.col("size") / F.col("parts") * 50 > leaf).alias("heavy")))
    return numbered, stage(groups, "shard-points")


def _cut(found: DataFrame, nodes: list[Node], dimensions: int) -> DataFrame:
    """``found`` after cutting all ``nodes``, each at the weighted median of its widest dimension."""
    ends = [f(F.col("place")[d]) for d in range(dimensions) for f in (F.min, F.max)]
    spans = {r[0]: r[1:] for r in found.groupBy("node").agg(F.sum("size"), *ends).collect()}
    nodes = [n for n in nodes if n.first in spans]
    if not nodes:
        return found
    full = [max(1, max(s[2 * d + 2] for s in spans.values()) - min(s[2 * d + 1] for s in spans.values()))
            for d in range(dimensions)]
    for node in nodes:
        node.size, *span = spans[node.first]
        node.dimension = max(range(dimensions), key=lambda d: (span[2 * d + 1] - span[2 * d]) / full[d])
        node.wanted = node.size * (node.middle - node.first) / (node.last - node.first + 1)

    at = F.element_at("place", _of_node(nodes, lambda n: n.dimension + 1, "int", 1))
    whole = found.where(F.col("node").isin([n.first for n in nodes])).withColumn("at", at)
    heavy = F.sum(F.when(F.col("heavy"), F.col("size")).otherwise(0))
    cells = (whole.groupBy("node", "at").agg(F.sum("size").alias("size"), heavy.alias("heavy"))
             .withColumn("upto", F.sum("size").over(Window.partitionBy("node").orderBy("at")))
             .where(F.col("upto") >= _of_node(nodes, lambda n: float(n.wanted * (1 - 1e-9)), "double"))
             .groupBy("node").agg(F.min_by(F.struct("at", "size", "heavy", "upto"), "at").alias("cell")))
    by = {n.first: n for n in nodes}
    for first, cell in cells.collect():
        node = by[first]
        node.at, node.wanted = cell["at"], node.wanted - (cell["upto"] - cell["size"])
        node.heavy_first = node.wanted > cell["size"] - cell["heavy"]

    rank = _rank(_of_node(nodes, lambda n: int(n.heavy_first), "boolean"))
    off = lambda reached: F.abs(reached - _of_node(nodes, lambda n: float(n.wanted), "double")).alias("off")
    cuts = (whole.where(F.col("at") == _of_node(nodes, lambda n: n.at, "int")).groupBy("node", rank.alias("rank"))
            .agg(F.sum("size").alias("size"))
            .withColumn("upto", F.sum("size").over(Window.partitionBy("node").orderBy("rank")))
            .select("node", F.least(F.struct(off(F.col("upto")), (F.col("rank") + 1).alias("rank")),
                                    F.struct(off(F.col("upto") - F.col("size")), F.col("rank"))).alias("cut"))
            .groupBy("node").agg(F.min("cut.off"), F.min_by("cut.rank", "cut.off")))
    for first, _, best in cuts.collect():
        by[first].rank = best

    edge = _of_node(nodes, lambda n: n.at, "int")
    right = (at > edge) | ((at == edge) & (rank >= _of_node(nodes, lambda n: n.rank, "int")))
    moved = F.when(F.col("node").isin(list(by)) & right, _of_node(nodes, lambda n: n.middle, "int")).otherwise(F.col("node"))
    return stage(found.withColumn("node", moved), "shard-points")


def place_points(found: DataFrame, shards: int, dimensions: int) -> DataFrame:
    """``found`` with the number of its shard as ``node``."""
    found, nodes = found.withColumn("node", F.lit(0)), [Node(0, shards - 1)]
    while nodes := [n for n in nodes if n.first < n.last]:
        found = _cut(found, nodes, dimensions)
        nodes = [half for n in nodes for half in (Node(n.first, n.middle - 1), Node(n.middle, n.last))]
    return found


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    categories: tuple[str, ...] = ("source", "lang"), shards: int = SHARDS) -> DataFrame:
    """``record`` (all columns but the text), ``size``, ``crc``, ``shard`` and ``slot`` of every row.

    Sizes of shards are near equal. Slots number the rows of a shard without
    gaps. A null text counts as empty; repeated rows are placed one by one.
    """
    rows, found = points(docs, text_col, categories, shards)
    placed = (place_points(found, shards, len(categories) + 1)
              .select("hash", "crc", "part", "parts", F.col("node").alias("shard")))
    part = F.pmod(F.coalesce(rows["copy"], F.xxhash64(rows["record"][id_col], rows["size"])), placed["parts"])
    where = (rows["hash"] == placed["hash"]) & (rows["crc"] == placed["crc"]) & (part == placed["part"])
    bucket = F.pmod(F.xxhash64(F.col("record")[id_col], F.lit(3)), F.lit(SLOT_BUCKETS))
    done = stage(rows.join(placed, where).select("record", "size", rows["crc"], "shard").withColumn("bucket", bucket), "shard-members")
    counts = done.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = counts.select("shard", "bucket", (F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy(F.col("record")[id_col], "crc"))
    return (done.withColumn("own", own).join(F.broadcast(before), ["shard", "bucket"])
            .select("record", "size", "crc", "shard", (F.col("before") + F.col("own") - 1).alias("slot")))


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; shards hold near equal numbers of bytes."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return shard_documents(docs).select(
        "record.doc_id", "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
