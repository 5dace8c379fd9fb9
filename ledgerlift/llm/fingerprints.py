"""Document fingerprints from closed syncmers, in SQL functions only.

Words are the letters of the alphabet. Of all runs of a few words, those are
anchors whose smallest word hash stands at an edge of the run. Whether a run is
an anchor depends on the run alone, so equal passages have equal anchors
wherever they stand. A fingerprint is the sorted bottom sketch of the anchors'
hashes; the anchors themselves carry their positions for matching passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import keyed_texts, read_corpus_table, same, stage

RUN_WORDS = 3
SKETCH_SIZE = 64


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column, run_words: int = RUN_WORDS) -> Column:
    """``position`` (in words) and ``hash`` of each closed syncmer; a shorter text is one run."""

    def of_words(words: Column) -> Column:
        def run(at: Column) -> Column:
            own = [words[at + i] for i in range(run_words)]
            return F.when(F.least(own[0], own[-1]) <= F.least(*own), F.struct(at.alias("position"), F.xxhash64(*own).alias("hash")))

        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(words).alias("hash")))
        runs = F.filter(F.transform(F.sequence(F.lit(0), F.size(words) - run_words), run), lambda r: r.isNotNull())
        return F.when(F.size(words) >= run_words, runs).when(F.size(words) > 0, whole).otherwise(F.filter(whole, lambda r: F.lit(False)))

    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    return _bound(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def sketch(text: Column, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest distinct anchor hashes, 32 bits each, in order."""
    hashes = F.transform(anchors(text), lambda a: F.shiftrightunsigned(a["hash"], 32))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def as_text(sketched: Column) -> Column:
    return F.array_join(F.transform(sketched, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def likeness(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Share of anchors that two texts have in common, 0 to 1, from their sketches; two empty ones are alike."""

    def of_union(union: Column) -> Column:
        alike = F.size(F.array_intersect(union, F.array_intersect(left, right))) / F.size(union)
        return F.when(F.size(union) == 0, 1.0).otherwise(2 * alike / (1 + alike))

    return _bound(F.slice(F.sort_array(F.array_union(left, right)), 1, size), of_union)


def successors(rows: DataFrame) -> DataFrame:
    """``next_doc`` and ``next_row`` of each distinct ``doc``, ``row``, in ascending order; the last gets the first.

    Rows are range-partitioned; only the first row of each partition is
    compared across partitions.
    """
    ranged = stage(rows.distinct().repartitionByRange("doc", "row").withColumn("part", F.spark_partition_id()), "document-order")
    place = F.struct("doc", "row")
    inside = ranged.withColumn("next", F.lead(place).over(Window.partitionBy("part").orderBy("doc", "row")))
    heads = ranged.groupBy("part").agg(F.min(place).alias("head"))
    over = Window.orderBy("part")
    heads = heads.select("part", F.coalesce(F.lead("head").over(over), F.first("head").over(over)).alias("following"))
    joined = inside.join(F.broadcast(heads), "part").withColumn("next", F.coalesce("next", "following"))
    return joined.select("doc", "row", F.col("next.doc").alias("next_doc"), F.col("next.row").alias("next_row"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: int = 4) -> DataFrame:
    """Fingerprints of every text, of an edited copy, and how alike they are.

    The last 1/``share`` of a text's characters is replaced by the first
    characters of the next document. Null texts count as empty; repeated rows
    count as one document and each get its result.
    """
    texts = keyed_texts(docs, id_col, text_col)
    prints = stage(texts.select("doc", "row", F.length("text").cast("long").alias("n_chars"), sketch(F.col("text")).alias("sketch"))
                   .dropDuplicates(["doc", "row"]), "fingerprints")
    after = successors(prints.select("doc", "row"))
    cut = F.floor(F.col("n_chars") / share).cast("int")
    wanted = (after.join(prints, same(after, prints, "doc", "row"))
              .select(after["doc"].alias("for_doc"), after["row"].alias("for_row"), "n_chars", "sketch", "next_doc", "next_row"))
    following = prints.select(F.col("doc").alias("next_doc"), F.col("row").alias("next_row"), F.col("sketch").alias("next_sketch"))
    wanted = wanted.join(following, same(wanted, following, "next_doc", "next_row")).select(
        "for_doc", "for_row", "n_chars", wanted["next_doc"], wanted["next_row"],
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
    is_next = texts["doc"].eqNullSafe(wanted["next_doc"]) & (texts["row"] == wanted["next_row"])
    heads = (texts.join(wanted, is_next).select("for_doc", "for_row", "n_chars", "near_next",
                                                F.substring("text", F.lit(1), cut).alias("head"))
             .dropDuplicates(["for_doc", "for_row"]))
    own = texts["doc"].eqNullSafe(heads["for_doc"]) & (texts["row"] == heads["for_row"])
    edited = texts.join(heads, own).select(
        "doc", "n_chars", "near_next", sketch(F.col("text")).alias("sketch"),
        F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), "head").alias("edited"))
    return edited.select("doc", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sketch",
                         sketch(F.col("edited")).alias("edited_sketch"), "near_next")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and their likeness to each other and to the next document."""
    found = edited_fingerprints(read_corpus_table(spark, tables_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_chars", "edited_sha256", as_text(F.col("sketch")).alias("fingerprint"),
                        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                        "near_next")
