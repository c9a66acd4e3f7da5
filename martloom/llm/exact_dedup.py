"""Exact de-duplication by content sort, in DataFrame operations only.

Texts are equal when identical after every run of white space becomes one
space; a null text counts as empty.  Rows are dealt into ranges of normalised
content by sampled splitters and sorted there, so equal texts are neighbours
and are compared in full.  A splitter may fall inside a group of copies: a group
of any size spreads over as many tasks as its bytes need.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.llm.batches import read_table
from martloom.session import materialize, shuffle_partitions

# Leading characters of a text that its place in the order starts from.
LEAD = 48
# Sampled rows for each range of content.
SAMPLES_PER_RANGE = 40
# The most ranges, so that the splitters stay few at any input size, and the
# ranges whose sample is sorted in one task.
MOST_RANGES, RANGES_AT_ONCE = 1 << 14, 1 << 10


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _place(lead: Column, digest: Column, key: Column) -> Column:
    """A short value that orders rows by content, then by identifier (null last)."""
    return F.struct(lead.alias("lead"), digest.alias("digest"), key.isNull().alias("none"), key.alias("key"))


def content_splitters(docs: DataFrame, ranges: int, key: str, text: str) -> list[dict]:
    """At most ``ranges - 1`` places that cut a sample of the rows into equal parts.

    The first splitter that falls into a group of copies moves to its start, so
    only later ones, which have ``inner`` set, divide it.
    """
    rows = docs.count()
    share = min(1.0, 1.2 * ranges * SAMPLES_PER_RANGE / max(1, rows))
    norm = normalised(F.col(text))
    sample = docs.sample(share, seed=7).select(_place(F.left(norm, F.lit(LEAD)), F.sha2(norm, 256), F.col(key)).alias("place"), (F.octet_length(norm) + 64).alias("size"))
    # Equal shares of bytes, not rows.  The sample is sorted in pieces that follow each other.
    pieces = materialize(sample.repartitionByRange(-(-ranges // RANGES_AT_ONCE), "place").withColumn("piece", F.spark_partition_id()), "sample")
    sizes = pieces.groupBy("piece").agg(F.sum("size").alias("bytes"))
    before = sizes.select("piece", (F.sum("bytes").over(Window.orderBy("piece")) - F.col("bytes")).alias("before"), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    end = F.col("before") + F.sum("size").over(Window.partitionBy("piece").orderBy("place"))
    dealt = pieces.join(F.broadcast(before), "piece").withColumn("range", F.floor((end - 1) * ranges / F.col("total")))
    # One row of the result for each range.
    cuts = dealt.groupBy("range").agg(F.min("place").alias("place")).where("range > 0").orderBy("range").select(F.to_json("place")).collect()
    out, last = [], None
    for (cut,) in cuts:
        place = json.loads(cut)
        inner = place["digest"] == last
        last = place["digest"]
        out.append({**place, "inner": True} if inner else {"lead": place["lead"], "digest": last, "none": False, "inner": False})
    return out


def _range_of(place: Column, splitters: list[dict], key_type: str) -> Column:
    """Number of splitters at or below ``place``, by binary search in one constant array."""
    cuts = F.from_json(F.lit(json.dumps(splitters)), f"array<struct<lead:string,digest:string,none:boolean,key:{key_type}>>")
    steps = F.array(*[F.lit(2**k) for k in reversed(range(len(splitters).bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when((at + step <= len(splitters)) & (F.get(cuts, at + step - 1) <= place), at + step).otherwise(at))


def sort_by_content(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with ``_range``, and within each range, per text: ``_norm``,
    ``_digest``, ``_nth`` (1 for the smallest identifier), ``_first`` (that
    identifier), ``_copies``, and ``_cut`` (the text's group began in an earlier
    range) and ``_edge`` (it lies in several)."""
    ranges = min(shuffle_partitions(docs.sparkSession), MOST_RANGES)
    splitters = content_splitters(docs, ranges, key, text)
    rows = docs.withColumn("_norm", normalised(F.col(text))).withColumn("_digest", F.sha2("_norm", 256))
    place = _place(F.left("_norm", F.lit(LEAD)), F.col("_digest"), F.col(f"`{key}`"))
    rows = rows.withColumn("_range", _range_of(place, splitters, docs.schema[key].dataType.simpleString()))
    rows = rows.repartitionById(len(splitters) + 1, F.col("_range"))
    same = Window.partitionBy("_range", "_norm")
    ordered = same.orderBy(F.col(f"`{key}`").asc_nulls_last())
    # For each range, the text whose group began in an earlier one.
    begun = F.from_json(F.lit(json.dumps([None, *[s["digest"] if s["inner"] else None for s in splitters], None])), "array<string>")
    cut = F.get(begun, F.col("_range")).eqNullSafe(F.col("_digest"))
    return rows.select(
        "*",
        F.row_number().over(ordered).alias("_nth"),
        F.first(F.col(f"`{key}`")).over(ordered).alias("_first"),
        F.count(F.lit(1)).over(same).alias("_copies"),
        cut.alias("_cut"),
        (cut | F.get(begun, F.col("_range") + 1).eqNullSafe(F.col("_digest"))).alias("_edge"),
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Of equal texts keep the row with the smallest identifier (nulls last; of
    rows equal in that too, one).  All columns and the text itself stay as they are."""
    own = {c: f"c{n}" for n, c in enumerate(docs.columns)}
    inner = docs.select(*[docs[f"`{c}`"].alias(n) for c, n in own.items()])
    kept = sort_by_content(inner, own[key], own[text]).where("_nth = 1 and not _cut")
    return kept.select(*[F.col(n).alias(c) for c, n in own.items()])


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its identifier, ``keep_id`` (the identifier of the
    row that stays), ``group_size``, ``kept`` and ``text_sha256``."""
    chosen = docs.select(docs[f"`{key}`"].alias("_key"), docs[f"`{text}`"].alias("_text"))
    runs = materialize(sort_by_content(chosen, "_key", "_text").select("_key", "_digest", "_range", "_nth", "_first", "_copies", "_cut", "_edge"), "copies")
    # Groups that lie in several ranges: fewer than there are splitters.
    edges = (
        runs.where("_edge and _nth = 1").groupBy(F.col("_digest").alias("_of")).agg(F.min("_first").alias("_least"), F.sum("_copies").alias("_all"))
    )
    joined = runs.join(F.broadcast(edges), runs["_edge"] & (runs["_digest"] == edges["_of"]), "left")
    return joined.select(
        F.col("_key").alias(key),
        F.when(F.col("_edge"), F.col("_least")).otherwise(F.col("_first")).alias("keep_id"),
        F.when(F.col("_edge"), F.col("_all")).otherwise(F.col("_copies")).alias("group_size"),
        ((F.col("_nth") == 1) & ~F.col("_cut")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy group of every document."""
    return copy_groups(read_table(spark, folder, "documents"))


COPY_GROUPS_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       row_number() OVER (PARTITION BY norm ORDER BY doc_id) = 1 AS kept, sha256(norm) AS text_sha256
FROM d WINDOW g AS (PARTITION BY norm)
"""
