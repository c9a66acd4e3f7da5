"""Near-duplicate documents by a chosen-path join on word shingles.

A document is its set of five-word shingles; two are linked when the sets have a
Jaccard similarity of 0.8 or more.  Each run splits the sets on sampled shared
shingles: at every level a set follows one or two sampled members, so similar sets
tend to meet.  Buckets that are small enough are compared pair by pair and need no
further split.  The number of runs follows from the target recall.

Documents with equal sets are one class from the start.  A comparison returns
one row per class and bucket, not one per pair, so a large group of copies stays
linear in what it writes and moves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from martloom.llm.batches import map_texts, read_table
from martloom.llm.tokens import hash_tokens, shingles
from martloom.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
# Sets in a bucket that are compared pair by pair; larger buckets split again, up to
# LEVELS times.  What is together then is mostly near copies, which further splits
# would only multiply; such a bucket is compared in parts.
SMALL_BUCKET = 64
LEVELS = 4
# A quarter of the paths fork at each level: 1 / SIMILARITY branches on average.
FORKS = 4


def runs_for(recall: float, levels: int = 3) -> int:
    """Runs after which a pair at the similarity threshold has met with this
    probability, if its buckets take ``levels`` splits."""
    lost = 0.0
    for _ in range(levels):
        lost = (1 - 1 / FORKS) * (1 - SIMILARITY * (1 - lost)) + (1 / FORKS) * (1 - SIMILARITY * (1 - lost)) ** 2
    return math.ceil(math.log(1 - recall) / math.log(lost))


class _Sketcher:
    """Turns texts into shingle sets and their sampled members."""

    def __init__(self, samples: int) -> None:
        self.points = np.sort(np.random.default_rng(11).integers(0, 1 << 32, samples, np.uint32))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        words, bounds = hash_tokens(pc.utf8_lower(texts))
        grams, ends = shingles(words, bounds, SHINGLE_WORDS)
        grams = (grams >> np.uint64(32)).astype(np.uint32)
        sets, names, samples = [], [], []
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            if a == b:
                sets.append(None), names.append(None), samples.append(None)
                continue
            own = np.sort(grams[a:b])
            own = own[np.append(True, own[1:] != own[:-1])]
            sets.append(own.tobytes())
            names.append(hashlib.blake2b(sets[-1], digest_size=16).digest())
            # The member that follows a random point is a uniform sample of any union of
            # sets, so two sets agree on it with the probability of their similarity.
            samples.append(own[np.searchsorted(own, self.points) % len(own)].astype(">u4").tobytes())
        return [pa.array(x, pa.binary()) for x in (sets, names, samples)]


def shingle_sets(docs: DataFrame, samples: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``_set`` (packed shingle hashes), ``_name`` (its digest) and ``_samples``
    to each row; all null for a text without words."""
    return map_texts(docs, _Sketcher(samples), [StructField(c, BinaryType()) for c in ("_set", "_name", "_samples")], text, keep)


def _sample(number: Column) -> Column:
    return F.substring("_samples", number * 4 + 1, F.lit(4))


def _branches(path: Column, run: Column, level: int) -> Column:
    """The one or two buckets that a set goes to from ``path``."""
    first = (run * LEVELS + level) * 2
    one = F.xxhash64(path, run, F.lit(level), _sample(first))
    two = F.xxhash64(path, run, F.lit(level), _sample(first + 1), F.lit(2))
    return F.when(F.pmod(path, F.lit(FORKS)) == 0, F.array(one, two)).otherwise(F.array(one))


def find_buckets(classes: DataFrame, runs: int) -> DataFrame:
    """(path, size, _name) of all buckets with at least two classes that are small
    or were split ``LEVELS`` times."""
    narrow = classes.select("_name", "_samples")
    # Every set forks at the start of each run: most pairs are found there.
    nodes = narrow.select("_name", "_samples", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    nodes = nodes.select("_name", "run", F.explode(_branches(F.col("run").cast("long") * FORKS, F.col("run"), 0)).alias("path"))
    found = None
    for level in range(1, LEVELS + 1):
        # Counted and then joined, so they are written: else every set would branch twice.
        nodes = materialize(nodes, "branches")
        sizes = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = materialize(nodes.join(sizes, "path"), "buckets")
        done = shared if level == LEVELS else shared.where(F.col("size") <= SMALL_BUCKET)
        done = done.select("path", "size", "_name")
        found = done if found is None else found.unionAll(done)
        large = shared.where(F.col("size") > SMALL_BUCKET)
        if level == LEVELS or large.isEmpty():
            break
        # One row per set meets its samples, however many buckets it is in.
        open_paths = large.groupBy("_name").agg(F.collect_list(F.struct("run", "path")).alias("open")).join(narrow, "_name")
        branches = F.flatten(F.transform("open", lambda n: F.transform(_branches(n["path"], n["run"], level), lambda p: F.struct(n["run"].alias("run"), p.alias("path")))))
        nodes = open_paths.select("_name", F.inline(branches))
    return found.distinct()


def _links(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets reach the similarity."""
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    change = np.append(True, every[order][1:] != every[order][:-1])
    member = np.empty(len(every), np.int64)
    member[order] = np.cumsum(change) - 1
    # Only members of two sets or more can be shared.
    common = np.bincount(member) > 1
    column = np.cumsum(common) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)[common[member]]
    column = column[member[common[member]]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), 1 << 14):
        part = (column >= start) & (column < start + (1 << 14))
        table = np.zeros((len(sets), 1 << 14 if common.sum() > 1 << 14 else int(common.sum())), np.float32)
        table[owner[part], column[part] - start] = 1
        shared += table @ table.T
    return shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared) - 1e-6


def _compare(rows: list[dict]) -> Iterator[tuple[bytes, bytes, int]]:
    """(name, smallest name linked in this bucket, documents linked) for each linked class."""
    path, n = rows[0]["path"], len(rows)
    near = _links([np.frombuffer(r["_set"], np.uint32) for r in rows])
    side = np.array([r["side"] for r in rows])
    if side.any():  # two parts of a large bucket: only pairs across them
        near &= side[:, None] != side[None, :]
    np.fill_diagonal(near, False)
    if not near.any():
        return
    # A pair that meets in several buckets counts in the first of them.
    counted = near.copy()
    for i, j in zip(*np.nonzero(np.triu(near)), strict=True):
        counted[i, j] = counted[j, i] = min(set(rows[i]["paths"]).intersection(rows[j]["paths"])) == path
    copies = np.array([r["copies"] for r in rows], np.int64)
    root = np.arange(n)
    while True:
        least = np.minimum(root, np.where(near, root[None, :], n).min(axis=1))
        if (least == root).all():
            break
        root = least
    for i in np.flatnonzero(near.any(axis=1)).tolist():
        yield rows[i]["_name"], rows[root[i]]["_name"], int(copies[counted[i]].sum())


_LINKS = "_name binary, root binary, links long"


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare runs of rows with one ``group``; a run may cross batches."""
    rows: list[dict] = []
    for batch in batches:
        found: list[tuple] = []
        for row in batch.to_pylist():
            if rows and rows[0]["group"] != row["group"]:
                found += _compare(rows)
                rows = []
            rows.append(row)
        yield _as_batch(found)
    yield _as_batch(list(_compare(rows)) if rows else [])


def _as_batch(found: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.binary(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(kinds)], ["_name", "root", "links"])


def compare_buckets(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Links inside the buckets: one row per linked class and bucket.

    A bucket that stayed large is cut into parts, and every two parts are
    compared in a task of their own.
    """
    own = buckets.groupBy("_name").agg(F.sort_array(F.collect_list("path")).alias("paths"), F.collect_list(F.struct("path", "size")).alias("buckets"))
    rows = own.join(classes.select("_name", "_set", "copies"), "_name").select("_name", "_set", "copies", "paths", F.explode("buckets").alias("b"))
    parts = F.ceil(F.col("b.size") / (4 * SMALL_BUCKET)).cast("int")
    part = F.pmod(F.xxhash64("_name"), parts).cast("int")
    rows = rows.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    rows = rows.select(F.xxhash64("b.path", low, high).alias("group"), "b.path", "_name", "_set", "copies", "paths", F.when(low == high, 0).when(F.col("part") == low, 1).otherwise(2).alias("side"))
    return rows.repartition("group").sortWithinPartitions("group", "_name").mapInArrow(_compare_buckets, _LINKS)


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), root being the smallest
    node it is connected to.  Each round links neighbours to the smallest of them."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        # Larger neighbours of each node move to its smallest neighbour ...
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        star = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        # ... then smaller neighbours, and the node itself.
        least = star.groupBy("a").agg(F.min("b").alias("root"))
        moved = star.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = materialize(moved.unionAll(least.select("a", F.col("root").alias("b"))).where("a <> b").distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", recall: float = RECALL) -> DataFrame:
    """One row per input row: its identifier, ``class_id`` (the smallest identifier
    among all documents it is linked to, directly or through others), ``n_links``
    (other documents that are similar or equal to it), and ``_text`` (a hash of its text).

    Texts without words link to nothing.  Texts of one to four words are one
    shingle: they link when their words are equal.
    """
    runs = runs_for(recall)
    source = docs.select(docs[f"`{key}`"].alias("_key"), docs[f"`{text}`"].alias("_body"), F.xxhash64(docs[f"`{text}`"]).alias("_text"))
    rows = materialize(shingle_sets(source, runs * LEVELS * 2, "_body", ["_key", "_text"]), "sets")
    known = rows.where("_name is not null")
    counts = known.groupBy("_name").agg(F.count(F.lit(1)).alias("copies"), F.min("_key").alias("least"))
    first = known.groupBy("_name").agg(F.first("_samples").alias("_samples"))
    links = materialize(compare_buckets(find_buckets(first, runs), _one_of_each(known, counts)), "links")
    roots = connected(links.select(F.col("_name").alias("a"), F.col("root").alias("b")))
    degree = links.groupBy("_name").agg(F.sum("links").alias("links"))
    classes = counts.join(roots, counts["_name"] == roots["node"], "left").drop("node").join(degree, "_name", "left")
    classes = materialize(classes.withColumn("root", F.coalesce("root", "_name")), "classes")
    least = classes.groupBy("root").agg(F.min("least").alias("class_id"))
    result = classes.join(least, "root").select("_name", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select("_key", "_text", "_name").join(result, "_name", "left").select(
        F.col("_key").alias(key), F.when(F.col("_name").isNull(), F.col("_key")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "_text"
    )


def _one_of_each(known: DataFrame, counts: DataFrame) -> DataFrame:
    """The set of each class once, with its number of copies."""
    return known.groupBy("_name").agg(F.first("_set").alias("_set"), F.count(F.lit(1)).alias("copies"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", recall: float = RECALL) -> DataFrame:
    """Keep one document of each class: the one with the smallest identifier.

    Rows that agree in identifier and text stay or go together, and so do
    those without an identifier (they stay); run exact de-duplication first.
    """
    classes = near_duplicate_classes(docs, key, text, recall)
    gone = classes.where(F.col("class_id") < F.col(key)).select(F.col(key).alias("_gone"), F.col("_text").alias("_gone_text")).distinct()
    return docs.join(gone, (docs[f"`{key}`"] == gone["_gone"]) & (F.xxhash64(docs[f"`{text}`"]) == gone["_gone_text"]), "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).drop("_text")
