"""Merkle manifest of a dataset: one digest for each row, group and the whole, and a proof per row.

Rows of a group, in order, are the leaves of a tree; every three neighbours are hashed
into their parent until one node is left.  The groups' roots, in order of the groups,
are hashed in the same way into the root of the dataset.

The trees are built by time-forward processing.  A node's label (level, place) is its
turn: a priority queue ordered by label hands the digests of children to their parent.
The queue is external.  Nodes meet in runs of ``RUN`` neighbours, inside which it is a
heap; what a run passes on is written to shared storage, and Spark's sorted exchange
delivers it to the next run.  A reversed sweep then carries proofs from the root down.
No task holds more than one run, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from martloom.llm.batches import read_table
from martloom.operators.keys import assign_dense_keys
from martloom.session import materialize

ARITY, RUN_LEVELS = 3, 6
RUN = ARITY**RUN_LEVELS
# In a proof, stands for the digest of the node that is proved.
HOLE = "*"
_ROWS_PER_BATCH = 2000
_NODE = "tree long, size long, position long, digest string"

Label = tuple[int, int]


def digest_of(values: Sequence[Column]) -> Column:
    """Hex SHA-256 of the values in a row, each as ``-`` if null, else its UTF-8 length, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, run: F.sha2(F.replace(run, F.lit(HOLE), below), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof in a row, from the leaf's level up and from left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(HOLE), F.lit(""))


def _height(size: int) -> int:
    """Levels above the nodes of a run, if its tree has ``size`` nodes on their level."""
    if size > RUN:
        return RUN_LEVELS
    height = 0
    while ARITY**height < size:
        height += 1
    return height


def sweep_up(digests: Iterable[str], height: int) -> dict[Label, list[str]]:
    """The children's digests of every node above a run, in the order of labels; the node at
    ``(height + 1, 0)`` has the run's top as its only child."""
    queue = [((1, k // ARITY), k, d) for k, d in enumerate(digests)]
    family: dict[Label, list[str]] = {}
    while queue:
        label = queue[0][0]
        children = family[label] = []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        level, place = label
        if level <= height:
            heappush(queue, ((level + 1, place // ARITY), place, hashlib.sha256("".join(children).encode()).hexdigest()))
    return family


def sweep_down(family: dict[Label, list[str]], height: int, above: list[str]) -> list[list[str]]:
    """The proof of each node of a run: one string per level, the hashed text with a hole, then ``above``."""
    proofs = {(height, 0): above}
    for level, place in reversed(family):
        if level <= height:
            proof, children = proofs.pop((level, place)), family[level, place]
            for k in range(len(children)):
                step = "".join([*children[:k], HOLE, *children[k + 1 :]])
                proofs[level - 1, place * ARITY + k] = [step, *proof]
    return [proofs[0, k] for k in range(len(proofs))]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def _to_batches(rows: Iterator[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    while block := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block, strict=True), types, strict=True)], names)


def _by_run(nodes: DataFrame) -> DataFrame:
    """Deliver nodes to the task of their run, in order.

    The key is a hash: Spark would leave out an exchange by the columns of the join before
    it, and then may split the join's partitions, and runs with them.
    """
    return nodes.repartition(F.xxhash64("tree", "run")).sortWithinPartitions("tree", "run", "position")


def _rise(nodes: DataFrame) -> DataFrame:
    """The top node of each run, as a node of the next round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tops() -> Iterator[tuple]:
            for (tree, number, size), members in groupby(_rows(batches), lambda r: r[:3]):
                height = _height(size)
                family = sweep_up((m[4] for m in members), height)
                yield tree, -(-size // RUN), number, family[height + 1, 0][0]

        yield from _to_batches(tops(), [pa.int64(), pa.int64(), pa.int64(), pa.string()], ["tree", "size", "position", "digest"])

    return _by_run(nodes.select("tree", "run", "size", "position", "digest")).mapInArrow(run, _NODE)


def _descend(nodes: DataFrame, above: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The proof of every node, from those of the runs' tops (tree, run, subroot, proof)."""
    fixed = ["tree", "run", "size", "position", "digest", "subroot", "proof"]
    # Only the first node of a run takes the proof along; it serves them all.
    once = F.when(F.col("position") % RUN == 0, F.col("proof"))
    found = nodes.join(above, ["tree", "run"]).withColumn("proof", once).select(*fixed, *carry)
    kept = ["tree", "position", "digest", "subroot", *carry]
    schema = StructType([*[found.schema[c] for c in kept], StructField("proof", ArrayType(StringType()))])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def every() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        def proved() -> Iterator[tuple]:
            for (tree, _, size), members in groupby(_rows(every()), lambda r: r[:3]):
                rows, height = list(members), _height(size)
                proofs = sweep_down(sweep_up((r[4] for r in rows), height), height, rows[0][6])
                for r, proof in zip(rows, proofs, strict=True):
                    yield tree, *r[3:6], *r[7:], proof

        types = [first.schema.field(c).type for c in kept]
        yield from _to_batches(proved(), [*types, pa.list_(pa.string())], names)

    return _by_run(found).mapInArrow(run, schema)


def _numbered(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("run", F.floor(F.col("position") / RUN))


def _climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash every tree up to its root: the nodes of each round, and the roots."""
    rounds = []
    while True:
        rounds.append(_numbered(nodes))
        nodes = materialize(_rise(rounds[-1]), "tree-nodes")
        if largest <= RUN:
            return rounds, nodes
        largest = -(-largest // RUN)


def build_manifest(leaves: DataFrame, group: str, order: str, digest: str, carry: Sequence[str] = ()) -> tuple[str | None, DataFrame]:
    """The root of a dataset and, per row, its digest, its group's root and its proof.

    ``leaves`` holds the digest of every row.  Leaves of a group ascend by ``order``, then by
    digest; groups ascend; nulls come first in both, and null groups form one.  Repeated rows
    are leaves of their own.  The result has ``group``, ``order`` and ``carry`` with ``digest``,
    ``subroot`` and ``proof`` (see :func:`fold`).  A dataset without rows has no root (None).
    """
    kept = list(dict.fromkeys([group, order, *carry]))
    names = [f"c{n}" for n in range(len(kept))]
    rows = leaves.select(leaves[f"`{digest}`"].alias("digest"), *[leaves[f"`{c}`"].alias(n) for c, n in zip(kept, names, strict=True)])
    by_group, by_order = names[0], names[kept.index(order)]
    ranked = assign_dense_keys(rows, [by_group, by_order, "digest"], "place")
    trees = materialize(ranked.groupBy(F.col(by_group).alias("of")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")), "trees")
    largest, groups = trees.agg(F.max("size"), F.count(F.lit(1))).first()
    result = {"digest": StringType(), "subroot": StringType(), "proof": ArrayType(StringType())}
    if not groups:
        schema = StructType([*[leaves.schema[c] for c in kept], *[StructField(c, t) for c, t in result.items()]])
        return None, leaves.sparkSession.createDataFrame([], schema)
    nodes = ranked.join(trees, F.col(by_group).eqNullSafe(F.col("of"))).withColumn("position", F.col("place") - F.col("tree"))
    rounds, subroots = _climb(nodes.select("tree", "size", "position", "digest", *names), largest)
    # A tree is named by the place of its first leaf, so trees ascend as their groups do.
    places = materialize(assign_dense_keys(subroots.select("tree", "digest"), ["tree"], "place"), "subroots")
    upper = places.select(F.lit(0).cast("long").alias("tree"), F.lit(groups).cast("long").alias("size"), (F.col("place") - 1).alias("position"), "digest")
    upper_rounds, root = _climb(upper, groups)
    nothing = F.array().cast("array<string>")
    above = root.select("tree", F.lit(0).cast("long").alias("run"), F.lit(None).cast("string").alias("subroot"), nothing.alias("proof"))
    for nodes in reversed(upper_rounds):
        found = _descend(nodes, above, [])
        above = found.select("tree", F.col("position").alias("run"), "subroot", "proof")
    top = found.select((F.col("position") + 1).alias("place"), F.col("digest").alias("subroot"), "proof")
    above = places.select("tree", "place").join(top, "place").select("tree", F.lit(0).cast("long").alias("run"), "subroot", "proof")
    for nodes in reversed(rounds):
        found = _descend(nodes, above, names if nodes is rounds[0] else [])
        above = found.select("tree", F.col("position").alias("run"), "subroot", "proof")
    proved = found.select(*[F.col(n).alias(c) for n, c in zip(names, kept, strict=True)], *result)
    return root.first()["digest"], proved


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest, half of them after line breaks were taken out of their text."""
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 2 == 0
    found = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", digest_of([F.col(c) for c in columns]).alias("leaf"), digest_of([*[F.col(c) for c in columns[:-1]], found]).alias("found_leaf")
    )
    root, proofs = build_manifest(materialize(leaves, "leaves"), "source", "doc_id", "leaf", ["found_leaf"])
    folded = proofs.withColumn("folded_root", fold(F.col("found_leaf"), F.col("proof")))
    return folded.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root).alias("root"),
        F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
