"""The Merkle manifest against trees built one after the other in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martloom.llm.manifest import build_manifest, digest_of, document_proofs, fold, siblings, sweep_down, sweep_up


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and per leaf its siblings level by level."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, leaves in enumerate(members):
            first = k // 3 * 3
            for leaf in leaves:
                proofs[leaf] += [d for j, d in enumerate(nodes[first : first + 3], first) if j != k]
        nodes = [sha("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
        members = [sum(members[k : k + 3], []) for k in range(0, len(members), 3)]
    return nodes[0], proofs


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows) -> tuple[str, dict]:
    """Per (group, key, digest): the group's root and the siblings; rows are (key, group, text)."""
    groups = defaultdict(list)
    for key, group, text in rows:
        groups[group].append((key, leaf(key, group, text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    roots, below = [], {}
    for g in order:
        leaves = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        root, below[g] = tree([d for _, d in leaves])
        roots.append(root)
        groups[g] = leaves
    top, above = tree(roots)
    found = defaultdict(list)
    for g, root, upper in zip(order, roots, above, strict=True):
        for (key, digest), lower in zip(groups[g], below[g], strict=True):
            found[g, key, digest].append((root, "".join(lower + upper)))
    return top, found


# A hot group of more than two runs, a null group, groups of one, two and four rows, null and repeated keys.
ROWS = (
    [(k, "hot", f"text {k}") for k in range(1700)]
    + [(k, None, None) for k in range(5000, 5010)]
    + [(7000, "é", ""), (7001, "z", "x"), (7002, "z", "y"), (None, "null key", "a"), (None, "null key", "b"), (1, "null key", None), (1, "null key", None)]
    + [(8000 + k, f"single {k}", "same") for k in range(40)]
)


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:729], ROWS[:730], ROWS[1700:1710]])
def test_roots_and_proofs_match_plain_trees(spark, rows):
    docs = spark.createDataFrame(rows, "id long, tree string, text string")
    leaves = docs.withColumn("hash", digest_of([F.col("id"), F.col("tree"), F.col("text")])).repartition(5)
    root, proofs = build_manifest(leaves, "tree", "id", "hash", ["text"])
    found = proofs.select("tree", "id", "text", "digest", "subroot", siblings(F.col("proof")).alias("s"), fold(F.col("digest"), F.col("proof")).alias("f")).collect()
    top, plain = expected(rows)
    assert root == top and len(found) == len(rows)
    assert {r.f for r in found} == {top}
    got = defaultdict(list)
    for r in found:
        assert r.digest == leaf(r.id, r.tree, r.text)
        got[r.tree, r.id, r.digest].append((r.subroot, r.s))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in plain.items()}


def test_empty_table_has_no_root(spark):
    root, proofs = build_manifest(spark.createDataFrame([], "id long, g string, hash string"), "g", "id", "hash")
    assert root is None and proofs.columns == ["g", "id", "digest", "subroot", "proof"] and proofs.isEmpty()


def test_sweeps_of_one_run():
    family = sweep_up(["a", "b", "c", "d"], 2)
    left, right = sha("abc"), sha("d")
    assert family[3, 0] == [sha(left + right)]
    assert sweep_down(family, 2, ["top"]) == [["*bc", f"*{right}", "top"], ["a*c", f"*{right}", "top"], ["ab*", f"*{right}", "top"], ["*", f"{left}*", "top"]]


def test_altered_documents_fail_their_proof(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {r.doc_id: r for r in document_proofs(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    rows = {d.doc_id: d for d in docs}
    assert found.keys() == rows.keys() and len({r.root for r in found.values()}) == 1
    for k, r in found.items():
        d = rows[k]
        assert r.leaf == leaf(d.doc_id, d.source, d.lang, d.n_chars, d.text)
        altered = zlib.crc32(str(k).encode()) % 2 == 0 and "\n" in (d.text or "")
        assert r.verified == (not altered)
