"""Benchmark decontamination with word shingles.

A text that holds an item shares most of the item's shingles.  So it has at least one
of any few of them: of each item, as many shingles are looked up as a copy can lack,
and one more.  No copy is passed over that way.  Where one of them occurs, the
similarity of the text around it is counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from martloom.llm.batches import map_texts, read_table
from martloom.llm.tokens import hash_tokens, shingles

SHINGLE_WORDS = 5
# The least similarity of a copy, as a fraction: 4/5.
SIMILARITY = (4, 5)
# Benchmark items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
# Leading bits of a shingle by which most of a text is ruled out at once.
SIEVE_BITS = 20


class BenchmarkIndex:
    """Shingles of a bounded block of items."""

    def __init__(self, ids: Sequence[int], texts: pa.Array) -> None:
        self.ids = np.asarray(ids, np.int64)
        grams, ends = shingles(*hash_tokens(pc.utf8_lower(texts)), SHINGLE_WORDS)
        self.sizes = np.diff(ends)
        # The distinct shingles of each item in order, and how often it has them.
        self.grams = [np.unique(grams[a:b], return_counts=True) for a, b in zip(ends, ends[1:], strict=False)]
        every, spread = np.unique(np.concatenate([np.zeros(0, np.uint64), *[g for g, _ in self.grams]]), return_counts=True)
        keys, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for item, (own, counts) in enumerate(self.grams):
            # Those that the fewest items have come first, so a phrase common to many items is not looked up.
            order = np.argsort(spread[np.searchsorted(every, own)], kind="stable")
            lacking = int(self.sizes[item]) * (SIMILARITY[1] - SIMILARITY[0]) // SIMILARITY[1]
            chosen = order[: np.searchsorted(np.cumsum(counts[order]), lacking, "right") + 1]
            keys.append(own[chosen])
            items.append(np.full(len(chosen), item))
        key, item = np.concatenate(keys), np.concatenate(items)
        order = np.argsort(key, kind="stable")
        self.keys, self.items = key[order], item[order]
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[self.keys >> np.uint64(64 - SIEVE_BITS)] = True

    def _shared(self, grams: np.ndarray, item: int) -> int:
        """The most shingles, repeats included, that a stretch of the item's length shares with it."""
        own, counts = self.grams[item]
        which = np.minimum(np.searchsorted(own, grams), len(own) - 1)
        at = np.flatnonzero(own[which] == grams)
        order = np.argsort(which[at], kind="stable")
        place, gram = at[order], which[at][order]
        # A shingle counts in the stretches that begin up to its place, unless they
        # already have it as often as the item does.
        before = np.arange(len(at)) - counts[gram]
        full = (before >= 0) & (gram[before] == gram)
        first = np.maximum(place - self.sizes[item] + 1, np.where(full, place[before] + 1, 0))
        return int((np.searchsorted(np.sort(first), at, "right") - np.arange(len(at))).max())

    def search(self, texts: pa.Array) -> list[pa.Array]:
        """Identifiers of the items found in each text, in order."""
        grams, ends = shingles(*hash_tokens(pc.utf8_lower(texts)), SHINGLE_WORDS)
        found: list[list[int]] = [[] for _ in range(len(texts))]
        at = np.flatnonzero(self.sieve[grams >> np.uint64(64 - SIEVE_BITS)])
        begin = np.searchsorted(self.keys, grams[at])
        count = np.searchsorted(self.keys, grams[at], "right") - begin
        at, item = np.repeat(at, count), self.items[np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)]
        doc = np.searchsorted(ends, at, "right") - 1
        order = np.lexsort((at, item, doc))
        at, item, doc = at[order], item[order], doc[order]
        # Places of one item in one text that are too far apart for a common stretch are looked at apart.
        new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0) | (np.diff(at, prepend=0) >= self.sizes[item]))
        for a, b in zip(new.tolist(), [*new[1:].tolist(), len(at)], strict=False):
            d, i = int(doc[a]), int(item[a])
            size, low, high = int(self.sizes[i]), int(ends[d]), int(ends[d + 1])
            shared = self._shared(grams[max(low, int(at[a]) - size + 1) : min(high, int(at[b - 1]) + size)], i)
            if shared * SIMILARITY[1] >= SIMILARITY[0] * (size + min(size, high - low) - shared):
                found[d].append(i)
        return [pa.array([sorted(set(self.ids[x].tolist())) for x in found], pa.list_(pa.int64()))]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: Sequence[str] | None = None, item: str = "item_id", items_per_pass: int = ITEMS_PER_PASS
) -> DataFrame:
    """Add ``benchmark_items``: identifiers of the items that the whole text holds.

    An item counts as held if a stretch of its length has a weighted Jaccard
    similarity of 0.8 or more in five-word shingles, whatever the case and
    punctuation.  An item of fewer than five words counts only as a whole document,
    as ordinary text is full of such phrases.  Texts and items that are null or
    have no words match nothing.  The benchmark is searched in
    blocks of bounded size, one pass each.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "benchmark_items"]
    items = benchmark.where(F.col(text).isNotNull() & F.col(item).isNotNull()).select(F.col(item).cast("long").alias("item"), F.col(text).alias("text")).distinct()
    number = items.count()
    block = F.pmod(F.xxhash64("item", "text"), F.lit(-(-number // items_per_pass) or 1))
    out = docs.select(*[docs[f"`{c}`"] for c in kept], docs[f"`{text}`"].alias("_searched"), F.array().cast("array<bigint>").alias("benchmark_items"))
    for k in range(-(-number // items_per_pass)):
        rows = items.where(block == k).orderBy("item").collect()
        index = BenchmarkIndex([r.item for r in rows], pa.array([r.text for r in rows], pa.string()))
        out = map_texts(out, index.search, [StructField("_more", ArrayType(LongType()))], "_searched")
        out = out.withColumn("benchmark_items", F.array_sort(F.array_union("benchmark_items", "_more"))).drop("_more")
    return out.drop("_searched")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items it holds."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", (F.size("benchmark_items") > 0).alias("contaminated"), "benchmark_items")
