"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: the remainder of its identifier's CRC-32."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, held_out: tuple[int, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Text and ``_label`` of at most ``rows`` labelled documents per class, outside
    the held-out fold (folds, number).  Documents whose labels are missing or
    disagree are left out.  The choice depends on identifiers alone; of rows
    that share one, the text with the smallest hash is taken."""
    folds, number = held_out
    known = labels.where(labels[label].isin(0, 1) & labels[key].isNotNull() & (fold(labels[key], folds) != number))
    known = known.groupBy(F.col(key).alias("_labelled")).agg(F.min(label).alias("_label"), F.max(label).alias("_other")).where("_label = _other").drop("_other")
    order = F.xxhash64("_labelled")
    # At most 2 * rows small rows, so they may be sent to every task.
    chosen = known.where("_label = 0").orderBy(order).limit(rows).unionAll(known.where("_label = 1").orderBy(order).limit(rows))
    found = docs.select(docs[f"`{key}`"].alias("_key"), docs[f"`{text}`"].alias("_text")).join(F.broadcast(chosen), F.col("_key") == F.col("_labelled"))
    one = F.min(F.struct(F.xxhash64("_text").alias("_hash"), "_text"))
    return found.groupBy("_labelled", "_label").agg(one["_text"].alias(text)).drop("_labelled")
