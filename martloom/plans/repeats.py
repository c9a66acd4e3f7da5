"""Batches that were staged again under another batch id.

A batch repeats an earlier one when each of its lines occurs there.  Comparing every
pair of batches would not scale, so candidates come from rare lines: whatever contains
a batch contains its rarest line too, and that line lies in few batches.  Batches with
the same lines are compared once for all of them.  Only lines staged more than once are
compared at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.keys import repeated_numbers
from martloom.schema import MONEY_SUM, SOURCE_COLUMNS
from martloom.session import materialize


def repeated_batches(staged: DataFrame) -> DataFrame:
    """One row per batch whose lines all occur in an earlier batch (by load time, then batch id):
    ``batch_id``, ``original_batch_id`` (the earliest such batch), ``rows_removed`` and ``sales_removed``.

    Lines are equal when all source columns are, nulls being equal to nulls; how often a
    line occurs does not matter.  An original never repeats another batch itself."""
    # A hash skips nulls, so each value goes in with its null flag.
    values = [v for c in SOURCE_COLUMNS for v in (F.col(c).isNull(), F.col(c))]
    marks = staged.select("batch_id", "loaded_at", "sales", F.xxhash64(*values).alias("h"), F.xxhash64(F.lit(1), *values).alias("g"))
    # Most lines are staged once.  They are only counted: a batch with such a line repeats none.
    again = repeated_numbers(marks, "h")
    marks = marks.withColumn("_again", F.lit(True)) if again is None else marks.join(again.withColumn("_again", F.lit(True)), "h", "left")
    lines = materialize(marks.where("_again").select("batch_id", "h", "g").distinct(), "batch-lines")
    sizes = marks.groupBy("batch_id").agg(
        F.min("loaded_at").alias("at"), F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM).alias("sales"), F.count_if(F.col("_again").isNull()).alias("once")
    )
    content = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("hx"), F.bit_xor("g").alias("gx"))
    batches = content.join(sizes, "batch_id").withColumns({"turn": F.struct("at", "batch_id"), "n": F.col("n") + F.col("once")})
    batches = materialize(batches, "batches")
    whole = batches.where("once = 0")
    alike = whole.groupBy("n", "hx", "gx").agg(F.min("turn").alias("first"), F.max("turn").alias("last"), F.lit(0).alias("once"))
    alone = batches.where("once > 0").select("n", "hx", "gx", F.col("turn").alias("first"), F.col("turn").alias("last"), "once")
    kinds = materialize(alike.unionByName(alone).withColumn("kind", F.col("first.batch_id")), "batch-kinds")

    own = lines.join(kinds.select(F.col("kind").alias("batch_id")), "batch_id", "left_semi").withColumnRenamed("batch_id", "kind")
    spread = own.groupBy("h", "g").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # A batch with a line that no other has repeats none, so only lines found elsewhere matter.
    shared = own.join(spread, ["h", "g"])
    rarest = shared.groupBy("kind").agg(F.count(F.lit(1)).alias("shared"), F.min(F.struct("kinds", "h", "g")).alias("line"))
    inner = rarest.join(kinds.select("kind", "n", "last"), "kind").where("shared = n").select("kind", "n", "last", "line.h", "line.g")
    outer = own.join(kinds.select("kind", F.col("n").alias("outer_n"), F.col("first").alias("outer_first")), "kind").withColumnRenamed("kind", "outer")
    pairs = inner.join(outer, ["h", "g"]).where((F.col("outer_n") > F.col("n")) & (F.col("outer_first") < F.col("last")))
    pairs = materialize(pairs.select("kind", "n", "outer", "outer_first"), "batch-pairs")
    both = pairs.join(own, "kind").join(own.withColumnRenamed("kind", "outer"), ["outer", "h", "g"])
    held = both.groupBy("kind", "n", "outer", "outer_first").count().where(F.col("count") == F.col("n"))
    earliest = held.groupBy("kind").agg(F.min("outer_first").alias("held_by"))
    origins = kinds.where("once = 0").join(earliest, "kind", "left").select("n", "hx", "gx", F.least("first", "held_by").alias("origin"))
    return (
        whole.join(origins, ["n", "hx", "gx"])
        .where(F.col("turn") > F.col("origin"))
        .select("batch_id", F.col("origin.batch_id").alias("original_batch_id"), F.col("rows").alias("rows_removed"), F.col("sales").alias("sales_removed"))
    )


def without_batches(staged: DataFrame, removed: DataFrame) -> DataFrame:
    """The staged lines of all other batches."""
    return staged.join(removed.select("batch_id"), "batch_id", "left_anti").select(*staged.columns)
