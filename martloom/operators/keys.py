"""Keyed operators: dense surrogate keys, winner selection, upsert,
insert-if-absent and cascading deletes, all as DataFrame plans.

Parquet tables have no identity columns, MERGE or foreign keys, so each of
those database features is an explicit operator here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.session import materialize


def assign_dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key_col: str,
    start_after: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` in ascending ``order_by`` order.

    A global ``row_number()`` window would pull every row into one task.
    Instead the rows are range-partitioned and sorted inside each partition,
    the per-partition counts (one small row per partition) are turned into
    running offsets, and each row's key is its partition offset plus its
    position.  The range-partitioned rows are written out (with their
    partition and position) before the offsets are counted: range bounds
    come from sampling, so recomputing them could move rows between
    partitions and break the offsets.  ``order_by`` should be unique per row
    for the numbering to be reproducible.
    """
    # Without a given number, adaptive execution merges small ranges.
    ranges = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    ranged = materialize(
        ranges
        .sortWithinPartitions(*order_by)
        .withColumn("__dk_part", F.spark_partition_id())
        .withColumn("__dk_pos", F.monotonically_increasing_id()),
        "dense-keys",
    )
    counts = ranged.groupBy("__dk_part").agg(
        F.count(F.lit(1)).alias("__dk_rows"), F.min("__dk_pos").alias("__dk_first")
    )
    before = Window.orderBy("__dk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__dk_part", "__dk_first", F.coalesce(F.sum("__dk_rows").over(before), F.lit(0)).alias("__dk_before")
    )
    # One row per partition: the broadcast side is bounded by their number.
    keyed = ranged.join(F.broadcast(offsets), "__dk_part").withColumn(
        key_col,
        (F.lit(int(start_after)) + F.col("__dk_before") + F.col("__dk_pos") - F.col("__dk_first") + 1).cast("long"),
    )
    return keyed.drop("__dk_part", "__dk_pos", "__dk_first", "__dk_before")


def nulls_last_struct(cols: Sequence[Column | str], payload: Sequence[Column | str] = ()) -> Column:
    """A struct that orders like ``ORDER BY c1, c2, ... NULLS LAST``.

    Each ordering column is preceded by its is-null flag (false sorts first).
    ``payload`` columns ride along after the ordering fields so that
    ``min()`` of the struct returns the whole winning row.
    """
    fields = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        fields += [c.isNull().alias(f"_n{i}"), c.alias(f"_v{i}")]
    for p in payload:
        p = F.col(p) if isinstance(p, str) else p
        fields.append(p)
    return F.struct(*fields)


def different_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df``, equal ones once, found by hashing.

    For use below ``max`` and ``min`` of text, whose input Spark sorts.  It leaves out a
    ``distinct()`` there and sorts all rows, but not a count that is used."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 0").drop("_rows")


def lowest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], take: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the row with the lowest ``order`` (NULLs last),
    returning ``key`` and ``take`` columns.

    A ``min`` over a struct is partially aggregated before the shuffle, so a
    key with many rows costs one partial row per map task.  Spark sorts the
    input of such an aggregate, so equal rows are first made one by hashing,
    which needs memory for different rows only.
    """
    extra = [c for c in take if c not in order]
    agg = different_rows(df.select(*key, *order, *extra)).groupBy(*key).agg(F.min(nulls_last_struct(order, extra)).alias("_w"))
    out = [F.col(k) for k in key]
    for c in take:
        if c in order:
            out.append(F.col(f"_w._v{list(order).index(c)}").alias(c))
        else:
            out.append(F.col(f"_w.{c}").alias(c))
    return agg.select(*out)


# Repeated keys whose hashes are sent to every task, 8 bytes each.
SENT_KEYS = 5_000_000


def repeated_numbers(df: DataFrame, number: str) -> DataFrame | None:
    """The values of a number column that occur more than once, for a join that sends them
    to every task; None if they are too many for that."""
    repeated = df.groupBy(number).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(number)
    repeated = materialize(repeated, "repeated-numbers")
    return F.broadcast(repeated) if repeated.count() <= SENT_KEYS else None


def lowest_of_few(df: DataFrame, key: Sequence[str], order: Sequence[str], take: Sequence[str]) -> DataFrame:
    """:func:`lowest_per_key` for a table in which few keys occur more than once.

    Only a hash of every key is shuffled.  Rows whose hash occurs once stay where
    they are; the others, and those that share a hash by chance, are compared."""
    # A hash skips nulls, so each value goes in with its null flag.
    number = F.xxhash64(*[v for c in key for v in (F.col(c).isNull(), F.col(c))])
    rows = df.withColumn("_number", number)
    repeated = repeated_numbers(rows, "_number")
    if repeated is None:
        return lowest_per_key(df, key, order, take)
    several = lowest_per_key(rows.join(repeated, "_number", "left_semi"), key, order, take)
    return rows.join(repeated, "_number", "left_anti").select(*several.columns).unionByName(several)


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest value of a surrogate key, 0 for an empty table (one scalar)."""
    row = df.agg(F.max(key_col)).first()
    return int(row[0]) if row and row[0] is not None else 0


def upsert_by_key(
    target: DataFrame,
    source: DataFrame,
    key: str,
    sk: str,
    attrs: Sequence[str],
    load_time: Column | None = None,
    stamp_col: str | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on the business ``key``.

    Ids only in the target keep all their values.  Ids in both keep the
    target's surrogate key and take every attribute from the source, NULLs
    included.  Ids only in the source get keys after the target's largest, in
    ascending key order.  When ``stamp_col`` is given, new rows and rows whose
    attributes changed get ``load_time`` there; others keep their stamp.
    """
    m = max_key(target, sk)
    t_cols = [sk, key, *attrs] + ([stamp_col] if stamp_col else [])
    t = target.select(*t_cols)
    s = source.select(key, *attrs).withColumn("_in_source", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), key, "full_outer")
    in_source = F.col("s._in_source").isNotNull()
    chosen = [F.when(in_source, F.col(f"s.{a}")).otherwise(F.col(f"t.{a}")).alias(a) for a in attrs]
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(f"t.{a}").eqNullSafe(F.col(f"s.{a}"))
    stamp = []
    if stamp_col:
        stamp = [
            F.when(in_source & changed, load_time).otherwise(F.col(f"t.{stamp_col}")).alias(stamp_col)
        ]
    existing = joined.where(F.col(f"t.{sk}").isNotNull()).select(F.col(f"t.{sk}").alias(sk), key, *chosen, *stamp)
    fresh = joined.where(F.col(f"t.{sk}").isNull()).select(
        key, *[F.col(f"s.{a}").alias(a) for a in attrs], *([load_time.alias(stamp_col)] if stamp_col else [])
    )
    fresh = assign_dense_keys(fresh, [key], sk, start_after=m)
    cols = [sk, key, *attrs] + ([stamp_col] if stamp_col else [])
    return existing.select(*cols).unionByName(fresh.select(*cols))


def insert_if_absent(target: DataFrame, candidates: DataFrame, key: str, sk: str) -> DataFrame:
    """Append candidate rows whose ``key`` the target lacks, with surrogate
    keys after the target's largest in ascending key order; target rows never
    change.  ``candidates`` must already hold one row per key."""
    m = max_key(target, sk)
    fresh = candidates.join(target.select(key), key, "left_anti")
    fresh = assign_dense_keys(fresh, [key], sk, start_after=m)
    return target.unionByName(fresh.select(*target.columns), allowMissingColumns=False)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` matches no parent ``pk``."""
    return child.where(F.col(fk).isNotNull()).join(
        parent.select(F.col(pk).alias("_pk")), F.col(fk) == F.col("_pk"), "left_anti"
    )


def delete_cascade(
    parent: DataFrame, child: DataFrame, doomed: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Remove the parent rows whose ``key`` is in ``doomed`` and, by cascade,
    every child row that points to them."""
    doomed_keys = doomed.select(key).distinct()
    return (
        parent.join(doomed_keys, key, "left_anti"),
        child.join(doomed_keys, key, "left_anti"),
    )
