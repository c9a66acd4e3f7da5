"""Aggregation operators: grouping sets with a guaranteed grand total,
distributed running sums and rank counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.schema import MONEY_SUM
from martloom.session import materialize


def rollup_with_total(
    df: DataFrame, levels: Sequence[str], measure: str = "total_sales", cube: bool = False
) -> DataFrame:
    """Rollup (or cube) of an already aggregated ``measure`` over ``levels``,
    with Spark's ``grouping_id`` bit vector (leftmost level = highest bit).

    Callers sum to the finest grain first, so the ``Expand`` behind the
    grouping sets multiplies a small aggregate, not the fact.  The grand total
    comes from a global aggregate, which yields one row even on empty input,
    so an empty fact still reports one all-NULL total row.
    """
    grouped = df.cube(*levels) if cube else df.rollup(*levels)
    all_bits = (1 << len(levels)) - 1
    detail = grouped.agg(
        F.sum(measure).cast(MONEY_SUM).alias(measure), F.grouping_id().cast("int").alias("grouping_id")
    ).where(F.col("grouping_id") != all_bits)
    total = df.agg(F.sum(measure).cast(MONEY_SUM).alias(measure)).select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in levels],
        measure,
        F.lit(all_bits).alias("grouping_id"),
    )
    return detail.select(*levels, measure, "grouping_id").unionByName(total)


def ordered_running(
    df: DataFrame,
    order_by: Sequence[Column],
    value: str,
    position_col: str = "position",
    running_col: str = "running",
    num_partitions: int | None = None,
) -> DataFrame:
    """Position (1, 2, ...) and running sum of ``value`` in ``order_by`` order.

    Like :func:`martloom.operators.keys.assign_dense_keys`, this avoids a
    single-partition window: rows are range-partitioned and written out,
    each partition computes local positions and sums, and per-partition
    totals (one row per partition, broadcast) supply the offsets.
    ``order_by`` must give a total order for the result to be reproducible.
    """
    ranges = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    ranged = materialize(ranges.withColumn("_part", F.spark_partition_id()), "running")
    local = Window.partitionBy("_part").orderBy(*order_by)
    with_local = ranged.withColumn("_lpos", F.row_number().over(local)).withColumn(
        "_lsum", F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
    )
    out = with_local.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.col("_rows_before") + F.col("_lpos")).cast("long").alias(position_col),
        (F.col("_sum_before") + F.col("_lsum")).alias(running_col),
    )
    return out


def strictly_less_table(df: DataFrame, col: str, out_col: str, descending: bool = False) -> DataFrame:
    """``(value, out_col)``: for each distinct value of ``col``, how many rows
    have a strictly smaller value (strictly larger with ``descending``).

    Works on the histogram of distinct values, so many equal values (small
    integer frequencies, day counts) shrink to a few rows before the ordered
    pass.  The ordered pass is written out when this is called."""
    hist = df.groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    order = [F.col(col).desc()] if descending else [F.col(col).asc()]
    running = ordered_running(hist, order, "_cnt", "_p", "_upto")
    return running.select(col, (F.col("_upto") - F.col("_cnt")).cast("long").alias(out_col))
