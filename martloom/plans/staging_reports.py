"""Profiles of the staged lines: nulls and padding, disagreeing attributes,
repeated lines, late arrivals and where every line ended up.

These read the staging table directly.  Per-key reports unpivot attributes
into ``(key, attribute, value)`` rows and de-duplicate them with a partial
aggregate first, so a key that owns a large share of the lines (a wholesale
account) is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.functions.clean import blank_to_null, id_key, strip_spaces
from martloom.schema import CUSTOMER_ATTRS, MONEY_SUM, PRODUCT_ATTRS, SOURCE_COLUMNS


def staging_null_report(staged: DataFrame) -> DataFrame:
    """Per source column: NULLs, blanks (only U+0020 spaces) and values
    padded with U+0020; one scan, one aggregate."""
    aggs = []
    for c in SOURCE_COLUMNS:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__null"))
        if isinstance(staged.schema[c].dataType, T.StringType):
            stripped = strip_spaces(col)
            aggs.append(F.count_if(col.isNotNull() & (stripped == "")).alias(f"{c}__blank"))
            aggs.append(F.count_if(col.isNotNull() & (stripped != "") & (stripped != col)).alias(f"{c}__padded"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__blank"))
            aggs.append(F.lit(0).cast("long").alias(f"{c}__padded"))
    counts = staged.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__null`, `{c}__blank`, `{c}__padded`" for c in SOURCE_COLUMNS)
    return counts.selectExpr(
        f"stack({len(SOURCE_COLUMNS)}, {stacked}) as (column_name, null_count, blank_count, padded_count)"
    ).select("column_name", *[F.col(c).cast("long").alias(c) for c in ["null_count", "blank_count", "padded_count"]])


def attribute_conflicts(staged: DataFrame, id_col: str, attrs: list[str]) -> DataFrame:
    """Keys whose lines carry more than one distinct cleaned value of an
    attribute, with the count and the surviving (largest) value."""
    rows = staged.where(F.col(id_col).isNotNull()).select(
        id_key(id_col).alias(id_col), *[blank_to_null(a).alias(a) for a in attrs]
    )
    stacked = ", ".join(f"'{a}', `{a}`" for a in attrs)
    long = rows.selectExpr(id_col, f"stack({len(attrs)}, {stacked}) as (attribute, value)").where(
        F.col("value").isNotNull()
    )
    distinct_values = long.select(id_col, "attribute", "value").distinct()
    return (
        distinct_values.groupBy(id_col, "attribute")
        .agg(F.count(F.lit(1)).alias("distinct_values"), F.max("value").alias("surviving_value"))
        .where(F.col("distinct_values") > 1)
    )


def customer_attribute_conflicts(staged: DataFrame) -> DataFrame:
    return attribute_conflicts(staged, "customer_id", CUSTOMER_ATTRS)


def product_attribute_conflicts(staged: DataFrame) -> DataFrame:
    return attribute_conflicts(staged, "product_id", PRODUCT_ATTRS)


def order_attribute_conflicts(staged: DataFrame) -> DataFrame:
    """Orders whose lines disagree on order date, ship date, ship mode or
    customer.  Values are de-duplicated per (order, field) before counting."""
    rows = staged.where(F.col("order_id").isNotNull()).select(
        strip_spaces("order_id").alias("order_id"),
        F.col("order_date").cast("string").alias("order_date"),
        F.col("ship_date").cast("string").alias("ship_date"),
        blank_to_null("ship_mode").alias("ship_mode"),
        id_key("customer_id").alias("customer_id"),
    )
    lines = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    fields = ["order_date", "ship_date", "ship_mode", "customer_id"]
    stacked = ", ".join(f"'{f}', `{f}`" for f in fields)
    long = rows.selectExpr("order_id", f"stack({len(fields)}, {stacked}) as (field, value)").where(
        F.col("value").isNotNull()
    )
    per_field = long.select("order_id", "field", "value").distinct().groupBy("order_id").agg(
        *[F.count_if(F.col("field") == f).alias(n) for f, n in zip(fields, ["n_order_dates", "n_ship_dates", "n_ship_modes", "n_customers"])]
    )
    out = lines.join(per_field, "order_id", "left").select(
        "order_id",
        "line_count",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in ["n_order_dates", "n_ship_dates", "n_ship_modes", "n_customers"]],
    )
    return out.where(
        (F.col("n_order_dates") > 1) | (F.col("n_ship_dates") > 1) | (F.col("n_ship_modes") > 1) | (F.col("n_customers") > 1)
    )


def repeated_staged_rows(staged: DataFrame) -> DataFrame:
    """Groups of lines equal on all 18 source columns (NULL equals NULL),
    with how many copies and over how many batches.

    Most lines are unique, so only a 64-bit fingerprint of every line is
    shuffled first; full lines are grouped only where a fingerprint repeats.
    Fingerprint collisions just add candidates, which the exact grouping
    then separates."""
    fingerprint = F.xxhash64(*SOURCE_COLUMNS)
    repeated = (
        staged.select(fingerprint.alias("_fp"))
        .groupBy("_fp")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_fp")
    )
    candidates = staged.withColumn("_fp", fingerprint).join(repeated, "_fp", "left_semi")
    return (
        candidates.groupBy("_fp", *SOURCE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("batch_id").alias("batches"))
        .where(F.col("copies") > 1)
        .drop("_fp")
    )


def late_row_report(staged: DataFrame, late_after_days: int = 14) -> DataFrame:
    load_day = F.to_date(F.col("loaded_at"))
    return staged.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("order_date") < F.date_sub(load_day, late_after_days)).alias("late_count"),
        F.count_if(F.col("order_date").isNull()).alias("null_date_count"),
        F.min("order_date").alias("oldest_order_date"),
    )


def load_reconciliation(staged: DataFrame, orders: DataFrame) -> DataFrame:
    """Every staged line's outcome: loaded, or the first reason it was
    dropped.  Lines are matched to loaded orders with a left join that keeps
    all lines."""
    known = orders.select(F.col("order_id").alias("_oid"), F.lit(True).alias("_known"))
    lines = staged.select(
        "order_id", "product_id", "sales", strip_spaces("order_id").alias("_trimmed")
    ).join(known, F.col("_trimmed") == F.col("_oid"), "left")
    outcome = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("product_id").isNull(), "no_product_id")
        .when(F.col("_known").isNull(), "order_not_loaded")
        .otherwise("loaded")
    )
    return lines.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM).alias("sales_sum"),
    )
