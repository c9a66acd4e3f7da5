"""The history of each customer's attributes over the loads.

A load is everything staged at one time.  Within it an attribute has its largest value;
a load without a value leaves the earlier one standing.  A new version starts whenever
any attribute changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.functions.clean import blank_to_null, id_key
from martloom.functions.dates import key_to_date, key_year
from martloom.operators.keys import different_rows
from martloom.plans.warehouse import Star
from martloom.schema import CUSTOMER_ATTRS, MONEY_SUM

HISTORY = ["customer_id", "version", "valid_from", "valid_to", "is_current", *CUSTOMER_ATTRS]


def customer_loads(staged: DataFrame) -> DataFrame:
    """One row per customer and load: a hot customer has as many rows as there were loads."""
    rows = staged.where(F.col("customer_id").isNotNull()).select(
        id_key("customer_id").alias("customer_id"), F.col("loaded_at").alias("valid_from"), *[blank_to_null(c).alias(c) for c in CUSTOMER_ATTRS]
    )
    # Lines are moved once, by customer and load.  Equal rows then become one by hashing; ``max`` of text would sort all lines.
    rows = rows.repartition("customer_id", "valid_from")
    return different_rows(rows).groupBy("customer_id", "valid_from").agg(*[F.max(c).alias(c) for c in CUSTOMER_ATTRS])


def customer_history(staged: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Versions of every customer, numbered from 1, each valid until the next one starts.

    ``earlier`` is the history up to some load, and ``staged`` then holds the later loads
    only: closed versions stay as they are, open ones are carried on."""
    loads = customer_loads(staged).withColumn("version", F.lit(None).cast("int"))
    if earlier is not None:
        loads = loads.unionByName(earlier.where("is_current").select(*loads.columns))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    standing = loads.select("customer_id", "valid_from", "version", *[F.last(c, ignorenulls=True).over(in_time).alias(c) for c in CUSTOMER_ATTRS])
    state = F.struct(*CUSTOMER_ATTRS)
    opens = standing.withColumn("_before", F.lag(state).over(in_time)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    start = F.coalesce(F.first("version").over(in_time), F.lit(1))
    next_from = F.lead("valid_from").over(in_time)
    found = opens.select(
        "customer_id",
        (start + F.row_number().over(in_time) - 1).cast("int").alias("version"),
        "valid_from",
        next_from.alias("valid_to"),
        next_from.isNull().alias("is_current"),
        *CUSTOMER_ATTRS,
    )
    return found if earlier is None else earlier.where("not is_current").select(*HISTORY).unionByName(found)


def versions_by_day(star: Star, history: DataFrame) -> DataFrame:
    """Facts and sales per customer and order date, with the customer version they belong to: the last one
    that started on or before the order date, or else the first."""
    per_day = star.fact.groupBy("customer_sk", "order_date_sk").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").cast(MONEY_SUM).alias("sales"))
    days = per_day.join(star.customers.select("customer_sk", "customer_id"), "customer_sk").select(
        "customer_id", key_to_date("order_date_sk").alias("day"), F.lit(1).alias("kind"), F.lit(None).cast("int").alias("version"), "customer_sk", "order_date_sk", "lines", "sales"
    )
    starts = history.select("customer_id", F.to_date("valid_from").alias("day"), F.lit(0).alias("kind"), "version")
    so_far = Window.partitionBy("customer_id").orderBy("day", "kind", "version")
    met = days.unionByName(starts, allowMissingColumns=True).withColumn("version", F.coalesce(F.last("version", ignorenulls=True).over(so_far), F.lit(1)))
    return met.where("kind = 1").drop("kind", "day")


def sales_by_region_at_order(versioned: DataFrame, history: DataFrame) -> DataFrame:
    """Per order year and region: facts and sales of customers who were there when they ordered, and of those there now."""
    now = history.where("is_current").select("customer_id", F.col("region").alias("now"))
    rows = versioned.join(history.select("customer_id", "version", F.col("region").alias("then")), ["customer_id", "version"]).join(now, "customer_id")
    year = key_year("order_date_sk").alias("year")
    sums = rows.groupBy(year, "then", "now").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    both = F.inline(F.array(F.struct(F.col("then").alias("region"), F.lit(True).alias("_then")), F.struct(F.col("now").alias("region"), F.lit(False).alias("_then"))))
    each = sums.select("year", "lines", "sales", both)
    money = F.lit(0).cast(MONEY_SUM)
    return each.groupBy("year", "region").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_then") == then, F.col(c))), zero).cast(kind).alias(f"{c}_{name}")
            for then, name in ((True, "then"), (False, "now"))
            for c, zero, kind in (("lines", F.lit(0), "long"), ("sales", money, MONEY_SUM))
        ]
    )
