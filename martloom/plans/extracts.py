"""Tables made from the star for use elsewhere: the flat sales extract and the order backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.functions.dates import key_to_date
from martloom.plans.warehouse import Star
from martloom.schema import CUSTOMER_ATTRS, MONEY_SUM, PRODUCT_ATTRS


def dashboard_extract(star: Star) -> DataFrame:
    """One row per fact with its order, customer, product, calendar and shipping attributes.

    The widest dimension comes last of those that may need a shuffle, and the calendar and
    ship modes after it, so facts are moved while their rows are short."""
    days = star.dates.select(F.col("date_sk").alias("order_date_sk"), F.col("full_date").alias("order_date"), "year", "quarter", "month", "day_of_week", "is_weekend")
    return (
        star.fact.join(star.products, "product_sk")
        .join(star.customers, "customer_sk")
        .join(days, "order_date_sk")
        .join(star.ship_modes, "ship_mode_sk", "left")
        .select(
            F.col("dd_order_id").alias("order_id"), "order_date", "year", "quarter", "month", "day_of_week", "is_weekend",
            key_to_date("ship_date_sk").alias("ship_date"), "ship_mode", "customer_id", *CUSTOMER_ATTRS, "product_id", *PRODUCT_ATTRS, "sales",
        )
    )


def open_order_backlog(star: Star) -> DataFrame:
    """Per calendar day: orders placed and shipped, and those placed by then but shipped later, with their value.

    Facts are reduced to orders, then to days, before the running sums, which see one row a day."""
    orders = star.fact.groupBy("dd_order_id", "order_date_sk", "ship_date_sk").agg(F.sum("sales").cast(MONEY_SUM).alias("value"))
    waits = F.coalesce(F.col("ship_date_sk") > F.col("order_date_sk"), F.lit(False))
    none, one = F.lit(0).cast(MONEY_SUM), F.lit(1)
    placed = F.struct(
        F.col("order_date_sk").alias("date_sk"), one.alias("placed"), F.lit(0).alias("shipped"), F.col("ship_date_sk").isNull().cast("int").alias("no_ship_date"),
        waits.cast("int").alias("opened"), F.when(waits, F.col("value")).otherwise(none).alias("amount"),
    )
    shipped = F.struct(
        F.col("ship_date_sk").alias("date_sk"), F.lit(0).alias("placed"), one.alias("shipped"), F.lit(0).alias("no_ship_date"),
        (-waits.cast("int")).alias("opened"), F.when(waits, (-F.col("value")).cast(MONEY_SUM)).otherwise(none).alias("amount"),
    )
    events = orders.select(F.inline(F.array(placed, shipped))).where("date_sk is not null")
    names = ["placed", "shipped", "no_ship_date", "opened", "amount"]
    per_day = events.groupBy("date_sk").agg(*[F.sum(c).alias(c) for c in names])
    days = star.dates.select("date_sk", F.col("full_date").alias("day")).join(per_day, "date_sk", "left")
    so_far = Window.orderBy("day")
    return days.select(
        "day",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names[:3]],
        F.coalesce(F.sum("opened").over(so_far), F.lit(0)).cast("long").alias("open_orders"),
        F.coalesce(F.sum("amount").over(so_far), none).cast(MONEY_SUM).alias("open_value"),
    )
