"""What customers and products are likely to do next, from the star."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.dates import key_to_date
from martloom.plans.warehouse import Star
from martloom.session import materialize

# An order counts less the older it is: by a factor e per MEMORY_DAYS.
MEMORY_DAYS = 365.0
# The average customer's rate is worth so many days of a customer's own history.
PRIOR_DAYS = 30.0
# The share of products whose stock is to suffice, and how many standard deviations
# above the mean that takes where there is no earlier forecast to learn it from.
SERVICE_LEVEL, USUAL_MARGIN = 0.9, 1.2816
# Earlier forecasts that the margin is learned from, and how fast a product's share of them fades.
LEARN_FROM, MEMORY_PERIODS = 3, 12.0


def reorder_propensity(star: Star, today: dt.date, days: int = 30) -> DataFrame:
    """How likely each customer is to order in the next ``days``, and the same estimate made ``days``
    ago beside what happened since.

    Orders are taken to come at a steady rate per customer.  The rates of all customers form a
    gamma distribution around the average one; a customer's own order days, recent ones first,
    narrow it down.  The chance of at least one order then has a closed form, so one
    aggregation over the order days is all it takes.  Facts after ``today`` are ignored.
    """
    cut = today - dt.timedelta(days=days)
    order_days = star.fact.select("customer_sk", key_to_date("order_date_sk").alias("day")).where(F.col("day") <= F.lit(today)).distinct()

    def seen(until: dt.date, name: str) -> list[Column]:
        age = F.when(F.col("day") <= F.lit(until), F.datediff(F.lit(until), "day"))
        return [F.sum(F.exp(-age / MEMORY_DAYS)).alias(f"orders_{name}"), F.max(age).alias(f"age_{name}")]

    history = order_days.groupBy("customer_sk").agg(*seen(today, "now"), *seen(cut, "then"), F.max(F.col("day") > F.lit(cut)).alias("since"))
    spans = {n: (F.lit(1.0) - F.exp(-(F.col(f"age_{n}") + 1) / MEMORY_DAYS)) * MEMORY_DAYS for n in ("now", "then")}
    totals = history.agg(*[(F.sum(f"orders_{n}") / F.sum(s)).alias(n) for n, s in spans.items()]).first()

    def chance(name: str) -> Column:
        known = spans[name] + PRIOR_DAYS
        return 1 - F.pow(known / (known + days), F.col(f"orders_{name}") + PRIOR_DAYS * (totals[name] or 0.0))

    return history.join(star.customers.select("customer_sk", "customer_id"), "customer_sk").select(
        "customer_id",
        chance("now").alias("propensity"),
        chance("then").alias("backtest_propensity"),
        F.when(F.col("orders_then").isNotNull(), F.col("since")).alias("ordered"),
    )


def plan_stock(star: Star, today: dt.date, days: int = 30) -> DataFrame:
    """Stock per product that covers the demand of the next ``days`` with a probability of 0.9, and
    the same plan made ``days`` ago beside the demand since.

    A product is expected to keep its share of all items sold, older periods counting less, at the
    level of the latest period.  The margin on top comes from how far demand strayed from such
    forecasts in earlier periods, in square roots of the expected demand, so it also covers growth
    and busy months.  Facts after ``today`` are ignored; a product without facts before the earlier
    plan has none in it.
    """
    period = F.floor(F.datediff(F.lit(today), key_to_date("order_date_sk")) / days)
    sold = star.fact.select("product_sk", period.alias("period")).where("period >= 0")
    counts = materialize(sold.groupBy("product_sk", "period").agg(F.count(F.lit(1)).alias("items")), "demand")
    # One row for each period of the calendar.
    totals = counts.groupBy("period").agg(F.sum("items").alias("total"))
    # Plan 0 is made now, plan 1 a period ago; the rest are forecasts to learn from.
    plans = range(LEARN_FROM + 2)
    latest = dict(totals.where(F.col("period") < len(plans)).collect())
    fading = F.exp(-F.col("period") / MEMORY_PERIODS)
    figures = [F.sum(F.when(F.col("period") >= k, fading * F.col("items") / F.col("total"))).alias(f"share_{k}") for k in plans]
    figures += [F.sum(F.when(F.col("period") == k - 1, F.col("items")).otherwise(0)).alias(f"demand_{k}") for k in plans[1:]]
    shares = counts.join(F.broadcast(totals), "period").groupBy("product_sk").agg(F.max("period").alias("first"), *figures)
    history = materialize(shares, "shares")

    def expected(k: int) -> Column:
        # The weights of all periods from the product's first one to the plan.
        weights = (math.exp(-k / MEMORY_PERIODS) - F.exp(-(F.col("first") + 1) / MEMORY_PERIODS)) / (1 - math.exp(-1 / MEMORY_PERIODS))
        return F.when(F.col(f"share_{k}").isNotNull(), F.col(f"share_{k}") / weights * latest.get(k, 0))

    strayed = [(F.col(f"demand_{k}") - expected(k)) / F.sqrt(F.nullif(expected(k), F.lit(0.0))) for k in plans[1:]]

    def level(k: int) -> Column:
        errors = history.select(F.explode(F.array(*strayed[k : k + LEARN_FROM])).alias("error"))
        margin = errors.agg(F.percentile_approx("error", SERVICE_LEVEL)).first()[0]
        wanted = expected(k) + (USUAL_MARGIN if margin is None else margin) * F.sqrt(expected(k))
        # Items are whole; the small addend keeps a level that rounding put just below one.
        return F.greatest(F.floor(F.coalesce(wanted, F.lit(0.0)) + 1e-6), F.lit(0)).cast("long")

    known = F.col("share_1").isNotNull()
    return history.join(star.products.select("product_sk", "product_id"), "product_sk").select(
        "product_id", level(0).alias("stock_level"), F.when(known, level(1)).alias("backtest_level"), F.when(known, F.col("demand_1")).alias("backtest_demand")
    )


def product_demand_profile(star: Star, this_month: dt.date) -> DataFrame:
    """Monthly demand per product, from its first month to the last one before ``this_month``, and how
    much it varies; months without demand count as zero but are never made into rows."""
    month = F.trunc(key_to_date("order_date_sk"), "month")
    facts = star.fact.select("product_sk", month.alias("month")).where(F.col("month") < F.lit(this_month))
    per_month = facts.groupBy("product_sk", "month").agg(F.count(F.lit(1)).alias("n"))
    sums = per_month.groupBy("product_sk").agg(
        F.months_between(F.lit(this_month), F.min("month")).cast("int").alias("months"),
        F.count(F.lit(1)).cast("int").alias("months_sold"),
        F.sum("n").alias("items"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
    )
    spread = F.sqrt((F.col("squares") * F.col("months") - F.col("items") * F.col("items")).cast("double"))
    return sums.join(star.products.select("product_sk", "product_id"), "product_sk").select(
        "product_id",
        "months",
        "months_sold",
        "items",
        (F.col("items") / F.col("months")).alias("avg_demand"),
        (spread / F.col("months")).alias("std_demand"),
        (spread / F.col("items")).alias("variation"),
    )
