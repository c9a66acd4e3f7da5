"""Reports over the star.

Common shape: aggregate the fact by the dimension key a report needs
(partial aggregation before the shuffle absorbs hot customers and products),
join that small aggregate to the dimension, then group, roll up or rank.
Calendar attributes come from the computed ``yyyymmdd`` keys, so most
reports never join the calendar; those defined on calendar attributes join
the per-day aggregate to it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.functions.dates import key_month, key_to_date, key_year
from martloom.operators.aggregates import ordered_running, rollup_with_total, strictly_less_table
from martloom.plans.warehouse import Star
from martloom.schema import MONEY_SUM
from martloom.session import materialize


def _sum(col: str = "sales", alias: str = "total_sales"):
    return F.sum(col).cast(MONEY_SUM).alias(alias)


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def monthly_sales(star: Star) -> DataFrame:
    """(year, month, total_sales) of the order month, months with facts only."""
    return (
        star.fact.groupBy(key_year("order_date_sk").alias("year"), key_month("order_date_sk").alias("month"))
        .agg(_sum())
    )


def sales_by_customer_attrs(star: Star, attrs: list[str]) -> DataFrame:
    """Sales summed per customer key first, then joined to dim_customer."""
    per_customer = star.fact.groupBy("customer_sk").agg(_sum())
    return per_customer.join(star.customers.select("customer_sk", *attrs), "customer_sk").groupBy(*attrs).agg(
        _sum("total_sales")
    )


# -- rollups and cubes -------------------------------------------------------


def rollup_year_month(star: Star) -> DataFrame:
    return rollup_with_total(monthly_sales(star), ["year", "month"])


def sales_by_quarter(star: Star) -> DataFrame:
    by_month = monthly_sales(star).withColumn("quarter", ((F.col("month") + 2) / 3).cast("int"))
    return rollup_with_total(by_month, ["year", "quarter", "month"])


def cube_region_segment(star: Star) -> DataFrame:
    """Region and segment are the customer's surviving dim_customer values,
    so one customer's region counts for all its orders."""
    return rollup_with_total(sales_by_customer_attrs(star, ["region", "segment"]), ["region", "segment"], cube=True)


def sales_by_geography(star: Star) -> DataFrame:
    return rollup_with_total(sales_by_customer_attrs(star, ["region", "state", "city"]), ["region", "state", "city"])


def sales_by_subcategory(star: Star) -> DataFrame:
    per_product = star.fact.groupBy("product_sk").agg(_sum())
    by_sub = per_product.join(star.products.select("product_sk", "category", "sub_category"), "product_sk").groupBy(
        "category", "sub_category"
    ).agg(_sum("total_sales"))
    return rollup_with_total(by_sub, ["category", "sub_category"])


# -- rankings ----------------------------------------------------------------


def _category_year(star: Star) -> DataFrame:
    per = star.fact.groupBy(key_year("order_date_sk").alias("year"), "product_sk").agg(_sum())
    return per.join(star.products.select("product_sk", "category"), "product_sk").groupBy("year", "category").agg(
        _sum("total_sales")
    )


def rank_category_by_year(star: Star) -> DataFrame:
    w = Window.partitionBy("year").orderBy(F.col("total_sales").desc_nulls_first())
    return _category_year(star).withColumn("sales_rank", F.rank().over(w).cast("int"))


def _segment_category(star: Star) -> DataFrame:
    """Facts are summed per (customer, product) first: a customer with a
    large share of the facts collapses map-side, so neither dimension join
    (broadcast or sort-merge) sees a hot key."""
    pairs = star.fact.groupBy("customer_sk", "product_sk").agg(_sum())
    return (
        pairs.join(star.customers.select("customer_sk", "segment"), "customer_sk")
        .join(star.products.select("product_sk", "category"), "product_sk")
        .groupBy("segment", "category")
        .agg(_sum("total_sales"))
    )


def dense_rank_category_by_segment(star: Star) -> DataFrame:
    w = Window.partitionBy("segment").orderBy(F.col("total_sales").desc_nulls_first())
    return _segment_category(star).withColumn("sales_dense_rank", F.dense_rank().over(w).cast("int"))


def top_categories_per_segment(star: Star, n: int = 3) -> DataFrame:
    """Rank filter right after the window: Spark plans it as a
    ``WindowGroupLimit`` that trims each partition before the shuffle."""
    return dense_rank_category_by_segment(star).where(F.col("sales_dense_rank") <= n)


def top_products_per_category(star: Star, n: int = 5) -> DataFrame:
    per_product = star.fact.groupBy("product_sk").agg(_sum())
    ranked = per_product.join(
        star.products.select("product_sk", "product_id", "product_name", "category"), "product_sk"
    )
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc())
    return (
        ranked.withColumn("sales_rank", F.rank().over(w).cast("int"))
        .where(F.col("sales_rank") <= n)
        .select("category", "product_id", "product_name", "total_sales", "sales_rank")
    )


def state_rank_within_region(star: Star) -> DataFrame:
    states = sales_by_customer_attrs(star, ["region", "state"])
    w = Window.partitionBy("region").orderBy(F.col("total_sales").desc())
    region_total = F.sum("total_sales").over(Window.partitionBy("region"))
    return states.select(
        "region",
        "state",
        "total_sales",
        F.rank().over(w).cast("int").alias("state_rank"),
        _ratio(F.col("total_sales"), region_total).alias("region_share"),
    )


def sales_by_segment(star: Star) -> DataFrame:
    seg = sales_by_customer_attrs(star, ["segment"])
    everything = Window.partitionBy()
    return seg.select(
        "segment",
        "total_sales",
        _ratio(F.col("total_sales"), F.sum("total_sales").over(everything)).alias("sales_share"),
        F.rank().over(Window.orderBy(F.col("total_sales").desc())).cast("int").alias("sales_position"),
    )


# -- periods -----------------------------------------------------------------


def month_over_month(star: Star) -> DataFrame:
    """``LAG`` over the months that have sales (a gap month is skipped, not
    filled).  The window sees one row per month, so its single partition is
    tiny."""
    w = Window.orderBy("year", "month")
    m = monthly_sales(star)
    prev = F.lag("total_sales").over(w)
    return m.select("year", "month", "total_sales", prev.alias("prev_sales"), (F.col("total_sales") - prev).alias("sales_change"))


def changed_months(before: Star, after: Star) -> DataFrame:
    """Order months whose number of facts or sum of sales differs between two stars."""
    def months(star: Star, side: str) -> DataFrame:
        per = star.fact.groupBy(key_year("order_date_sk").alias("year"), key_month("order_date_sk").alias("month"))
        return per.agg(F.count(F.lit(1)).alias(f"facts_{side}"), _sum(alias=f"sales_{side}"))

    both = months(before, "before").join(months(after, "after"), ["year", "month"], "full_outer")
    filled = both.select(
        "year",
        "month",
        *[F.coalesce(c, F.lit(0).cast(both.schema[c].dataType)).alias(c) for c in ("facts_before", "sales_before", "facts_after", "sales_after")],
    )
    return filled.where("facts_before <> facts_after or sales_before <> sales_after")


def customer_sales_concentration(star: Star, percents: tuple[int, ...] = (1, 5, 10, 20)) -> DataFrame:
    """Share of all sales held by the best customers, for each percentage of them."""
    totals = star.fact.groupBy("customer_sk").agg(F.sum("sales").cast(MONEY_SUM).alias("sales"))
    ranked = ordered_running(totals, [F.col("sales").desc(), F.col("customer_sk").asc()], "sales")
    n, everything = ranked.agg(F.max("position"), F.max_by("running", "position")).first()
    cuts = [(p, -(-n * p // 100)) for p in percents] if n else []
    tops = star.fact.sparkSession.createDataFrame(cuts, "top_percent int, customers long")
    return ranked.join(F.broadcast(tops), F.col("position") == F.col("customers")).select(
        "top_percent", "customers", F.col("running").cast(MONEY_SUM).alias("total_sales"), _ratio(F.col("running"), F.lit(everything)).alias("sales_share")
    )


def largest_monthly_change(star: Star) -> DataFrame:
    changes = month_over_month(star).where(F.col("sales_change").isNotNull())
    everything = Window.partitionBy()
    marked = changes.withColumn("_max", F.max("sales_change").over(everything)).withColumn(
        "_min", F.min("sales_change").over(everything)
    )
    cols = ["year", "month", "total_sales", "prev_sales", "sales_change"]
    rise = marked.where(F.col("sales_change") == F.col("_max")).select(F.lit("rise").alias("direction"), *cols)
    fall = marked.where(F.col("sales_change") == F.col("_min")).select(F.lit("fall").alias("direction"), *cols)
    return rise.unionByName(fall)


def running_total_by_year(star: Star) -> DataFrame:
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly_sales(star).withColumn("ytd_sales", F.sum("total_sales").over(w).cast(MONEY_SUM))


def _month_grid(star: Star) -> DataFrame:
    """Every calendar month from the first to the last order month with
    facts, as ``(m, year, month)`` with ``m`` a running month number."""
    m = monthly_sales(star).select((F.col("year") * 12 + F.col("month") - 1).alias("m"), "total_sales")
    bounds = m.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).first()
    spark = star.fact.sparkSession
    if bounds.lo is None:
        return spark.createDataFrame([], "m int, year int, month int, total_sales decimal(24,2)")
    grid = spark.range(bounds.lo, bounds.hi + 1).select(F.col("id").cast("int").alias("m"))
    return grid.join(m, "m", "left").select(
        "m",
        (F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.coalesce("total_sales", F.lit(0).cast(MONEY_SUM)).alias("total_sales"),
    )


def rolling_three_month_sales(star: Star) -> DataFrame:
    w = Window.orderBy("m").rowsBetween(-2, Window.currentRow)
    return _month_grid(star).select(
        "year", "month", "total_sales", F.sum("total_sales").over(w).cast(MONEY_SUM).alias("rolling_3m_sales")
    )


def year_over_year_by_category(star: Star) -> DataFrame:
    cy = _category_year(star)
    prev = cy.select(
        (F.col("year") + 1).alias("year"), F.col("category").alias("_pcat"), F.col("total_sales").alias("prev_year_sales")
    )
    joined = cy.join(
        prev, (cy["year"] == prev["year"]) & cy["category"].eqNullSafe(prev["_pcat"]), "left"
    ).select(cy["year"], "category", "total_sales", "prev_year_sales")
    pct = F.when(
        F.col("prev_year_sales") != 0,
        F.lit(100.0) * (F.col("total_sales") - F.col("prev_year_sales")).cast("double")
        / F.col("prev_year_sales").cast("double"),
    )
    return joined.withColumn("yoy_change_pct", pct)


def sales_pivot_category_by_year(star: Star) -> DataFrame:
    cy = _category_year(star)
    zero = F.lit(0).cast(MONEY_SUM)

    def pick(name):
        return F.coalesce(F.sum(F.when(F.col("category") == name, F.col("total_sales"))), zero).cast(MONEY_SUM)

    known = ["Furniture", "Office Supplies", "Technology"]
    other = F.coalesce(
        F.sum(F.when(~F.col("category").isin(known) | F.col("category").isNull(), F.col("total_sales"))), zero
    ).cast(MONEY_SUM)
    out = cy.groupBy("year").agg(
        pick("Furniture").alias("furniture"),
        pick("Office Supplies").alias("office_supplies"),
        pick("Technology").alias("technology"),
        other.alias("other_category"),
    )
    return out.withColumn(
        "total_sales",
        (F.col("furniture") + F.col("office_supplies") + F.col("technology") + F.col("other_category")).cast(MONEY_SUM),
    )


def sales_anomaly_months(star: Star, threshold: float = 2.0) -> DataFrame:
    """Months far from the same calendar month of other years.

    Peer statistics come from per-calendar-month totals (count, sum, sum of
    squares) minus the row itself, so no year is paired with every other
    year.  Sums are exact decimals; the variance numerator
    ``n*sum(x^2) - sum(x)^2`` is formed exactly before it becomes a double.
    """
    m = monthly_sales(star)
    by_month = Window.partitionBy("month")
    x = F.col("total_sales")
    sq = (x * x).cast("decimal(38,4)")
    stats = m.select(
        "year",
        "month",
        "total_sales",
        (F.count(F.lit(1)).over(by_month) - 1).alias("_n"),
        (F.sum(x).over(by_month) - x).alias("_s"),
        (F.sum(sq).over(by_month) - sq).cast("decimal(38,4)").alias("_ss"),
    ).where(F.col("_n") >= 2)
    n = F.col("_n")
    numerator = (n.cast("decimal(20,0)") * F.col("_ss") - (F.col("_s") * F.col("_s")).cast("decimal(38,4)")).cast("double")
    mean = F.col("_s").cast("double") / n
    std = F.sqrt(F.greatest(numerator, F.lit(0.0)) / (n * (n - 1)).cast("double"))
    out = stats.select(
        "year", "month", "total_sales", mean.alias("peer_mean"), std.alias("peer_std")
    )
    z = F.when(F.col("peer_std") != 0, (F.col("total_sales").cast("double") - F.col("peer_mean")) / F.col("peer_std"))
    return out.withColumn("z_score", z).where(F.abs(F.col("z_score")) > threshold)


def sales_by_ship_month(star: Star) -> DataFrame:
    """Calendar in its ship-date role.  Each order has one ship date, so
    distinct orders per day add up to distinct orders per month."""
    per_day = star.fact.groupBy("ship_date_sk").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("dd_order_id").alias("orders"), _sum()
    )
    cal = star.dates.select(F.col("date_sk").alias("ship_date_sk"), "year", "month")
    return per_day.join(cal, "ship_date_sk", "left").groupBy("year", "month").agg(
        F.sum("items").cast("long").alias("items"), F.sum("orders").cast("long").alias("orders"), _sum("total_sales")
    )


def weekday_sales_profile(star: Star) -> DataFrame:
    per_day = star.fact.groupBy("order_date_sk").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("dd_order_id").alias("orders"), _sum()
    )
    cal = star.dates.select(F.col("date_sk").alias("order_date_sk"), "day_of_week", "is_weekend")
    return per_day.join(cal, "order_date_sk").groupBy("day_of_week", "is_weekend").agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("items").cast("long").alias("items"), _sum("total_sales")
    )


# -- order and customer level --------------------------------------------------


def order_level(star: Star) -> DataFrame:
    """One row per order: customer, order date key, items and value.  An
    order has one customer and one order date, so grouping by them is free
    and every customer report starts from orders instead of lines."""
    return star.fact.groupBy("dd_order_id", "customer_sk", "order_date_sk").agg(
        F.count(F.lit(1)).alias("items"), _sum("sales", "order_value")
    )


def basket_size_distribution(star: Star) -> DataFrame:
    return order_level(star).groupBy(F.col("items").cast("long").alias("items_per_order")).agg(
        F.count(F.lit(1)).alias("orders"), _sum("order_value")
    )


def customer_lifetime_summary(star: Star) -> DataFrame:
    per_customer = order_level(star).groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast("long").alias("items"),
        _sum("order_value"),
        F.min("order_date_sk").alias("_first"),
        F.max("order_date_sk").alias("_last"),
    )
    out = star.customers.select("customer_sk", "customer_id", "segment").join(per_customer, "customer_sk", "left")
    return out.select(
        "customer_id",
        "segment",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("total_sales", F.lit(0).cast(MONEY_SUM)).alias("total_sales"),
        key_to_date("_first").alias("first_order_date"),
        key_to_date("_last").alias("last_order_date"),
        _ratio(F.col("total_sales"), F.col("orders")).alias("avg_order_value"),
    )


def _latest_order_date(star: Star):
    row = star.fact.agg(F.max("order_date_sk")).first()
    return row[0]


def _customer_activity(star: Star) -> DataFrame:
    return order_level(star).groupBy("customer_sk").agg(
        F.max("order_date_sk").alias("_last"), F.count(F.lit(1)).alias("orders"), _sum("order_value")
    )


def dormant_customers(star: Star, days: int = 365) -> DataFrame:
    latest = _latest_order_date(star)
    spark = star.fact.sparkSession
    if latest is None:
        return spark.createDataFrame(
            [], "customer_id string, last_order_date date, days_inactive int, orders bigint, total_sales decimal(24,2)"
        )
    d = key_to_date(F.lit(latest))
    act = _customer_activity(star).withColumn("last_order_date", key_to_date("_last"))
    act = act.withColumn("days_inactive", F.datediff(d, F.col("last_order_date")).cast("int"))
    return (
        act.where(F.col("days_inactive") > days)
        .join(star.customers.select("customer_sk", "customer_id"), "customer_sk")
        .select("customer_id", "last_order_date", "days_inactive", F.col("orders").cast("long"), "total_sales")
    )


def rfm_scores(star: Star) -> DataFrame:
    """Scores are ``1 + floor(5 * w / n)`` with ``w`` the customers strictly
    worse on that measure, counted from value histograms in a distributed
    ordered pass, not a single-partition rank window."""
    latest = _latest_order_date(star)
    spark = star.fact.sparkSession
    if latest is None:
        return spark.createDataFrame(
            [],
            "customer_id string, recency_days int, frequency bigint, monetary decimal(24,2), "
            "r_score int, f_score int, m_score int",
        )
    act = _customer_activity(star).select(
        "customer_sk",
        F.datediff(key_to_date(F.lit(latest)), key_to_date("_last")).cast("int").alias("recency_days"),
        F.col("orders").cast("long").alias("frequency"),
        F.col("total_sales").alias("monetary"),
    )
    act = materialize(act, "rfm")
    n = act.count()
    # The three standings are independent ordered passes: run them as
    # concurrent jobs, then join their small value tables back.
    with ThreadPoolExecutor(max_workers=3) as pool:
        wr = pool.submit(strictly_less_table, act, "recency_days", "_wr", True)
        wf = pool.submit(strictly_less_table, act, "frequency", "_wf")
        wm = pool.submit(strictly_less_table, act, "monetary", "_wm")
        scored = (
            act.join(wr.result(), "recency_days", "left")
            .join(wf.result(), "frequency", "left")
            .join(wm.result(), "monetary", "left")
        )

    def score(w):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(w) / F.lit(n))).cast("int")

    return scored.join(star.customers.select("customer_sk", "customer_id"), "customer_sk").select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_wr").alias("r_score"), score("_wf").alias("f_score"), score("_wm").alias("m_score"),
    )


def repeat_purchase_rate_by_year(star: Star) -> DataFrame:
    per = order_level(star).groupBy("customer_sk", key_year("order_date_sk").alias("year")).agg(
        F.count(F.lit(1)).alias("_orders")
    )
    return per.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_customers")
    ).withColumn("repeat_rate", _ratio(F.col("repeat_customers"), F.col("customers")))


def order_value_by_segment_month(star: Star) -> DataFrame:
    orders = order_level(star).join(star.customers.select("customer_sk", "segment"), "customer_sk")
    return orders.groupBy(
        key_year("order_date_sk").alias("year"), key_month("order_date_sk").alias("month"), "segment"
    ).agg(F.count(F.lit(1)).alias("orders"), _sum("order_value")).withColumn(
        "avg_order_value", _ratio(F.col("total_sales"), F.col("orders"))
    )


def _customer_months(star: Star) -> DataFrame:
    """Distinct (customer, order month) with that month's sales, and each
    customer's first month, as running month numbers."""
    m = (key_year("order_date_sk") * 12 + key_month("order_date_sk") - 1).alias("m")
    cm = star.fact.groupBy("customer_sk", m).agg(_sum())
    first = cm.groupBy("customer_sk").agg(F.min("m").alias("first_m"))
    return cm.join(first, "customer_sk")


def monthly_cohort_retention(star: Star) -> DataFrame:
    cm = _customer_months(star)
    sizes = cm.where(F.col("m") == F.col("first_m")).groupBy("first_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = cm.groupBy("first_m", (F.col("m") - F.col("first_m")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    out = active.join(sizes, "first_m")
    return out.select(
        F.make_date((F.col("first_m") / 12).cast("int"), (F.col("first_m") % 12 + 1).cast("int"), F.lit(1)).alias(
            "cohort_month"
        ),
        "months_since",
        "cohort_size",
        "active_customers",
        _ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_sales(star: Star) -> DataFrame:
    cm = _customer_months(star).withColumn(
        "customer_type", F.when(F.col("m") == F.col("first_m"), F.lit("new")).otherwise(F.lit("returning"))
    )
    return cm.groupBy(
        (F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"), "customer_type"
    ).agg(F.count(F.lit(1)).alias("customers"), _sum("total_sales"))


def product_pareto_abc(star: Star) -> DataFrame:
    per_product = star.fact.groupBy("product_sk").agg(_sum()).join(
        star.products.select("product_sk", "product_id"), "product_sk"
    ).select("product_id", "total_sales")
    grand = per_product.agg(F.sum("total_sales")).first()[0]
    ranked = ordered_running(
        per_product, [F.col("total_sales").desc(), F.col("product_id").asc()], "total_sales", "position", "_cum"
    )
    if grand:
        share = F.col("_cum").cast("double") / F.lit(float(grand))
    else:
        share = F.lit(None).cast("double")
    ranked = ranked.withColumn("cumulative_share", share)
    cls = (
        F.when(F.col("cumulative_share").isNull(), "C")
        .when(F.col("cumulative_share") <= 0.8, "A")
        .when(F.col("cumulative_share") <= 0.95, "B")
        .otherwise("C")
    )
    return ranked.select("product_id", "total_sales", "position", "cumulative_share", cls.alias("abc_class"))


def sales_by_ship_mode(star: Star) -> DataFrame:
    """Revenue, orders and lines per ship mode through the ship-mode
    dimension; facts of orders without a ship mode form their own group.
    An order has one ship mode, so its distinct count per mode adds up."""
    per_mode = star.fact.groupBy("ship_mode_sk").agg(
        F.countDistinct("dd_order_id").alias("orders"), F.count(F.lit(1)).alias("items"), _sum()
    )
    out = per_mode.join(star.ship_modes, "ship_mode_sk", "left")
    return out.select(
        "ship_mode",
        "orders",
        "items",
        "total_sales",
        _ratio(F.col("total_sales"), F.sum("total_sales").over(Window.partitionBy())).alias("sales_share"),
    )
