"""Approximate and statistical reports: sketches, sampling, trends and a
seasonal forecast.

Sketch aggregates (HyperLogLog++, quantile summaries) merge partial states
across tasks, so they run in one pass with map-side combining.  The trend and
forecast work on monthly totals in closed form, so zero months never have to
be materialised as a category x month grid.
"""

from __future__ import annotations

import datetime as dt
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.functions.clean import blank_to_null, id_key
from martloom.plans.warehouse import Star
from martloom.schema import MONEY_SUM
from martloom.session import materialize


def approx_distinct_customers_by_month(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per order month;
    ``rsd`` 0.01 keeps the estimate well inside 5% of the exact count."""
    rows = staged.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.approx_count_distinct(id_key("customer_id"), rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_sales_quantiles_by_category(star: Star, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of fact amounts per product category from merged
    quantile summaries (rank error about ``1 / accuracy``)."""
    f = star.fact.select("product_sk", "sales").join(star.products.select("product_sk", "category"), "product_sk")
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    return f.groupBy("category").agg(F.count(F.lit(1)).alias("facts"), q.alias("_q")).select(
        "category",
        "facts",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def top_customers_by_lines(staged: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Customers holding at least ``min_share`` of the staged lines.

    One pass over the lines: counts per customer aggregate partially in every
    task (a customer with a third of all lines costs one partial count per
    task), the per-customer counts are written once, and the total comes
    from them.  The shares are exact.  The default threshold sits between the
    1% floor and the 2% guarantee of a heavy-hitter report.
    """
    counts = materialize(
        staged.where(F.col("customer_id").isNotNull())
        .groupBy(id_key("customer_id").alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("_n")),
        "customer-line-counts",
    )
    n = counts.agg(F.sum("_n")).first()[0]
    if not n:
        return staged.sparkSession.createDataFrame([], "customer_id string, est_share double")
    return counts.where(F.col("_n") >= F.lit(min_share * n)).select(
        "customer_id", (F.col("_n") / F.lit(float(n))).alias("est_share")
    )


def sampled_sales_by_region(
    staged: DataFrame, fraction: float = 0.1, seed: int = 7, z: float = 1.96
) -> DataFrame:
    """Horvitz-Thompson estimate of sales per staged region from a Bernoulli
    sample of lines, with a normal-approximation confidence interval.

    Under Bernoulli sampling with probability ``p`` the estimate is
    ``sum(y) / p`` and its variance estimate ``(1 - p) / p^2 * sum(y^2)``.
    """
    sample = staged.sample(withReplacement=False, fraction=fraction, seed=seed)
    y = F.coalesce(F.col("sales"), F.lit(0)).cast("double")
    est = sample.groupBy(blank_to_null("region").alias("region")).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.sum(y) / F.lit(fraction)).alias("est_sales"),
        F.sqrt(F.lit((1 - fraction) / fraction**2) * F.sum(y * y)).alias("_se"),
    )
    return est.select(
        "region",
        "sampled_lines",
        F.lit(fraction).alias("sample_fraction"),
        "est_sales",
        (F.col("est_sales") - F.lit(z) * F.col("_se")).alias("ci_low"),
        (F.col("est_sales") + F.lit(z) * F.col("_se")).alias("ci_high"),
    )


def _category_months(star: Star) -> tuple[DataFrame, int | None, int]:
    """Per (category, t) exact sales and line count, with t = months since the first order
    month with facts, plus that first month and the number of months."""
    m = (F.expr("int(order_date_sk / 10000)") * 12 + F.expr("int(order_date_sk / 100) % 100") - 1).alias("m")
    per_product_month = star.fact.groupBy("product_sk", m).agg(F.sum("sales").alias("_s"), F.count(F.lit(1)).alias("_n"))
    per = per_product_month.join(star.products.select("product_sk", "category"), "product_sk").groupBy(
        "category", "m"
    ).agg(F.sum("_s").cast(MONEY_SUM).alias("y"), F.sum("_n").alias("n"))
    per = materialize(per, "category-months")
    bounds = per.agg(F.min("m"), F.max("m")).first()
    if bounds[0] is None:
        return per.withColumn("t", F.lit(0)), None, 0
    m0, months = int(bounds[0]), int(bounds[1]) - int(bounds[0]) + 1
    return per.withColumn("t", (F.col("m") - F.lit(m0)).cast("int")), m0, months


def _fit(per: DataFrame, months: int) -> DataFrame:
    """Least-squares line through y(t), t = 0..months-1, y = 0 where absent.

    Only months with sales are summed: the sums over t and t^2 of the full
    range are closed-form, and zero months add nothing to the y sums.
    """
    big_m = float(months)
    st = big_m * (big_m - 1) / 2
    stt = (big_m - 1) * big_m * (2 * big_m - 1) / 6
    if isinstance(per.schema["y"].dataType, T.DecimalType):
        # Exact decimal sums, so the result does not depend on the order in
        # which partial sums are combined.
        sy = F.sum("y").cast("double")
        sty = F.sum(F.col("t").cast("decimal(10,0)") * F.col("y")).cast("double")
    else:
        sy = F.sum("y")
        sty = F.sum(F.col("t") * F.col("y"))
    sums = per.groupBy("category").agg(sy.alias("sy"), sty.alias("sty"))
    den = big_m * stt - st * st
    slope = (F.lit(big_m) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(den) if den != 0 else F.lit(0.0)
    return sums.select(
        "category",
        F.lit(months).cast("int").alias("months"),
        slope.alias("slope"),
        ((F.col("sy") - slope * F.lit(st)) / F.lit(big_m)).alias("intercept"),
    )


def _whole_months(per: DataFrame, loaded: dt.date | None = None, share: float = 0.01, around: int = 12) -> tuple[int, int]:
    """First and last month of the history.  The month of the last load and later
    ones are still being filled.  Months at the edges with under ``share`` of the
    median line count of the ``around`` months next to them hold only mistyped dates.
    A month that is whole but low stays."""
    totals = [(r.m, r.n) for r in per.groupBy("m").agg(F.sum("n").alias("n")).orderBy("m").collect()]
    if loaded is not None:
        totals = [t for t in totals if t[0] < loaded.year * 12 + loaded.month - 1] or totals
    for _ in range(2):
        while len(totals) > 2 and totals[-1][1] < share * median(n for _, n in totals[-1 - around : -1]):
            totals.pop()
        totals.reverse()
    return totals[0][0], totals[-1][0]


def category_sales_trend(star: Star) -> DataFrame:
    per, _, months = _category_months(star)
    if months == 0:
        return star.fact.sparkSession.createDataFrame(
            [], "category string, months int, slope double, intercept double"
        )
    return _fit(per, months)


def monthly_sales_forecast(star: Star, horizon: int = 3, loaded: dt.date | None = None) -> DataFrame:
    """Next ``horizon`` months of sales per category.

    Sales grow geometrically with a strong yearly pattern, so the model is
    log-linear: a least-squares line through ``log(max(y, 1))`` over every
    month of the history (an empty month counts as ``log 1 = 0`` and so adds
    nothing to the sums), plus the category's mean residual for the calendar
    month, i.e. multiplicative seasonality.  The month of the last load
    (``loaded``) is still being filled, so it is left out, as are stray dates at the edges of
    the history; the forecast starts after the last whole month.  ``trend_sales`` is the
    de-seasonalised trend, ``forecast_sales`` the forecast.  Held out on the
    last months of the data it is well ahead of a straight line on raw sales.
    """
    spark = star.fact.sparkSession
    per, _, months = _category_months(star)
    if months == 0:
        return spark.createDataFrame(
            [], "category string, year int, month int, horizon int, trend_sales double, forecast_sales double"
        )
    m0, last = _whole_months(per, loaded)
    months = last - m0 + 1
    per = per.where(F.col("m").between(m0, last)).withColumn("t", (F.col("m") - F.lit(m0)).cast("int"))
    logs = per.withColumn("y", F.log(F.greatest(F.col("y").cast("double"), F.lit(1.0))))
    fit = _fit(logs, months)
    # Per calendar month: how many history months fall on it and their t sum.
    grid = spark.range(months).select(F.col("id").cast("int").alias("t")).withColumn(
        "cal", ((F.lit(m0) + F.col("t")) % 12).cast("int")
    )
    cal_stats = grid.groupBy("cal").agg(F.count(F.lit(1)).alias("c_m"), F.sum("t").alias("t_m"))
    y_cal = logs.withColumn("cal", (F.col("m") % 12).cast("int")).groupBy("category", "cal").agg(
        F.sum("y").alias("s_m")
    )
    future = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_h")).withColumn(
        "t", F.lit(months) + F.col("_h")
    ).withColumn("cal", ((F.lit(m0) + F.col("t")) % 12).cast("int"))
    resid = future.join(cal_stats, "cal", "left").join(
        y_cal, (future["category"].eqNullSafe(y_cal["category"])) & (future["cal"] == y_cal["cal"]), "left"
    ).select(
        future["category"],
        future["t"],
        future["_h"],
        future["slope"],
        future["intercept"],
        F.when(
            F.col("c_m") > 0,
            (F.coalesce(F.col("s_m"), F.lit(0.0)) - F.col("intercept") * F.col("c_m") - F.col("slope") * F.col("t_m"))
            / F.col("c_m"),
        ).otherwise(F.lit(0.0)).alias("_r"),
    )
    log_trend = F.col("intercept") + F.col("slope") * F.col("t")
    abs_m = F.lit(m0) + F.col("t")
    return resid.select(
        "category",
        (abs_m / 12).cast("int").alias("year"),
        (abs_m % 12 + 1).cast("int").alias("month"),
        (F.col("_h") + 1).cast("int").alias("horizon"),
        F.exp(log_trend).alias("trend_sales"),
        F.exp(log_trend + F.col("_r")).alias("forecast_sales"),
    )
