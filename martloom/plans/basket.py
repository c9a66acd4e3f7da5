"""Market-basket co-occurrence of product sub-categories.

Orders with the same set of sub-categories collapse into one weighted basket
before any pair is formed, so the work grows with the number of distinct baskets,
not with the number of orders or items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.plans.warehouse import Star
from martloom.session import materialize


def category_pair_affinity(star: Star) -> DataFrame:
    """Orders holding both sub-categories of each pair, with support and lift."""
    lines = star.fact.select("dd_order_id", "product_sk").join(star.products.select("product_sk", "sub_category"), "product_sk")
    # An order without any sub-category is an empty basket: it counts among the orders.
    per_order = lines.groupBy("dd_order_id").agg(F.array_sort(F.collect_set("sub_category")).alias("basket"))
    baskets = materialize(per_order.groupBy("basket").agg(F.count(F.lit(1)).alias("orders")), "baskets")
    n = F.lit(float(baskets.agg(F.sum("orders")).first()[0] or 0))

    each = baskets.select("basket", "orders", F.posexplode("basket").alias("at", "sub_category_a"))
    share = each.groupBy("sub_category_a").agg((F.sum("orders") / n).alias("share"))
    later = F.slice("basket", F.col("at") + 2, F.size("basket"))
    pairs = each.select("orders", "sub_category_a", F.explode(later).alias("sub_category_b"))
    together = pairs.groupBy("sub_category_a", "sub_category_b").agg(F.sum("orders").alias("orders_together"))

    share_b = share.select(F.col("sub_category_a").alias("sub_category_b"), F.col("share").alias("share_b"))
    support = F.col("orders_together") / n
    return together.join(share, "sub_category_a").join(share_b, "sub_category_b").select(
        "sub_category_a", "sub_category_b", "orders_together", support.alias("support"), (support / (F.col("share") * F.col("share_b"))).alias("lift")
    )
