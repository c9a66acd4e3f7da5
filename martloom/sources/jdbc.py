"""Relational database export and partitioned read-back over JDBC.

Writes go through Spark's JDBC sink with multi-row batches, one connection per
task; reads split a numeric key range into ``num_partitions`` parallel range
scans, so no single connection streams a whole table.  The database and its
driver are the caller's: nothing here starts one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 10_000  # rows per INSERT batch


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    num_partitions: int | None = None,
    mode: str = "append",
) -> None:
    """Append (or overwrite) ``df`` into ``table``; ``num_partitions`` caps
    the number of concurrent connections."""
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=dict(properties or {}))


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` as ``num_partitions`` range scans over ``split_column``
    (a numeric surrogate key).  The bounds come from one ``min``/``max``
    query run by the database."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


STAR_SPLIT_COLUMNS = {
    "dim_customer": "customer_sk",
    "dim_product": "product_sk",
    "dim_date": "date_sk",
    "dim_ship_mode": "ship_mode_sk",
    "fact_sales": "fact_id",
    "customers": "customer_key",
    "products": "product_key",
    "orders": "order_key",
    "order_items": "item_key",
}


def export_tables(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None) -> None:
    """Write each named table (star or operational) to the database."""
    for name, df in tables.items():
        write_table(df, url, name, properties)
