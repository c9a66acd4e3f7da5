"""Table specs: column names, types and keys of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 source columns of a staged order line, in file order.
SOURCE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales",
]

# Display headers of the source CSV files, mapped to staged column names.
CSV_HEADERS = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "Country": "country",
    "City": "city",
    "State": "state",
    "Postal Code": "postal_code",
    "Region": "region",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales",
}

MONEY = T.DecimalType(14, 2)
MONEY_SUM = T.DecimalType(24, 2)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS[5:17]]
    + [
        T.StructField("sales", MONEY),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CUSTOMER_ATTRS = ["customer_name", "segment", "country", "city", "state", "postal_code", "region"]
PRODUCT_ATTRS = ["product_name", "category", "sub_category"]

CUSTOMERS = ["customer_key", "customer_id", *CUSTOMER_ATTRS]
PRODUCTS = ["product_key", "product_id", *PRODUCT_ATTRS]
ORDERS = ["order_key", "order_id", "customer_key", "order_date", "ship_date", "ship_mode"]
ORDER_ITEMS = ["item_key", "order_key", "product_key", "quantity", "unit_price", "line_total"]

DIM_CUSTOMER = ["customer_sk", "customer_id", *CUSTOMER_ATTRS]
DIM_PRODUCT = ["product_sk", "product_id", *PRODUCT_ATTRS]
DIM_DATE = ["date_sk", "full_date", "year", "quarter", "month", "day", "day_of_week", "is_weekend"]
DIM_SHIP_MODE = ["ship_mode_sk", "ship_mode"]
FACT_SALES = [
    "fact_id", "customer_sk", "product_sk", "order_date_sk", "ship_date_sk",
    "ship_mode_sk", "dd_order_id", "sales",
]

# Declared integrity rules: not-null columns, unique keys and foreign keys.
OPERATIONAL_RULES = {
    "customers": {"not_null": ["customer_key", "customer_id"], "unique": ["customer_key", "customer_id"]},
    "products": {"not_null": ["product_key", "product_id"], "unique": ["product_key", "product_id"]},
    "orders": {
        "not_null": ["order_key", "order_id", "customer_key", "order_date"],
        "unique": ["order_key", "order_id"],
        "foreign": [("customer_key", "customers", "customer_key")],
    },
    "order_items": {
        "not_null": ["item_key", "order_key", "product_key", "quantity", "unit_price"],
        "unique": ["item_key"],
        "foreign": [("order_key", "orders", "order_key"), ("product_key", "products", "product_key")],
    },
}

STAR_RULES = {
    "dim_customer": {"not_null": ["customer_sk", "customer_id"], "unique": ["customer_sk", "customer_id"]},
    "dim_product": {"not_null": ["product_sk", "product_id"], "unique": ["product_sk", "product_id"]},
    "dim_date": {"not_null": DIM_DATE, "unique": ["date_sk", "full_date"]},
    "dim_ship_mode": {"not_null": DIM_SHIP_MODE, "unique": ["ship_mode_sk", "ship_mode"]},
    "fact_sales": {
        "not_null": ["fact_id", "customer_sk", "product_sk", "order_date_sk", "sales"],
        "unique": ["fact_id"],
        "foreign": [
            ("customer_sk", "dim_customer", "customer_sk"),
            ("product_sk", "dim_product", "product_sk"),
            ("order_date_sk", "dim_date", "date_sk"),
            ("ship_date_sk", "dim_date", "date_sk"),
            ("ship_mode_sk", "dim_ship_mode", "ship_mode_sk"),
        ],
    },
}
