"""martloom: a Spark-native retail sales warehouse.

Raw order lines (staged tables, CSV drops, ZIP archives) are cleaned into
operational tables (customers, products, orders, order items), rebuilt into a
star schema (four dimensions and a sales fact) and answered with rollup, cube,
ranking, period-over-period and customer analytics.  Every step is a
``DataFrame -> DataFrame`` function that Spark plans and runs; the only Python
on executors is the CSV/ZIP tokenizer in :mod:`martloom.sources.drops`.
"""

__version__ = "0.1.0"
