"""Calendar functions: date parts, ISO weekday, integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` as an int; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_year(k: Column | str) -> Column:
    """Year of a ``yyyymmdd`` key, without a calendar lookup."""
    return (_col(k) / 10000).cast("int")


def key_month(k: Column | str) -> Column:
    return ((_col(k) / 100).cast("int") % 100).cast("int")


def key_to_date(k: Column | str) -> Column:
    k = _col(k)
    return F.make_date(key_year(k), key_month(k), k % 100)


def iso_weekday(d: Column | str) -> Column:
    """ISO day of week: Monday 1 to Sunday 7 (``dayofweek`` starts on Sunday)."""
    return (F.weekday(_col(d)) + 1).cast("int")


def is_weekend(d: Column | str) -> Column:
    return iso_weekday(d).isin(6, 7)
