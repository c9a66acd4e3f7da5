"""Column-level helpers for staged data: header renames, required columns,
defaults for omitted columns, stored computed columns, and report order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``; absent ones are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def require_not_null(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Keep rows whose listed columns or expressions are all non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) if isinstance(c, str) else c).isNotNull()
    return df.where(cond)


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add columns the input omits, with their default; columns that are
    present keep their values, NULLs included."""
    missing = {k: v for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def with_generated(df: DataFrame, generated: Mapping[str, Column]) -> DataFrame:
    """(Re)compute stored columns from their expressions before a write."""
    return df.withColumns(dict(generated))


def report_order(df: DataFrame, keys: Sequence[str], descending: Sequence[str] = ()) -> DataFrame:
    """Sort a (small) report: ascending keys put NULLs last, so a subtotal
    follows its detail rows; descending keys put NULLs first."""
    order = [F.col(k).desc_nulls_first() if k in descending else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)
