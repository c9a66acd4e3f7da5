"""Integrity checks (not-null, unique, foreign key) and row-count audits.

Each check is an aggregate that returns one small row per rule, so a whole
layer is validated with a handful of jobs and nothing but counts reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.operators.keys import orphans


def null_violations(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there, plus a ``rows``
    row with the table's row count, all from one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(["'rows', `__rows`"] + [f"'not_null:{c}', `{c}`" for c in cols])
    return counts.selectExpr(f"stack({len(cols) + 1}, {stacked}) as (rule, violations)").select(
        F.lit(table_name).alias("table_name"), "rule", F.col("violations").cast("long")
    )


# Neighbouring whole numbers whose rows are counted side by side; a power of two.
NEIGHBOURS = 8


def _rows_per_value(df: DataFrame, col: str) -> tuple[DataFrame, list[str]]:
    """How many rows hold each non-null value of ``col``, and the columns with these counts.

    Whole numbers are counted ``NEIGHBOURS`` to a row: surrogate keys follow each other, so
    far fewer rows are shuffled than keys."""
    df = df.where(F.col(col).isNotNull())
    if not isinstance(df.schema[col].dataType, T.IntegralType):
        return df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")), ["_n"]
    number = F.col(col).cast("long")
    place, names = number.bitwiseAND(F.lit(NEIGHBOURS - 1)), [f"_n{i}" for i in range(NEIGHBOURS)]
    block = F.shiftright(number, NEIGHBOURS.bit_length() - 1).alias("_block")
    return df.groupBy(block).agg(*[F.count_if(place == i).alias(n) for i, n in enumerate(names)]), names


def duplicate_rows(df: DataFrame, table_name: str, col: str) -> DataFrame:
    """Rows whose non-null ``col`` value occurs more than once (each such
    row counts)."""
    counts, names = _rows_per_value(df, col)
    repeated = sum((F.when(F.col(n) > 1, F.col(n)).otherwise(0) for n in names), F.lit(0))
    dup = counts.agg(F.coalesce(F.sum(repeated), F.lit(0)).cast("long").alias("violations"))
    return dup.select(F.lit(table_name).alias("table_name"), F.lit(f"unique:{col}").alias("rule"), "violations")


def orphan_rows(child: DataFrame, table_name: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Rows whose non-null ``fk`` has no parent row.  Rows are counted per key
    first, so a key that many rows share meets the parents once."""
    per_key = child.groupBy(fk).agg(F.count(F.lit(1)).alias("_rows"))
    n = orphans(per_key, fk, parent, pk).agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations"))
    return n.select(F.lit(table_name).alias("table_name"), F.lit(f"foreign_key:{fk}").alias("rule"), "violations")


def rule_violations(tables: Mapping[str, DataFrame], rules: Mapping[str, dict]) -> DataFrame:
    """Violations of every declared rule, rules without violations included;
    tables with not-null rules also report their row count under ``rows``.

    ``rules`` maps a table name to ``{"not_null": [...], "unique": [...],
    "foreign": [(fk, parent_table, pk), ...]}``.
    """
    parts: list[DataFrame] = []
    for name, spec in rules.items():
        df = tables[name]
        if spec.get("not_null"):
            parts.append(null_violations(df, name, list(spec["not_null"])))
        for col in spec.get("unique", []):
            parts.append(duplicate_rows(df, name, col))
        for fk, parent, pk in spec.get("foreign", []):
            parts.append(orphan_rows(df, name, fk, tables[parent], pk))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class IntegrityError(Exception):
    """A load broke a declared rule; nothing was published."""


def assert_no_violations(violations: DataFrame, allow: tuple[str, ...] = ()) -> list[tuple[str, str, int]]:
    """Fail when a rule (other than those whose kind is in ``allow``) has
    violations.  Returns every rule's count (one small row per rule) and the
    ``rows`` counts."""
    rows = [(r.table_name, r.rule, int(r.violations)) for r in violations.collect()]
    bad = [r for r in rows if r[1] != "rows" and r[2] > 0 and r[1].split(":")[0] not in allow]
    if bad:
        raise IntegrityError("; ".join(f"{t} {rule}: {n}" for t, rule, n in bad))
    return rows


def counts_of(checked: list[tuple[str, str, int]]) -> dict[str, int]:
    """Row counts reported alongside the rule checks."""
    return {t: n for t, rule, n in checked if rule == "rows"}
