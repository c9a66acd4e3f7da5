"""Array columns: values bound to a name, and running sums of long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums made in one block.  Appending to an array copies it, so only short ones grow.
BLOCK = 128


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _sums(numbers: Column) -> Column:
    """0 and the sums of the first 1, 2, ... numbers, for a short array."""
    return F.aggregate(numbers, F.array(F.lit(0).cast("long")), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))


def running_sums(numbers: Column) -> Column:
    """Sums of the first 1, 2, ... numbers of an array of non-null integers."""

    def whole(xs: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(xs) + 1, F.lit(BLOCK)), lambda at: at <= F.size(xs))
        blocks = F.transform(starts, lambda at: _sums(F.slice(xs, at, BLOCK)))
        return bind(blocks, joined)

    def joined(blocks: Column) -> Column:
        before = F.slice(_sums(F.transform(blocks, lambda b: F.element_at(b, -1))), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda b, o: F.transform(F.slice(b, 2, BLOCK), lambda s: s + o)))

    return bind(numbers, whole)
