"""Scalar cleaning functions.  All are built-in Spark expressions (JVM side,
whole-stage codegen); none is a Python UDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martloom.schema import MONEY

# ASCII whitespace removed from business ids: space, tab, LF, CR, VT, FF.
# No-break spaces and other Unicode spaces are kept on purpose.
ASCII_WHITESPACE = "[ \\t\\n\\r\\x0B\\f]"

# Field texts read as NULL in raw CSV files (the pandas default NA tokens).
NULL_TOKENS = [
    "", "NA", "N/A", "NULL", "null", "nan", "NaN", "-nan", "-NaN", "n/a",
    "#N/A", "#N/A N/A", "#NA", "None", "<NA>", "1.#IND", "1.#QNAN",
    "-1.#IND", "-1.#QNAN",
]

# Date layouts tried in order: ISO first, then month-first US dates whose
# month and day may or may not carry a leading zero.
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs and NBSP stay)."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Strip U+0020 at both ends; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def id_key(c: Column | str) -> Column:
    """Business-key form of an id: every ASCII whitespace character removed,
    anywhere in the value; case and other characters are kept."""
    return F.regexp_replace(_col(c), ASCII_WHITESPACE, "")


def null_token_to_null(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """A field exactly equal to one of ``tokens`` becomes NULL; other text is
    returned unchanged."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None)).otherwise(c)


def parse_date(c: Column | str, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Parse text with the first format that yields a real calendar day;
    anything else (junk, day-first dates, 30 February) becomes NULL."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def parse_money(c: Column | str) -> Column:
    """Text amount to ``decimal(14,2)``, rounded half away from zero.

    NULL when the text is not a decimal number or does not fit; callers use
    that to reject a whole file (see :mod:`martloom.sources.drops`)."""
    return _col(c).try_cast(MONEY)


def money_or_zero(c: Column | str) -> Column:
    """Line amount for an order item: the amount, or 0.00 when missing."""
    return F.coalesce(_col(c).cast(MONEY), F.lit(0).cast(MONEY))
