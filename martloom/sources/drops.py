"""Raw CSV files and ZIP archives -> typed staged order lines.

Each file (or archive) is one input row.  Executors open archives and split
file text into records with ``mapInPandas`` and the standard ``csv`` module
(quoted fields, doubled quotes, line breaks inside quotes, LF or CRLF), and
bind fields to columns by header name.  Everything after that is Spark
expressions: NULL tokens, date formats, decimal amounts, and rejection of a
whole file whose amounts are not numbers.

A file cannot be split, so parallelism comes from the number of files; the
drops are spread so that each task holds about one file, and records leave
the tokenizer in bounded chunks.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.functions.clean import null_token_to_null, parse_date, parse_money
from martloom.schema import CSV_HEADERS, SOURCE_COLUMNS
from martloom.session import materialize, shuffle_partitions

_CHUNK = 50_000  # records per pandas frame leaving the tokenizer

# The tokenizer functions travel to executors by value, so Python workers do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_FIELDS = [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS]

RAW_CSV_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("record_no", T.LongType())] + RAW_FIELDS
)

RAW_ZIP_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("record_no", T.LongType()),
    ]
    + RAW_FIELDS
)


# The csv module refuses fields over 131,072 characters unless told otherwise.
_LONGEST_FIELD = 2**31 - 1


def _tokenize(text: str) -> Iterator[list[str | None]]:
    """Data records of one CSV text as lists aligned to ``SOURCE_COLUMNS``;
    columns whose header is absent are ``None``."""
    csv.field_size_limit(_LONGEST_FIELD)
    reader = csv.reader(io.StringIO(text, newline=""))
    header = next(reader, None)
    if header is None:
        return
    positions: dict[str, int] = {}
    for i, name in enumerate(header):
        col = CSV_HEADERS.get(name.replace("\ufeff", "").strip())
        if col is not None and col not in positions:
            positions[col] = i
    take = [positions.get(c) for c in SOURCE_COLUMNS]
    for rec in reader:
        if not rec:
            continue  # a blank line is not a record
        n = len(rec)
        yield [rec[i] if i is not None and i < n else None for i in take]


def _csv_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_name", "record_no", *SOURCE_COLUMNS]
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            rows: list[list] = []
            for no, rec in enumerate(_tokenize(content or ""), start=1):
                rows.append([name, no, *rec])
                if len(rows) >= _CHUNK:
                    yield pd.DataFrame(rows, columns=cols)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def _choose_member(archive: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    """Largest member whose name ends in ``.csv`` (any case); ties go to the
    smallest name.  Folder names are part of the member name."""
    members = [i for i in archive.infolist() if not i.is_dir() and i.filename.lower().endswith(".csv")]
    if not members:
        return None
    return min(members, key=lambda i: (-i.file_size, i.filename))


def _zip_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_name", "member_name", "error", "record_no", *SOURCE_COLUMNS]
    empty = [None] * len(SOURCE_COLUMNS)
    for batch in batches:
        for name, content in zip(batch["archive_name"], batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(bytes(content)))
                member = _choose_member(archive)
            except zipfile.BadZipFile as exc:
                yield pd.DataFrame([[name, None, f"not a zip archive: {exc}", None, *empty]], columns=cols)
                continue
            if member is None:
                yield pd.DataFrame([[name, None, "no .csv member", None, *empty]], columns=cols)
                continue
            try:
                text = archive.read(member).decode("utf-8")
            except UnicodeDecodeError as exc:
                yield pd.DataFrame([[name, member.filename, f"member is not UTF-8: {exc}", None, *empty]], columns=cols)
                continue
            except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError) as exc:  # damaged, cut short or locked
                yield pd.DataFrame([[name, member.filename, f"member cannot be read: {exc}", None, *empty]], columns=cols)
                continue
            rows: list[list] = []
            for no, rec in enumerate(_tokenize(text), start=1):
                rows.append([name, member.filename, None, no, *rec])
                if len(rows) >= _CHUNK:
                    yield pd.DataFrame(rows, columns=cols)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def _one_file_per_task(drops: DataFrame, key: str) -> DataFrame:
    """About one file per task, up to a few tasks per core; beyond that a
    task takes several files in turn (Arrow batches are capped by
    ``spark.sql.execution.arrow.maxBytesPerBatch``, so a task never holds
    many large files at once)."""
    spark = drops.sparkSession
    n = drops.select(key).count()
    cap = 4 * max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return drops.repartition(max(1, min(n, cap)), key)


def tokenize_csv_drops(drops: DataFrame) -> DataFrame:
    """``(file_name, content)`` rows -> one row of raw field texts per record."""
    spread = _one_file_per_task(drops.select("file_name", "content"), "file_name")
    return spread.mapInPandas(_csv_partition, RAW_CSV_SCHEMA)


def tokenize_zip_drops(drops: DataFrame) -> DataFrame:
    """``(archive_name, content)`` rows -> raw records of each archive's
    chosen CSV member; an archive without one yields a single error row."""
    spread = _one_file_per_task(drops.select("archive_name", "content"), "archive_name")
    return spread.mapInPandas(_zip_partition, RAW_ZIP_SCHEMA)


def type_records(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Raw field texts -> typed staged columns, plus ``_bad_sales`` (the raw
    amount text when it is present but not a decimal number) and ``_bad_dates``
    (how many of the two dates are present but could not be parsed)."""
    nt = {c: null_token_to_null(F.col(c)) for c in SOURCE_COLUMNS}
    sales = parse_money(nt["sales"])
    typed = [
        nt["row_id"].try_cast("bigint").alias("row_id"),
        nt["order_id"].alias("order_id"),
        parse_date(nt["order_date"]).alias("order_date"),
        parse_date(nt["ship_date"]).alias("ship_date"),
    ]
    typed += [nt[c].alias(c) for c in SOURCE_COLUMNS[4:17]]
    typed += [sales.alias("sales"), F.when(nt["sales"].isNotNull() & sales.isNull(), nt["sales"]).alias("_bad_sales")]
    bad_dates = [(nt[c].isNotNull() & parse_date(nt[c]).isNull()).cast("long") for c in ("order_date", "ship_date")]
    return raw.select(*keep, *typed, (bad_dates[0] + bad_dates[1]).alias("_bad_dates"))


def split_accepted(typed: DataFrame, unit: str) -> tuple[DataFrame, DataFrame]:
    """Accepted records, and one row per rejected ``unit`` (file or archive)
    with the reason.  The per-file verdict is a small aggregate joined back
    to the records."""
    verdict = typed.groupBy(unit).agg(F.min("_bad_sales").alias("_example"), F.count("_bad_sales").alias("_bad"))
    rejected = verdict.where(F.col("_bad") > 0).select(
        unit, F.concat(F.lit("Sales is not a number, e.g. "), F.col("_example")).alias("reason")
    )
    accepted = typed.join(rejected.select(unit), unit, "left_anti").drop("_bad_sales")
    return accepted, rejected


def parse_csv_drops(drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records, rejected files) of raw CSV drops."""
    # Written out so the Python tokenizer runs once for both the verdict and
    # the records.
    typed = materialize(type_records(tokenize_csv_drops(drops), ["file_name", "record_no"]), "csv-records")
    return split_accepted(typed, "file_name")


def parse_zip_drops(drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records, rejected archives) of ZIP drops."""
    raw = materialize(tokenize_zip_drops(drops), "zip-records")
    broken = raw.where(F.col("error").isNotNull()).select("archive_name", F.col("error").alias("reason"))
    typed = type_records(raw.where(F.col("error").isNull()), ["archive_name", "member_name", "record_no"])
    accepted, bad_sales = split_accepted(typed, "archive_name")
    return accepted, broken.unionByName(bad_sales)


def staging_report(accepted: DataFrame, rejected: DataFrame, sources: DataFrame, unit: str) -> DataFrame:
    """One row per file or archive: ``outcome`` (``staged`` or the reason against it), and for staged
    ones the number of records, of dates that could not be parsed, and the sum of sales."""
    totals = accepted.groupBy(unit).agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("_bad_dates").alias("unparsed_dates"), F.sum("sales").alias("sales_sum")
    )
    known = sources.select(unit).join(rejected.select(unit, "reason"), unit, "left").join(totals, unit, "left")
    staged = F.col("reason").isNull()
    return known.select(
        unit,
        F.coalesce("reason", F.lit("staged")).alias("outcome"),
        *[F.when(staged, F.coalesce(c, F.lit(0))).alias(c) for c in ("record_count", "unparsed_dates", "sales_sum")],
    )


def unparsed_dates(raw: DataFrame, unit: str = "file_name") -> DataFrame:
    """Per file and date column: values that are not NULL tokens yet parse
    to no date, with the smallest failing text as an example."""
    stacked = raw.selectExpr(unit, "stack(2, 'order_date', order_date, 'ship_date', ship_date) as (column_name, text)")
    text = null_token_to_null(F.col("text"))
    failed = stacked.where(text.isNotNull() & parse_date(text).isNull())
    return failed.groupBy(unit, "column_name").agg(
        F.count(F.lit(1)).alias("failed_count"), F.min("text").alias("example")
    )
