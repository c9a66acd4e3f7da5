"""A landing folder: CSV files and ZIP archives of any condition -> typed records and
one report per file.

A faulty file never stops the others.  Each file is read in one task, which tells what
is wrong with it or yields its records; amounts and dates are judged in Spark.
"""

from __future__ import annotations

import csv
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.schema import CSV_HEADERS, MONEY_SUM, SOURCE_COLUMNS
from martloom.session import materialize
from martloom.sources.staging import StagingArea
from martloom.sources.drops import _CHUNK, _LONGEST_FIELD, RAW_FIELDS, _choose_member, _one_file_per_task, type_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What can be wrong with a file, in the order in which it is looked for.
DAMAGED_ARCHIVE, NO_CSV_MEMBER, NOT_UTF8, NO_HEADER, BROKEN_CSV, BAD_AMOUNT = (
    "damaged_archive", "no_csv_member", "not_utf8", "no_header", "broken_csv", "bad_amount",
)
STAGED = "staged"

_RAW = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("member_name", T.StringType()), T.StructField("fault", T.StringType())]
    + [T.StructField("record_no", T.LongType())]
    + RAW_FIELDS
)
_UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, RuntimeError, OSError, ValueError)


class FaultyFile(Exception):
    """A file that cannot be staged; the message is its outcome."""


def _file_text(path: str, content: bytes) -> tuple[str | None, str]:
    """The CSV text of a file, and its member's name if it is an archive."""
    member = None
    if path.lower().endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            chosen = _choose_member(archive)
            if chosen is not None:
                member, content = chosen.filename, archive.read(chosen)
        except _UNREADABLE as exc:
            raise FaultyFile(DAMAGED_ARCHIVE) from exc
        if chosen is None:
            raise FaultyFile(NO_CSV_MEMBER)
    try:
        return member, content.decode("utf-8-sig")
    except UnicodeDecodeError as exc:
        raise FaultyFile(NOT_UTF8) from exc


def read_records(text: str) -> Iterator[list[str | None]]:
    """Data records aligned to ``SOURCE_COLUMNS``; absent columns and missing last fields are None.

    Raises :class:`FaultyFile` at the first record with more fields than the header, and at
    the end if a quote was never closed."""
    csv.field_size_limit(_LONGEST_FIELD)
    end = ["end", "end"]

    def lines() -> Iterator[str]:
        yield from io.StringIO(text, newline="")
        # Read as a record of its own, unless a quote is still open: then it is one field.
        yield ",".join(end)

    records = (r for r in csv.reader(lines()) if r)
    header, last = next(records), next(records, None)
    if last is None and header == end:
        raise FaultyFile(NO_HEADER)
    positions: dict[str, int] = {}
    for i, name in enumerate(header):
        positions.setdefault(CSV_HEADERS.get(name.strip(), ""), i)
    take = [positions.get(c) for c in SOURCE_COLUMNS]
    for following in records:
        if len(last) > len(header):
            raise FaultyFile(BROKEN_CSV)
        yield [last[i] if i is not None and i < len(last) else None for i in take]
        last = following
    if last != end:
        raise FaultyFile(BROKEN_CSV)


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["path", "member_name", "fault", "record_no", *SOURCE_COLUMNS]
    nothing = [None] * len(SOURCE_COLUMNS)
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows: list[list] = []
            member, fault = None, None
            try:
                member, text = _file_text(path, bytes(content))
                for no, record in enumerate(read_records(text), start=1):
                    rows.append([path, member, None, no, *record])
                    if len(rows) >= _CHUNK:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
            except FaultyFile as exc:
                fault = str(exc)
            except csv.Error:
                fault = BROKEN_CSV
            # One row without a number closes each file and tells its fault.
            yield pd.DataFrame([*rows, [path, member, fault, None, *nothing]], columns=names)


def parse_landing_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(path, content)`` rows -> the typed records of sound files, and a report with one row per file:
    ``outcome``, and for staged files ``record_count``, ``unparsed_dates`` and ``sales_sum``."""
    spread = _one_file_per_task(files.select("path", "content"), "path")
    raw = spread.mapInPandas(_read_files, _RAW)
    typed = materialize(type_records(raw, ["path", "member_name", "fault", "record_no"]), "landed-records")
    totals = typed.groupBy("path").agg(
        F.max("fault").alias("fault"),
        F.count("_bad_sales").alias("bad"),
        F.count("record_no").alias("record_count"),
        F.sum("_bad_dates").alias("unparsed_dates"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM).alias("sales_sum"),
    )
    outcome = F.coalesce("fault", F.when(F.col("bad") > 0, BAD_AMOUNT), F.lit(STAGED))
    staged = F.col("outcome") == STAGED
    report = totals.withColumn("outcome", outcome).select(
        "path", "outcome", *[F.when(staged, F.col(c)).alias(c) for c in ("record_count", "unparsed_dates", "sales_sum")]
    )
    report = materialize(report, "landing-report")
    sound = report.where(staged).select("path")
    records = typed.where(F.col("record_no").isNotNull()).join(sound, "path", "left_semi").drop("fault", "_bad_dates", "_bad_sales")
    return records, report


def stage_landing_files(area: StagingArea, files: DataFrame, load_time: Column) -> None:
    """Stage the sound ones among ``(path, landed_at, content)`` rows and quarantine the others, each once."""
    new = area.new_sources(files, "path")
    if new.select("path").isEmpty():
        return
    records, report = parse_landing_files(new)
    faulty = report.where(F.col("outcome") != STAGED).select("path", F.col("outcome").alias("reason"))
    area.stage(records, faulty, new.select("path", F.col("landed_at").alias("arrived_at")), "path", load_time, report)
