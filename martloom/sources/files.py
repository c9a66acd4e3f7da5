"""CSV files and ZIP archives on storage, read as drops.

Each file becomes one ``(name, arrived_at, content)`` row, read in parallel by
Spark's own text and binary-file sources, and then goes through the same
parser as drops delivered in a table (:mod:`martloom.sources.drops`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.sources.drops import parse_csv_drops, parse_zip_drops


def csv_files(spark: SparkSession, path: str) -> DataFrame:
    """CSV files under ``path`` (a folder or glob) as ``(file_name,
    arrived_at, content)``; each file is read whole and decoded as UTF-8."""
    return spark.read.format("binaryFile").load(path).select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.decode("content", "UTF-8").alias("content"),
    )


def zip_files(spark: SparkSession, path: str) -> DataFrame:
    """ZIP archives under ``path`` as ``(archive_name, arrived_at, content)``."""
    return spark.read.format("binaryFile").load(path).select(
        F.col("path").alias("archive_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        "content",
    )


def read_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed records of the CSV files under ``path`` (columns bound by header
    name) and the rejected files with their reason."""
    return parse_csv_drops(csv_files(spark, path))


def read_zipped_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed records of each archive's chosen CSV member, and rejected
    archives."""
    return parse_zip_drops(zip_files(spark, path))
