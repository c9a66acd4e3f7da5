"""The staging table: staged order lines appended one file (or archive) at a
time, each as its own load batch, never twice.

Appends go through a :class:`CommitLog` whose tags are the source names, so
a restarted ingest skips every file that was already committed and rejected
files are kept in a quarantine log with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.operators.keys import assign_dense_keys
from martloom.schema import MONEY_SUM, SOURCE_COLUMNS, STAGED_SCHEMA
from martloom.session import materialize
from martloom.sources.tables import CommitLog, _exists

STAGING_SCHEMA = T.StructType(
    list(STAGED_SCHEMA.fields)
    + [
        T.StructField("source_name", T.StringType()),
        T.StructField("source_member", T.StringType()),
        T.StructField("record_no", T.LongType()),
    ]
)

# Loads are folded into one commit once this many have accumulated.
COMPACT_AFTER = 32

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("quarantined_at", T.TimestampNTZType()),
    ]
)


# What became of each source; the counts are null unless it was staged.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("unparsed_dates", T.LongType()),
        T.StructField("sales_sum", MONEY_SUM),
    ]
)


class StagingArea:
    """Staged lines loaded from drops, next to an existing staged table."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines = CommitLog(spark, f"{root}/lines", STAGING_SCHEMA)
        self.quarantine = CommitLog(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
        self.reports = CommitLog(spark, f"{root}/reports", REPORT_SCHEMA)
        self.base = base
        self._base_last: int | None = None

    def _last_batch(self) -> int:
        """Largest batch id in use: the base table's (scanned once per staging
        area) or one handed out by an earlier load (a small side table)."""
        if self._base_last is None:
            row = self.base.agg(F.max("batch_id")).first() if self.base is not None else None
            self._base_last = int(row[0]) if row and row[0] is not None else -1
        issued = self.spark.read.schema("batch_id long").parquet(f"{self.root}/batch_ids") if _exists(
            self.spark, f"{self.root}/batch_ids"
        ) else None
        last = self._base_last
        if issued is not None:
            row = issued.agg(F.max("batch_id")).first()
            if row and row[0] is not None:
                last = max(last, int(row[0]))
        return last

    def staged(self) -> DataFrame:
        """Every staged line: the base table plus committed loads."""
        loaded = self.lines.read().select(*STAGED_SCHEMA.fieldNames())
        if self.base is None:
            return loaded
        return self.base.select(*STAGED_SCHEMA.fieldNames()).unionByName(loaded)

    def _done(self) -> DataFrame:
        return self.lines.committed_tags().unionByName(self.quarantine.committed_tags())

    def new_sources(self, sources: DataFrame, unit: str) -> DataFrame:
        """Rows of ``sources`` that are neither staged nor quarantined yet."""
        return sources.join(self._done().select(F.col("tag").alias(unit)), unit, "left_anti")

    def report_on(self, sources: DataFrame, unit: str) -> DataFrame:
        """The reports on these sources, as far as they were staged or quarantined."""
        done = self.reports.read().join(self._done().select(F.col("tag").alias("source_name")), "source_name", "left_semi")
        return done.join(sources.select(F.col(unit).alias("source_name")), "source_name", "left_semi").withColumnRenamed("source_name", unit)

    def stage(
        self,
        accepted: DataFrame,
        rejected: DataFrame,
        sources: DataFrame,
        unit: str,
        load_time: Column,
        report: DataFrame | None = None,
    ) -> int:
        """Append accepted records of sources not seen before, one new batch
        id per source in ``(arrived_at, name)`` order after the largest staged
        batch id; quarantine rejected sources.  ``report`` has a row per source
        (see :data:`REPORT_SCHEMA`).  Returns the number of sources staged."""
        done = self._done()
        fresh_sources = sources.select(F.col(unit).alias("source_name"), "arrived_at").join(
            done, F.col("source_name") == F.col("tag"), "left_anti"
        )
        bad = rejected.select(F.col(unit).alias("source_name"), "reason")
        # Fixed before the ledgers change, which both depend on.
        bad_fresh = materialize(bad.join(fresh_sources.select("source_name"), "source_name", "left_semi"), "rejected")
        good_sources = fresh_sources.join(bad.select("source_name"), "source_name", "left_anti")
        first_seen = good_sources.groupBy("source_name").agg(F.min("arrived_at").alias("arrived_at"))
        order = [F.col("arrived_at").asc_nulls_last(), F.col("source_name")]
        batches = materialize(assign_dense_keys(first_seen, order, "batch_id", start_after=self._last_batch()), "batches")
        if report is not None:
            # Before the sources are marked as done, so that none is left without its report.
            told = self.reports.committed_tags().select(F.col("tag").alias("source_name"))
            news = materialize(report.withColumnRenamed(unit, "source_name").join(told, "source_name", "left_anti"), "reports")
            if not news.isEmpty():
                self.reports.append(news, news.select(F.col("source_name").alias("tag")))
        if not bad_fresh.isEmpty():
            self.quarantine.append(
                bad_fresh.select("source_name", "reason", load_time.alias("quarantined_at")),
                bad_fresh.select(F.col("source_name").alias("tag")).distinct(),
            )
        staged = batches.count()
        if not staged:
            return 0
        # The last id is recorded before the lines are committed: a stop in
        # between leaves unused ids behind, never a reused one.
        batches.agg(F.max("batch_id").alias("batch_id")).write.mode("append").parquet(f"{self.root}/batch_ids")
        member = F.col("member_name") if "member_name" in accepted.columns else F.lit(None).cast("string")
        rows = accepted.withColumnRenamed(unit, "source_name").join(batches.select("source_name", "batch_id"), "source_name").select(
            *SOURCE_COLUMNS,
            "batch_id",
            load_time.alias("loaded_at"),
            "source_name",
            member.alias("source_member"),
            "record_no",
        )
        self.lines.append(rows, batches.select(F.col("source_name").alias("tag")))
        self.lines.compact_tiers(COMPACT_AFTER)
        return staged
