"""Table storage on Parquet: versioned table sets and append-only commit logs.

Parquet files cannot be updated in place and a directory overwrite is not
atomic, so both stores write new data to a fresh folder first and make it
visible afterwards by appending one row to a small ledger table.  Readers only
follow the ledger, so they see a whole version (or a whole append) or none of
it.  A writer that stops half way leaves an unreferenced folder behind; a
restart simply writes a new one.  Both assume a single writer per store.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("tag", T.StringType()),
    ]
)

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


_LEASE_SCHEMA = "reader string, version string, change int"


def _new_id() -> str:
    # Sorts by creation time; the random suffix keeps concurrent ids apart.
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _delete(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _now_row():
    import datetime as _dt

    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class VersionedTables:
    """A set of tables replaced together, all or nothing.

    ``write`` puts every table of a new version under ``root/v=<id>/``;
    ``publish`` appends the version's row counts to ``root/_published``.
    ``read`` resolves the newest published version.

    :meth:`remove_unused` deletes versions that this object wrote itself, once a
    newer one is published and no reader holds them (:meth:`hold`).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def write(self, tables: Mapping[str, DataFrame], version: str | None = None) -> str:
        """Write every table of a version; independent tables are written by
        concurrent Spark jobs so small ones do not wait for large ones."""
        if version is None:
            version = _new_id()
            self._made.add(version)
        items = list(tables.items())
        if len(items) == 1:
            name, df = items[0]
            df.write.mode("errorifexists").parquet(self.path(name, version))
            return version
        with ThreadPoolExecutor(max_workers=len(items)) as pool:
            futures = [
                pool.submit(lambda n, d: d.write.mode("errorifexists").parquet(self.path(n, version)), name, df)
                for name, df in items
            ]
            for f in futures:
                f.result()
        return version

    def path(self, name: str, version: str) -> str:
        return f"{self.root}/v={version}/{name}"

    def publish(
        self, version: str, counts: Mapping[str, int], tag: str | None = None, covers: Sequence[str] = ()
    ) -> None:
        """Make ``version`` the newest; ``tag`` names the input it covers
        (a stream epoch, a batch) so a replay can be recognised, and
        ``covers`` adds one ledger row per further input tag, in the same
        append."""
        now = _now_row()
        rows = [(version, name, int(n), now, tag) for name, n in counts.items()]
        rows += [(version, "covers", 0, now, t) for t in covers]
        self.spark.createDataFrame(rows, _PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_published"
        )

    def published(self) -> DataFrame:
        if not _exists(self.spark, f"{self.root}/_published"):
            return self.spark.createDataFrame([], _PUBLISHED_SCHEMA)
        return self.spark.read.schema(_PUBLISHED_SCHEMA).parquet(f"{self.root}/_published")

    def has_tag(self, tag: str) -> bool:
        return self.published().where(F.col("tag") == tag).limit(1).count() > 0

    def latest(self) -> str | None:
        row = self.published().agg(F.max("version")).first()
        return row[0] if row else None

    def version_for(self, tag: str) -> str | None:
        """The newest version published under ``tag``."""
        return self.published().where(F.col("tag") == tag).agg(F.max("version")).first()[0]

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise LookupError(f"no published version under {self.root}")
        return self.spark.read.parquet(self.path(name, version))

    def read_or_empty(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The latest published ``name``, or an empty frame of ``schema``
        when nothing has been published yet (a stream with no input)."""
        if self.latest() is None:
            return self.spark.createDataFrame([], schema)
        return self.read(name)

    @contextmanager
    def hold(self, version: str | None = None) -> Iterator[str]:
        """Keep a version (by default the newest) from being removed while it is read,
        by this application or another."""
        version, reader = version or self.latest(), uuid.uuid4().hex
        self._lease(reader, version, 1)
        try:
            yield version
        finally:
            self._lease(reader, version, -1)

    def _lease(self, reader: str, version: str, change: int) -> None:
        row = self.spark.createDataFrame([(reader, version, change)], _LEASE_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_readers")

    def _held(self) -> set[str]:
        """Versions that some reader holds (one small row per open reader reaches the driver)."""
        if not _exists(self.spark, f"{self.root}/_readers"):
            return set()
        leases = self.spark.read.schema(_LEASE_SCHEMA).parquet(f"{self.root}/_readers")
        return {r.version for r in leases.groupBy("reader", "version").agg(F.sum("change").alias("n")).where("n > 0").collect()}

    def in_use(self, version: str) -> set[str]:
        """The versions whose files a reader of ``version`` needs."""
        return {version}

    def remove_unused(self) -> list[str]:
        """Delete the versions written by this object that no reader can still use: those older
        than the newest published one, unless they are held.  Returns them."""
        newest = self.latest()
        if newest is None:
            return []
        used = set().union(*[self.in_use(v) for v in {newest, *self._held()}])
        gone = sorted(v for v in self._made if v < newest and v not in used)
        for v in gone:
            _delete(self.spark, f"{self.root}/v={v}")
            self._made.discard(v)
        return gone

    def counts(self, version: str | None = None) -> DataFrame:
        version = version or self.latest()
        return (
            self.published()
            .where((F.col("version") == version) & (F.col("table_name") != "covers"))
            .select("table_name", "row_count")
        )


class CommitLog:
    """An append-only table with idempotent appends.

    Each append writes its rows under ``root/data/commit_id=<id>`` and then
    records ``(commit_id, tag)`` in ``root/_commits``.  A tag (a file name, a
    stream epoch, a batch id) that is already committed is skipped, so a
    restarted job never appends the same input twice.  :meth:`compact`
    folds many small commits into one, tier by tier.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by or [])
        self._made: set[str] = set()

    def commits(self) -> DataFrame:
        if not _exists(self.spark, f"{self.root}/_commits"):
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)
        return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")

    def committed_tags(self) -> DataFrame:
        return self.commits().select("tag").distinct()

    def has(self, tag: str) -> bool:
        return self.commits().where(F.col("tag") == tag).limit(1).count() > 0

    def append(self, df: DataFrame, tags: list[str] | DataFrame, tier: int = 0) -> str:
        """Write ``df`` as one commit covering ``tags``, a list or a frame with a ``tag`` column."""
        commit_id = f"c{_new_id()}" + (f"-t{tier}" if tier else "")
        self._made.add(commit_id)
        out = df.select(*[f.name for f in self.schema.fields])
        if self.partition_by:
            # One task per partition value, so each commit adds one file per
            # value rather than one per task and value.
            out = out.repartition(*self.partition_by)
        writer = out.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/data/commit_id={commit_id}")
        if not isinstance(tags, DataFrame):
            tags = self.spark.createDataFrame([(t,) for t in tags], "tag string")
        ledger = tags.select(F.lit(commit_id).alias("commit_id"), "tag", F.lit(_now_row()).cast("timestamp_ntz").alias("committed_at"))
        ledger.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return commit_id

    _RETIRE = "retire:"

    def live_commits(self) -> list[str]:
        """Commits whose data is current: every commit not retired by a later
        compaction (one small row per commit reaches the driver)."""
        commits = self.commits()
        gone = commits.where(F.col("tag").startswith(self._RETIRE)).select(F.substring("tag", len(self._RETIRE) + 1, 1000).alias("commit_id"))
        return sorted(r.commit_id for r in commits.select("commit_id").distinct().join(gone, "commit_id", "left_anti").collect())

    @staticmethod
    def _tier(commit_id: str) -> int:
        return int(commit_id.partition("-t")[2] or 0)

    def compact(self, min_commits: int = 2) -> str | None:
        """Rewrite the live commits as one.  The new commit's ledger rows
        retire the old ones in the same append, so readers switch in one
        step; the old commits' tags stay in the ledger, so inputs already
        appended are still recognised."""
        live = self.live_commits()
        return self._merge(live, max(map(self._tier, live), default=0)) if len(live) >= min_commits else None

    def _merge(self, commits: list[str], tier: int) -> str:
        return self.append(self._read(commits), [self._RETIRE + c for c in commits], tier)

    def compact_tiers(self, per_tier: int) -> int:
        """Merge the live commits of a tier into one of the next tier, wherever a tier holds
        ``per_tier`` or more.  A row is so rewritten once per tier, a logarithmic number
        of times.  Returns the number of merges."""
        merges, tier, live = 0, 0, self.live_commits()
        while tier <= max(map(self._tier, live), default=-1):
            small = [c for c in live if self._tier(c) == tier]
            tier += 1
            if len(small) >= per_tier:
                live = [c for c in live if c not in small] + [self._merge(small, tier)]
                merges += 1
        return merges

    def remove_retired(self) -> int:
        """Delete the files of merged commits that this object wrote itself.  Frames read
        before the merge stop working, so call it when none is in use."""
        gone = self._made - set(self.live_commits())
        for c in gone:
            _delete(self.spark, f"{self.root}/data/commit_id={c}")
        self._made -= gone
        return len(gone)

    def read(self) -> DataFrame:
        return self._read(self.live_commits())

    def _read(self, ids: list[str]) -> DataFrame:
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/data/commit_id={i}" for i in ids]
        if self.partition_by:
            # Partition columns come from the folder names: the commit and
            # the value folders below it.
            data = [f for f in self.schema.fields if f.name not in self.partition_by]
            parts = [f for f in self.schema.fields if f.name in self.partition_by]
            schema = T.StructType(data + [T.StructField("commit_id", T.StringType())] + parts)
            df = self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*paths)
            return df.select(*[f.name for f in self.schema.fields])
        return self.spark.read.schema(self.schema).parquet(*paths)
