"""Tables kept as a base and changes, merged when they are read.

A change writes only its new rows and the keys whose earlier rows it replaces.  A
reader joins the rows of all layers to those keys, which Spark broadcasts while the
changes are small, and drops what a later layer replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.sources.tables import VersionedTables

_LAYER, _WRITTEN = "layer:", "rows written"
# A layer is merged with the newer ones once they hold this share of its rows or more.
MERGE_SHARE = 0.25


class LayeredTables(VersionedTables):
    """Versioned tables of which a version may be a list of layers.

    ``keys`` names, per table, the column by which a layer replaces earlier rows."""

    def __init__(self, spark: SparkSession, root: str, keys: Mapping[str, str]):
        super().__init__(spark, root)
        self.keys = dict(keys)

    def layers(self, version: str) -> list[str]:
        """The layers of a version, oldest first (one small row each)."""
        tags = self.published().where((F.col("version") == version) & F.col("tag").startswith(_LAYER)).select("tag").collect()
        return [t.rpartition(":")[2] for t in sorted(r.tag for r in tags)] or [version]

    def in_use(self, version: str) -> set[str]:
        return {version, *self.layers(version)}

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise LookupError(f"no published version under {self.root}")
        return self.merged(name, self.layers(version))

    def merged(self, name: str, layers: list[str]) -> DataFrame:
        """The rows of a table that no later layer replaced."""
        each = [self.spark.read.parquet(self.path(name, v)) for v in layers]
        if len(each) == 1:
            return each[0]
        key = self.keys[name]
        rows, replaced = each[0].withColumn("_layer", F.lit(0)), None
        for n, v in enumerate(layers[1:], start=1):
            rows = rows.unionByName(each[n].withColumn("_layer", F.lit(n)))
            keys = self.spark.read.parquet(self.path(f"{name}.replaced", v)).select(key, F.lit(n).alias("_since"))
            replaced = keys if replaced is None else replaced.unionByName(keys)
        since = replaced.groupBy(key).agg(F.max("_since").alias("_since"))
        valid = F.col("_since").isNull() | (F.col("_layer") >= F.col("_since"))
        return rows.join(since, key, "left").where(valid).select(*each[0].columns)

    def write_change(self, rows: Mapping[str, DataFrame], replaced: Mapping[str, DataFrame] | None = None) -> str:
        """Write a change of all tables, not yet visible.  Rows replace those with the same key,
        unless ``replaced`` holds other keys for a table.  A table without rows here stays as it is."""
        replaced, tables, newest = replaced or {}, {}, self.latest()
        for name, key in self.keys.items():
            new = rows[name] if name in rows else self.read(name, newest).limit(0)
            tables[name] = new
            tables[f"{name}.replaced"] = replaced[name].select(key) if name in replaced else new.select(key).distinct()
        return self.write(tables)

    def publish_change(self, version: str, counts: Mapping[str, int], tag: str | None = None, covers: Sequence[str] = ()) -> str:
        """Make a written change visible on top of the newest version; returns the version to read."""
        below = self.layers(self.latest())
        written = sum(self.spark.read.parquet(self.path(n, version)).count() for n in self.keys)
        self._publish_layers(version, [*below, version], {**counts, _WRITTEN: written}, tag, covers)
        return version

    def _publish_layers(self, version: str, layers: list[str], counts: Mapping[str, int], tag: str | None, covers: Sequence[str] = ()) -> None:
        self.publish(version, counts, tag, covers=[*covers, *[f"{_LAYER}{n:06d}:{v}" for n, v in enumerate(layers)]])

    def fold(self) -> str | None:
        """Merge the newest layers, from the top down as long as those above hold ``MERGE_SHARE`` of the
        next one's rows.  Layers then shrink by a constant factor, so there are few of them and a row
        is rewritten a logarithmic number of times.  Returns the new version, if any."""
        newest = self.latest()
        layers = self.layers(newest)
        ledger = self.published().where(F.col("table_name").isin(_WRITTEN, *self.keys)).groupBy("version", "table_name").agg(F.max("row_count").alias("n"))
        sizes: dict[str, dict[str, int]] = {}
        for r in ledger.where(F.col("version").isin(layers)).collect():
            sizes.setdefault(r.version, {})[r.table_name] = r.n
        size = [s.get(_WRITTEN, sum(s.values())) for s in (sizes[v] for v in layers)]
        first, above = len(layers) - 1, size[-1]
        while first > 0 and above >= MERGE_SHARE * size[first - 1]:
            first -= 1
            above += size[first]
        if first == len(layers) - 1:
            return None
        merged = layers[first:]
        tables = {n: self.merged(n, merged) for n in self.keys}
        if first:
            for name in self.keys:
                tables[f"{name}.replaced"] = self.spark.read.parquet(*[self.path(f"{name}.replaced", v) for v in merged]).distinct()
        version = self.write(tables)
        counts = {r.table_name: r.row_count for r in self.counts(newest).collect() if r.table_name in self.keys}
        tag = self.published().where((F.col("version") == newest) & ~F.coalesce(F.col("tag").startswith(_LAYER), F.lit(False))).agg(F.max("tag")).first()[0]
        self._publish_layers(version, [*layers[:first], version], {**counts, _WRITTEN: above}, tag)
        return version
