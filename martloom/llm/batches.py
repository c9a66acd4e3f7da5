"""Column computations over whole texts, a little Arrow data at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

# Texts handed to a computation at once.  One longer text goes alone.
SLICE_BYTES = 1 << 19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the columns that new ones of these names (in any case) replace."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def text_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece hold about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    fields: Sequence[StructField],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns computed from the whole text of every row.

    ``compute`` takes an Arrow array of texts (a null text arrives as the empty
    string) and returns one array per field.  ``keep`` names the input columns
    to carry along (all by default); an input column named like a new one is
    replaced by it.
    """
    names = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    # Plain names inside, so that any column name may come along.
    chosen = docs.select(*[docs[f"`{c}`"].alias(f"c{n}") for n, c in enumerate([*kept, text])])
    schema = StructType([*[docs.schema[c] for c in kept], *fields])
    labels = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, batch.num_columns - 1):
                *columns, texts = piece.columns
                new = compute(pc.fill_null(texts, ""))
                arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in new]
                yield pa.RecordBatch.from_arrays([*columns, *arrays], labels)

    return chosen.mapInArrow(run, schema)
