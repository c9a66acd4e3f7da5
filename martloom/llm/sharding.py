"""Shards of near-equal bytes by histogram sort.

Every row gets a 64-bit place: the upper bits come from its text, the lower ones
from the rest of the row, so equal texts lie side by side and still can be cut
apart.  Exact byte counts below evenly spaced probes narrow each boundary until
it meets its tolerance; then the rows are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.llm.batches import read_table, without
from martloom.session import materialize, shuffle_partitions

SHARDS = 24
# A shard boundary may miss its exact share by this part of a shard.
TOLERANCE = 0.001
# Probes counted in one round, shared among the open boundaries, and the most ranges
# that rows are dealt into: what the driver holds stays bounded at any input size.
ROUND_PROBES, MOST_RANGES = 1 << 16, 1 << 14
PLACE_BITS, TEXT_BITS = 63, 40
FRAME_BYTES = 8


def _size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + FRAME_BYTES


def _place(docs: DataFrame, text: str) -> Column:
    by_text = F.shiftrightunsigned(F.xxhash64(F.coalesce(docs[f"`{text}`"], F.lit(""))), 64 - TEXT_BITS)
    rest = [docs[f"`{f.name}`"] for f in docs.schema.fields if f.name != text and "map<" not in f.dataType.simpleString()]
    by_row = F.shiftrightunsigned(F.xxhash64(*rest, F.lit(1)), 64 - (PLACE_BITS - TEXT_BITS))
    return F.shiftleft(by_text, PLACE_BITS - TEXT_BITS).bitwiseOR(by_row)


@dataclass
class _Boundary:
    target: float
    slack: float
    low: int = 0  # the boundary lies in [low, low + 2**bits)
    bits: int = PLACE_BITS
    below: int = 0  # exact bytes at places under low
    cut: int | None = None


def find_boundaries(sizes: DataFrame, shards: int, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """Places that cut ``sizes`` (place, size) into ``shards * parts`` ranges of near-equal bytes.

    Boundaries between shards meet ``tolerance``; those inside a shard only
    balance the tasks and may be off by a quarter of their range.
    """
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n = shards * parts
    lines = [_Boundary(total * k / n, total / n / 4 if k % parts else total / shards * tolerance) for k in range(1, n)]
    while todo := [x for x in lines if x.cut is None]:
        bits = todo[0].bits
        ranges = sorted({x.low >> bits for x in todo})
        step = max(0, bits - max(1, (ROUND_PROBES // len(ranges)).bit_length() - 1))
        probes = sizes
        if bits < PLACE_BITS:
            open_ranges = sizes.sparkSession.createDataFrame([(x,) for x in ranges], "part long")
            probes = sizes.join(F.broadcast(open_ranges), F.shiftright("place", bits) == F.col("part"), "left_semi")
        found = sorted(map(tuple, probes.groupBy(F.shiftright("place", step)).agg(F.sum("size")).collect()))
        # Per open range: its probes, and the bytes from its start to the end of each.
        counted = {}
        for part, rows in groupby(found, lambda row: row[0] >> (bits - step)):
            places, held = zip(*rows, strict=True)
            counted[part] = places, list(accumulate(held))
        for x in todo:
            places, ends = counted.get(x.low >> bits, ((), []))
            k = bisect_right(ends, x.target - x.below)
            if k == len(ends):  # nothing lies above the target
                x.cut = ((places[-1] if places else x.low >> step) + 1) << step
                continue
            x.low = places[k] << step
            over = x.below + ends[k] - x.target
            x.below += ends[k - 1] if k else 0
            under = x.target - x.below
            if min(under, over) <= x.slack or step == 0:
                x.cut = x.low if under <= over else x.low + (1 << step)
            x.bits = step
    return sorted(x.cut for x in lines)


def shard_documents(docs: DataFrame, shards: int = SHARDS, text: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 8), ``shard`` (0 to ``shards - 1``)
    and ``slot`` (gapless from 0 in each shard) to every row.

    Shards hold near-equal bytes: off by ``tolerance``, or by one row where that
    row is larger.  Columns of these names are replaced.
    """
    docs = without(docs, ["size", "shard", "slot"])
    placed = docs.withColumns({"size": _size(docs[f"`{text}`"]), "_place": _place(docs, text)})
    parts = max(1, min(shuffle_partitions(docs.sparkSession), MOST_RANGES) // shards)
    sizes = materialize(placed.select(F.col("_place").alias("place"), "size"), "sizes")
    cuts = find_boundaries(sizes, shards, parts, tolerance)
    # Rows per range, from the places alone, number the slots without a second exchange.
    search = _range_of(cuts)
    counts = dict(sizes.groupBy(search(F.col("place"))).count().collect())
    offsets, seen = [], 0
    for k in range(len(cuts) + 1):
        seen = 0 if k % parts == 0 else seen
        offsets.append(seen)
        seen += counts.get(k, 0)
    dealt = placed.withColumn("_part", search(F.col("_place"))).repartitionById(len(offsets), F.col("_part"))
    order = Window.partitionBy("_part").orderBy("_place")
    start = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col("_part"))
    return dealt.withColumns({"shard": (F.col("_part") / parts).cast("int"), "slot": start + F.row_number().over(order) - 1}).drop("_place", "_part")


def _range_of(cuts: list[int]):
    array = F.from_json(F.lit(str(cuts)), "array<bigint>")
    steps = F.array(*[F.lit(2**k) for k in reversed(range(len(cuts).bit_length()))])
    return lambda place: F.aggregate(steps, F.lit(0), lambda at, step: F.when((at + step <= len(cuts)) & (F.get(array, at + step - 1) <= place), at + step).otherwise(at))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies among 24 shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
