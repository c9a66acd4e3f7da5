"""Multi-party chat rendered from every speaker's side, in DataFrame operations only.

For each participant the dialogue is written with that speaker as the assistant
and the others as named users.  Masks mark the assistant's own words, which are
what a model is to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.arrays import bind, running_sums
from martloom.llm.batches import read_table
from martloom.operators.keys import assign_dense_keys
from martloom.session import materialize

# Turns rendered together: whole dialogues, in practice.  A longer one, such as a
# channel's log of years, comes in several windows, in order, so rows stay bounded.
WINDOW_TURNS = 4096
# Speakers that set the scene; they keep their role from every side.
SCENE = ("system",)
UNKNOWN = "unknown"
# What a row adds to a window: a turn of its own, a repeated opening turn, or a participant.
OWN, OPENING, SIDE = range(3)


def _header(speaker: Column, side: Column) -> Column:
    return (
        F.when(speaker == side, F.lit("<|assistant|>\n"))
        .when(speaker.isin(*SCENE), F.concat(F.lit("<|"), speaker, F.lit("|>\n")))
        .otherwise(F.concat(F.lit("<|user name="), speaker, F.lit("|>\n")))
    )


def _per_conversation(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join by conversation; rows without one belong together."""
    right = right.withColumnRenamed("conv_id", "_conv")
    return left.join(right, left["conv_id"].eqNullSafe(right["_conv"])).drop("_conv")


def _with_parts(rows: DataFrame, window: int) -> DataFrame:
    """Add ``part``: the running position of a turn in its window, in runs of ``window`` turns."""
    crowded = rows.groupBy("conv_id", "window").count().where(F.col("count") > window)
    crowded = materialize(crowded.select(F.col("conv_id").alias("_c"), F.col("window").alias("_w")), "crowded")
    first = F.lit(0).cast("long").alias("part")
    if crowded.isEmpty():
        return rows.select("*", first)
    # Equal turns are told apart by where they lie in the input.  That is read before
    # the join, whose order may change when a lost task runs again.
    spots = rows.withColumn("_spot", F.monotonically_increasing_id())
    same = F.col("conv_id").eqNullSafe(F.col("_c")) & F.col("window").eqNullSafe(F.col("_w"))
    placed = assign_dense_keys(spots.join(crowded, same, "left_semi"), ["conv_id", "window", "turn", "speaker", "text", "_spot"], "_at")
    begin = placed.groupBy(F.col("conv_id").alias("_c"), F.col("window").alias("_w")).agg(F.min("_at").alias("_begin"))
    cut = placed.join(begin, same).select(*rows.columns, F.floor((F.col("_at") - F.col("_begin")) / window).alias("part"))
    return rows.join(crowded, same, "left_anti").select("*", first).unionByName(cut)


def render_perspectives(turns: DataFrame, window: int = WINDOW_TURNS, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation, window, part and participant of the conversation:
    ``conv_id``, ``window``, ``part``, ``assistant``, ``n_turns``, ``dialogue``
    and ``masks`` (start and end of the assistant's texts in code points, end exclusive).

    Turns are ordered by number, then speaker, then text; those without a number
    form a last window.  A missing speaker is called "unknown", a missing text is
    empty, and turns without a conversation belong together.  Repeated turns
    stay.  A window with more than ``window`` turns is cut into ``part``s that follow
    each other, so no row grows with the table.  System turns before anyone speaks
    head every row of the conversation (of many, those in its first row);
    ``n_turns`` does not count them again.
    """
    rows = turns.select(
        turns[f"`{conversation}`"].alias("conv_id"),
        F.floor(turns[f"`{turn}`"] / window).alias("window"),
        turns[f"`{turn}`"].alias("turn"),
        F.coalesce(turns[f"`{speaker}`"], F.lit(UNKNOWN)).alias("speaker"),
        F.coalesce(turns[f"`{text}`"], F.lit("")).alias("text"),
    )
    rows = _with_parts(rows, window)
    speaks = ~F.col("speaker").isin(*SCENE)
    places = rows.select("conv_id", "window", "part").distinct()
    sides = _per_conversation(places, rows.where(speaks).select("conv_id", "speaker").distinct())
    begin = rows.groupBy("conv_id").agg(F.min("window").alias("_window"), F.min(F.when(speaks, F.col("turn"))).alias("_spoken"))
    opening = _per_conversation(rows.where(~speaks & (F.col("part") == 0)), begin)
    opening = opening.where((F.col("window") == F.col("_window")) & F.coalesce(F.col("turn") < F.col("_spoken"), F.lit(True)))
    later = _per_conversation(places, begin.select("conv_id", "_window")).where(~F.col("window").eqNullSafe(F.col("_window")) | (F.col("part") > 0))
    opening = _per_conversation(later.drop("_window"), opening.select("conv_id", "turn", "speaker", "text"))
    entry = F.struct((F.col("kind") == OWN).alias("own"), "turn", "speaker", "text")
    everything = (
        rows.withColumn("kind", F.lit(OWN))
        .unionByName(opening.withColumn("kind", F.lit(OPENING)))
        .unionByName(sides.withColumn("kind", F.lit(SIDE)), allowMissingColumns=True)
    )
    seen = everything.groupBy("conv_id", "window", "part").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") != SIDE, entry))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == SIDE, F.col("speaker")))).alias("sides"),
        F.count_if(F.col("kind") == OWN).cast("int").alias("n_turns"),
    )
    seen = seen.select("*", F.explode("sides").alias("assistant"))
    side = F.col("assistant")
    pieces = F.transform("turns", lambda t: F.struct(_header(t["speaker"], side).alias("head"), t["text"].alias("body"), (t["speaker"] == side).alias("own")))
    seen = seen.withColumn("pieces", pieces)

    def own_texts(pieces: Column) -> Column:
        # Each text ends before its line break.
        ends = running_sums(F.transform(pieces, lambda p: F.length(p["head"]) + F.length(p["body"]) + 1))
        spans = F.zip_with(pieces, ends, lambda p, end: F.struct((end - 1 - F.length(p["body"])).alias("start"), (end - 1).alias("end"), p["own"].alias("own")))
        return F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    return seen.select(
        "conv_id",
        "window",
        "part",
        "assistant",
        "n_turns",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("dialogue"),
        bind(F.col("pieces"), own_texts).alias("masks"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the side of each of its participants."""
    return render_perspectives(read_table(spark, folder, "conversations"))
