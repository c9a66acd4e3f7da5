"""Fill-in-the-middle training texts: cut a text in three and move the middle to the end.

A text is cut between tokens (a word with the white space before it, or white space at
the end).  One match of a pattern made for the row captures all three parts: it counts
off the tokens of the prefix and of the middle.  Its quantifiers are possessive, so a
match takes one step per token and needs no stack, however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.batches import read_table, without

_WHITE = r"\x20\x09-\x0D"
TOKEN = rf"[{_WHITE}]*+[^{_WHITE}]++|[{_WHITE}]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, SPM, PSM = "plain", "spm", "psm"


@dataclass(frozen=True)
class Cuts:
    """How texts are drawn: the seed, the percentage of texts that are cut, and of those that begin with the suffix."""

    seed: int = 42
    cut_percent: int = 50
    suffix_first_percent: int = 80


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the row's key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", cuts: Cuts = Cuts()) -> DataFrame:
    """Add ``n`` (tokens), ``form``, ``output`` (the training text), ``prefix_chars`` and ``middle_chars``.

    A null text counts as empty.  Empty texts and texts that hold a marker stay as they are, as do
    those not drawn: their form is ``plain`` and they have no lengths.  Any part may be empty.  Rows with
    the same key are cut by the same draws; a null key draws as an empty one.  Columns of these names are replaced.
    """
    taken = docs.withColumns({"_whole": F.coalesce(docs[f"`{text}`"], F.lit("")), "_key": docs[f"`{key}`"]})
    docs, whole = without(taken, ["n", "form", "output", "prefix_chars", "middle_chars"]), F.col("_whole")
    first, second, drawn, shape = _draws(F.col("_key"), cuts.seed)
    n = F.regexp_count(whole, F.lit(TOKEN)).cast("long")
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (
        F.when((whole == "") | marked | (drawn % 100 >= cuts.cut_percent), PLAIN)
        .when(shape % 100 < cuts.suffix_first_percent, SPM)
        .otherwise(PSM)
    )
    counted = docs.withColumns({"n": n, "form": form})
    a, b = first % (F.col("n") + 1), second % (F.col("n") + 1)
    begin, end = F.least(a, b), F.greatest(a, b)
    pattern = F.concat(
        F.lit(rf"(?s)\A((?:{TOKEN}){{"), begin.cast("string"), F.lit(rf"}}+)((?:{TOKEN}){{"), (end - begin).cast("string"), F.lit(r"}+)(.*)\z")
    )
    order = F.when(F.col("form") == SPM, f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    cut = counted.withColumn("output", F.when(F.col("form") == PLAIN, whole).otherwise(F.regexp_replace(whole, pattern, order)))
    # The text holds no marker, so the first of each kind is the one put there.
    out, middle_at = F.col("output"), F.locate(MIDDLE, F.col("output"))
    prefix_chars = F.when(F.col("form") == SPM, middle_at - F.locate(PREFIX, out) - 3).when(F.col("form") == PSM, F.locate(SUFFIX, out) - 4)
    middle_chars = F.when(F.col("form") != PLAIN, F.char_length(out) - middle_at - 2)
    return cut.withColumns({"prefix_chars": prefix_chars.cast("long"), "middle_chars": middle_chars.cast("long")}).drop("_whole", "_key")


def restore_text(output: Column, form: Column) -> Column:
    """The text that a training text was made of."""
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1")
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2")
    return F.when(form == SPM, spm).when(form == PSM, psm).otherwise(output)


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how it was cut, and digests of the training text and of the text restored from it."""
    cut = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    restored = restore_text(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
