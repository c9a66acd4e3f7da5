"""From raw documents to tokens: the stages a text corpus goes through before training.

Each stage takes the documents that the one before it kept.  Its result is written
as Parquet on shared storage and read back, so a restart of an executor never
repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.batches import read_table
from martloom.llm.bpe import encode_and_check, load_codec
from martloom.llm.contamination import find_contamination
from martloom.llm.exact_dedup import drop_copies
from martloom.llm.quality import fit_quality_model, score_quality
from martloom.llm.similarity_join import drop_near_duplicates
from martloom.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).where("score >= 0.5").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal text."""
    return drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return find_contamination(docs, read_table(spark, folder, "benchmark")).where(F.size("benchmark_items") == 0).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids of each document; ``exact`` says that they decode to the same text."""
    return encode_and_check(docs, load_codec(), keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", keep_uncontaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
