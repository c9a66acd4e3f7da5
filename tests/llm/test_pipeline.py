"""The corpus pipeline against its stages run one by one, and its bounded memory."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from martloom.llm import bpe


def test_pipeline_equals_its_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).toArrow()
        assert kept.num_rows <= docs.count()
        docs = spark.createDataFrame(kept, docs.schema)
    codec = bpe.load_codec()
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in found} == texts.keys() and len(found) == len(texts)
    ids = codec.encode(pa.array([texts[r.doc_id] or "" for r in found]))[0].to_pylist()
    assert [bytes(r.token_ids) for r in found] == ids and all(r.exact and r.n_tokens == len(r.token_ids) // 4 for r in found)


def test_codec_forgets_long_words(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 1 << 20)
    codec, letters = bpe.load_codec(), random.Random(5)
    for _ in range(30):
        # Texts without any space are one chunk each.
        texts = pa.array(["".join(letters.choices("abcdefgh", k=20_000)) for _ in range(4)])
        (ids,) = codec.encode(texts)
        assert codec.decode(ids)[0] == texts
        assert codec.held <= (1 << 20) and codec.ids.nbytes <= 2 << 20


def test_encode_and_check(spark):
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "x" * 100_000)]
    found = bpe.encode_and_check(spark.createDataFrame(rows, "doc_id long, text string"), bpe.load_codec(), keep=["doc_id"])
    plain = bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), bpe.load_codec(), keep=["doc_id"])
    assert found.columns == ["doc_id", "token_ids", "exact", "n_tokens"] and found.where(F.col("exact")).count() == len(rows)
    assert sorted(map(tuple, found.drop("exact").collect())) == sorted(map(tuple, plain.collect()))
