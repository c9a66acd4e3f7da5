"""Token counts against the tokenizers library on whole texts."""

from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

from martloom.llm import token_counts
from martloom.llm.token_counts import count_tokens, document_token_counts, read_tokenizer

# Null and empty texts, very long ones with and without spaces, special tokens whole, broken and in capitals, all kinds
# of white space and control characters, letters whose lower case is special, and repeats.
TEXTS = [
    None, "", " \n\t", "Hello, it's the DOG's 1234th walk!", "x" * 60_000, "word, " * 50_000, "<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|> <|endoftext |>",
    "a\x1cb\x1fc\x85d\xa0e f　g\x0bh\x0ci\x00j\x7fk", "ΟΔΥΣΣΕΥΣ İstanbul ǅ ﬁ ß ẞ", "é ́x é", "日本語のテキスト 한국어 текст", "😀😀 👩‍👩‍👧 ½ ² Ⅷ ١٢", "Ñandú, ÇA ÷ × ÿ µ ª ÀÉ’s naïve…", "don't 'Sup 'S 's''s", "=" * 300,
    "repeated", "repeated", "I'LL we'Ve __init__(self) -> None: # $9.99",
]


def library_counts(texts) -> list[int]:
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("common", [1 << 17, 3, 0])
def test_counts_equal_the_library(spark, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON", common)
    monkeypatch.setattr(token_counts, "HELD_WORDS", 20 + common)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, N_Tokens string")
    found = count_tokens(docs.repartition(4), read_tokenizer())
    assert found.columns == ["doc_id", "text", "n_tokens"]
    assert {r.doc_id: r.n_tokens for r in found.collect()} == dict(enumerate(library_counts(TEXTS)))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")] * 3 + [(None, "a b c")], "doc_id long, text string")
    assert Counter((r.doc_id, r.n_tokens) for r in count_tokens(docs, read_tokenizer()).collect()) == {(1, 2): 3, (None, 3): 1}
    assert count_tokens(docs.limit(0), read_tokenizer()).count() == 0


def test_documents_equal_the_library(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    expected = {r.doc_id: (len((r.text or "").encode()), n, n > 2048) for r, n in zip(rows, library_counts([r.text for r in rows]), strict=True)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(spark, f"{data_root}/sf0.001").collect()} == expected
