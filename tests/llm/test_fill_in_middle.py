"""Fill-in-the-middle texts against a plain Python version, and their exact way back."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from martloom.llm.fill_in_middle import Cuts, fill_in_middle, restore_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Null, empty and blank texts, a very long one, markers whole and broken, characters beyond 16 bits, lone marks and repeats.
TEXTS = [
    None, "", " ", "\n\n \t", "one", " two words", "trailing space \n", "word " * 300_000, "x" * 500_000, "has <P> inside", "<S>", "a <M", "a<", "< P> b <S", "<P",
    "emoji 😀😀 and é́  nbsp\x85next", "$1 \\1 costs $2", "line\r\nline\x0b\x0cline", "same text here", "same text here",
] + [f"text number {k} <S >$0 with a few more words {k}" for k in range(200)]


def plain(key, text, seed=42):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", text, None, None
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_cuts_match_plain_version_and_restore(spark):
    # Every text under several keys, so that each takes several forms; one key is null and some repeat.
    rows = [(None if k == 3 else k % 900, t, "x") for k, t in enumerate(TEXTS * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Form string")
    cut = fill_in_middle(docs)
    assert cut.columns == ["doc_id", "text", "n", "form", "output", "prefix_chars", "middle_chars"]
    found = cut.withColumn("restored", restore_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "spm", "psm"}
    for r in found:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == plain(r.doc_id, r.text)
        assert r.restored == (r.text or "")


def test_parameters_and_column_names(spark):
    docs = spark.createDataFrame([(k, f"a b c d {k}") for k in range(300)], "output long, n string")
    assert {r.form for r in fill_in_middle(docs, "n", "output", Cuts(cut_percent=0)).collect()} == {"plain"}
    found = fill_in_middle(docs, "n", "output", Cuts(seed=7, cut_percent=100, suffix_first_percent=0)).collect()
    assert {r.form for r in found} == {"psm"} and {r.n for r in found} == {5}
    assert fill_in_middle(docs.limit(0), "n", "output").count() == 0
