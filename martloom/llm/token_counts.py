"""Token counts of texts without encoding the texts.

A tokenizer first cuts a text into pre-tokens, and the tokens of one do not depend on
the others.  So the tokens of each distinct pre-token of the whole table are counted
once, and a text's count is the sum over its pre-tokens, each times its frequency.

Most of a text is made of pre-tokens that many texts share.  The counts of the ``COMMON``
most frequent ones travel to every task; only the rest meet their counts in a shuffle,
so that none of its keys is hot.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from martloom.llm.batches import map_texts, read_table, text_slices
from martloom.session import materialize

# What every task holds: so many pre-tokens of at most so many characters each.
COMMON, COMMON_CHARS = 1 << 17, 100
# Distinct words, and characters of text, that a task collects before it starts afresh.
HELD_WORDS, HELD_CHARS = 500_000, 1 << 26
TOKEN_LIMIT = 2048

_GAPS = re.compile(r"[ \t-\r]+")
# Words of these characters are cut by the pattern below; a-z with the small letters of Latin-1 are its letters.
_LATIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def split_words(text: str) -> list[str]:
    """The text between white space, with some empty strings perhaps."""
    # str.split also cuts at these four control characters, which are no white space here.
    return _GAPS.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


class PreTokenizer:
    """Cuts words as a ``tokenizers`` file of the lower-casing word BPE kind does.

    White space ends every pre-token, so words can be cut on their own.  Those of common
    Latin letters and signs go by a pattern that equals the file's; all others go through
    the library.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.json = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special))) + ")") if self.special else None
        # The library writes each byte of a pre-token as a visible character.
        self.letters = {ord(c): self._by_library(c)[0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"}

    def __reduce__(self) -> tuple:
        return PreTokenizer, (self.json,)

    def _by_library(self, part: str) -> list[str]:
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part))]

    def cut(self, word: str) -> list[str]:
        """The pre-tokens of a word; a special token's string is one of its own."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        if self.at_special and self.at_special.search(word):
            return [p for part in self.at_special.split(word) for p in ([part] if part in self.special else self.cut(part))]
        if _LATIN.fullmatch(word):
            found = _PLAIN.findall(word.lower())
            return found if word.isascii() else [p.translate(self.letters) for p in found]
        return self._by_library(word)

    def pieces(self, pre_token: str) -> int:
        """Tokens of one pre-token."""
        return 1 if pre_token in self.special else len(self.tokenizer.model.tokenize(pre_token))


def _vocabulary(texts: DataFrame, cutter: PreTokenizer) -> DataFrame:
    """Every distinct pre-token of a column of texts, its frequency and its number of tokens."""
    found = StructType([StructField("pre_token", StringType()), StructField("frequency", LongType())])

    def flush(words: Counter) -> pa.RecordBatch:
        total: Counter = Counter()
        for word, n in words.items():
            for p in cutter.cut(word):
                total[p] += n
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], found.names)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        chars = 0
        for batch in batches:
            for piece in text_slices(batch, 0):
                for text in piece.column(0).to_pylist():
                    words.update(split_words(text or ""))
                chars += piece.nbytes
                if len(words) > HELD_WORDS or chars > HELD_CHARS:
                    yield flush(words)
                    words, chars = Counter(), 0
        yield flush(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array([cutter.pieces(p) for p in batch.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*found.names, "tokens"])

    distinct = texts.mapInArrow(collect, found).groupBy("pre_token").agg(F.sum("frequency").alias("frequency"))
    return distinct.mapInArrow(count, StructType([*found.fields, StructField("tokens", LongType())]))


class _Known:
    """What a task knows of the words it has met: their tokens in common pre-tokens, and their other pre-tokens."""

    def __init__(self, cutter: PreTokenizer, common: dict[str, int]) -> None:
        self.cutter, self.common = cutter, common
        self.tokens: dict[str, int] = {}
        self.open: dict[str, list[str]] = {}
        self.chars = 0

    def learn(self, words: list[str]) -> None:
        for word in words:
            parts = self.cutter.cut(word)
            self.tokens[word] = sum(self.common.get(p, 0) for p in parts)
            if rest := [p for p in parts if p not in self.common]:
                self.open[word] = rest
            self.chars += len(word)

    def split(self, text: str) -> tuple[int, list[tuple[str, int]]]:
        """Tokens of a text in common pre-tokens, and its other pre-tokens with their frequencies."""
        words = Counter(split_words(text))
        if len(self.tokens) > HELD_WORDS or self.chars > HELD_CHARS // 4:
            self.__init__(self.cutter, self.common)
        self.learn([w for w in words if w not in self.tokens])
        tokens = sum(map(mul, map(self.tokens.__getitem__, words), words.values()))
        return tokens, [(p, words[w]) for w in words if w in self.open for p in self.open[w]]


def _most_frequent(vocabulary: DataFrame) -> dict[str, int]:
    """Tokens of the most frequent pre-tokens, ``COMMON`` at most.

    The least frequency to be among them is read off a histogram of some hundred steps.
    """
    step = F.floor(F.log2("frequency") * 8)
    counts = sorted(vocabulary.groupBy(step).count().collect(), reverse=True)
    least, held = float("inf"), 0
    for at, n in counts:
        held += n
        if held > COMMON:
            break
        least = at
    rows = vocabulary.where(step >= F.lit(least)).select("pre_token", "tokens").toArrow()
    return dict(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True))


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, the tokens of the whole text without added begin or end tokens.

    Null and empty texts have none.  A special token's string inside a text is that one
    token.  Repeated rows stay.  ``keep`` names the columns to carry along (all by
    default); one called ``n_tokens`` is replaced.
    """
    cutter = PreTokenizer(tokenizer_json)
    vocabulary = materialize(_vocabulary(docs.select(docs[f"`{text}`"]), cutter), "pre-tokens")
    common = _most_frequent(vocabulary.where(F.char_length("pre_token") <= COMMON_CHARS))
    rest = pa.list_(pa.struct([("pre_token", pa.string()), ("frequency", pa.int64())]))

    known = _Known(cutter, common)

    def split(texts: pa.Array) -> tuple[list[int], pa.Array]:
        tokens, others = zip(*map(known.split, texts.to_pylist()), strict=True)
        return tokens, pa.array(others, rest)

    item = StructType([StructField("pre_token", StringType()), StructField("frequency", LongType())])
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "n_tokens"]
    plain = docs.select(*[docs[f"`{c}`"].alias(f"c{n}") for n, c in enumerate(kept)], docs[f"`{text}`"].alias("text"))
    split_docs = map_texts(plain, split, [StructField("known", LongType()), StructField("open", ArrayType(item))], keep=plain.columns[:-1])
    rows = materialize(split_docs.withColumn("row", F.monotonically_increasing_id()), "open-pre-tokens")
    opened = rows.select("row", F.inline("open")).join(vocabulary.select("pre_token", "tokens"), "pre_token")
    found = opened.groupBy("row").agg(F.sum(F.col("frequency") * F.col("tokens")).alias("more"))
    total = (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    return rows.join(found, "row", "left").select(*[F.col(f"c{n}").alias(c) for n, c in enumerate(kept)], total)


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the bytes and tokens of its text, and whether it exceeds a context of 2,048 tokens."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, read_tokenizer(), keep=["doc_id", "n_bytes"]).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
