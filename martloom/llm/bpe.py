"""Byte-level BPE over whole text columns: numpy merge rounds over many words at once.

The vocabulary is a public ``tokenizers`` JSON file; ids and decoded texts equal
that library's.  Ids are kept packed (little-endian unsigned 32-bit integers).
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructField

from martloom.llm.batches import map_texts, read_table

# White space as Unicode lists it (the regex module's \\s holds four control characters more).
_WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# The split into words that byte-level BPE vocabularies of this kind are built on.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
# Bytes, about, that a worker keeps of chunks and their ids before it starts afresh.
REMEMBERED_BYTES = 96 << 20


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class BytePairCodec:
    """Encoder and decoder for one vocabulary; small enough to travel with a task."""

    def __init__(self, vocabulary_json: str) -> None:
        spec = json.loads(vocabulary_json)
        vocab, letters = spec["model"]["vocab"], _byte_symbols()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        self.first = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.first[b] = vocab[letter]
        self.byte_pairs = self._ranks(np.repeat(self.first, 256), np.tile(self.first, 256))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        by_id = {i: bytes(letters[c] for c in s) for s, i in vocab.items() if all(c in letters for c in s)}
        by_id |= {i: s.encode() for s, i in self.special.items()}
        texts = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.split = regex.compile(WORDS)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids, self.at, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "held", "ids", "at", "count", "split", "cut")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._forget()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols (the number of pairs if it never merges), and the merged symbol."""
        keys = left << 32 | right
        spot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[spot] == keys, self.ranks[spot], len(self.keys)), self.merged[spot]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words in one flat array, and the number of ids per word.

        Each round merges the lowest-ranking pair of each word wherever the word
        holds it, then looks up the pairs that this made.
        """
        never = len(self.keys)
        letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        symbols, owner = self.first[letters], np.repeat(np.arange(len(words)), [len(w) for w in words])
        pair = letters << 8 | np.append(letters[1:], 0)[: len(letters)]
        rank, merged = self.byte_pairs[0][pair], self.byte_pairs[1][pair]
        rank[np.append(owner[1:] != owner[:-1], True)[: len(rank)]] = never
        done_ids, done_owner = [symbols[:0]], [owner[:0]]
        while len(symbols):
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(owner))))
            over = lowest == never
            done_ids.append(symbols[over])
            done_owner.append(owner[over])
            hit = np.flatnonzero((rank == lowest) & ~over)
            if not len(hit):
                break
            # A pair of equal symbols may overlap itself: of each run of hits, take every other one.
            begin = np.maximum.accumulate(np.where(np.append(True, np.diff(hit) != 1), hit, 0))
            hit = hit[(hit - begin) % 2 == 0]
            symbols[hit] = merged[hit]
            stays = ~over
            stays[hit + 1] = False
            at = np.cumsum(stays)[hit] - 1
            symbols, owner, rank, merged = symbols[stays], owner[stays], rank[stays], merged[stays]
            made = np.zeros(len(symbols), bool)
            made[at] = made[at[at > 0] - 1] = True
            at = np.flatnonzero(made)
            after = np.minimum(at + 1, len(symbols) - 1)
            rank[at], merged[at] = self._ranks(symbols[at], symbols[after])
            rank[at[(after == at) | (owner[at] != owner[after])]] = never
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _learn(self, chunks: set) -> None:
        """Remember the ids of chunks: a string stands for itself after a space,
        a tuple for the string in it.  A chunk with outer white space has no ids
        of its own, as its split depends on what is next to it."""
        new = [c for c in chunks if c not in self.known]
        if self.known and self.held + _weight(new) > REMEMBERED_BYTES:
            self._forget()
            new = list(chunks)
        self.held += _weight(new)
        own = [c for c in new if type(c) is tuple]
        new = [c for c in new if type(c) is str]
        open_ended = [c for c in new if not c or c[0] in _WHITE or c[-1] in _WHITE]
        new = [c for c in new if c and c[0] not in _WHITE and c[-1] not in _WHITE]
        # Chunks joined by spaces split as each would alone, and each starts with the space.
        words = self.split.findall(" " + " ".join(new)) if new else []
        heads = [k for k, w in enumerate(words) if w[0] == " "]
        for (text,) in own:
            heads.append(len(words))
            words += [text] if text in self.special else self.split.findall(text)
        distinct = list(dict.fromkeys(words))
        ids, sizes = self.merge([b"" if w in self.special else w.encode() for w in distinct])
        marks = [k for k, w in enumerate(distinct) if w in self.special]
        at = np.cumsum(sizes) - sizes
        at[marks], sizes[marks] = len(ids) + np.arange(len(marks)), 1
        ids = np.append(ids, [self.special[distinct[k]] for k in marks]).astype(np.int64)
        place = dict(zip(distinct, range(len(distinct)), strict=True))
        number = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
        ends = np.append(0, np.cumsum(sizes[number]))[[*heads, len(words)]]
        first = len(self.known)
        self.known.update(zip(new + own + open_ended, range(first, first + len(new) + len(own) + len(open_ended)), strict=True))
        self.at = np.concatenate([self.at, ends[:-1] + len(self.ids), np.zeros(len(open_ended), np.int64)])
        self.count = np.concatenate([self.count, np.diff(ends), np.full(len(open_ended), -1)])
        self.ids = np.append(self.ids, ids[spread(at[number], sizes[number])])

    def _pieces(self, text: str) -> list[tuple[str]]:
        """The words and special tokens of any text, as keys of their own."""
        parts = self.cut.split(text) if self.cut else [text]
        return [(w,) for p in parts for w in ([p] if p in self.special else self.split.findall(p))]

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Packed ids of each text.  The empty text has none.

        A single space between visible characters always starts a word, so texts
        are cut there first and each distinct chunk is split and merged once.
        """
        whole = texts.to_pylist()
        lists = [self._pieces(t) if any(s in t for s in self.special) else t.split(" ") for t in whole]
        for x in lists:
            if type(x[0]) is str:
                x[0] = (x[0],)
        number, count, bounds = self._look_up(lists)
        if len(odd := np.unique(np.searchsorted(bounds, np.flatnonzero(count < 0), "right") - 1)):
            for k in odd.tolist():
                lists[k] = self._pieces(whole[k])
            number, count, bounds = self._look_up(lists)
        ids = self.ids[spread(self.at[number], count)].astype("<u4")
        return [_packed(ids, np.append(0, np.cumsum(count))[bounds] * 4)]

    def _look_up(self, lists: list[list]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunks = [c for x in lists for c in x]
        self._learn(set(chunks))
        number = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        return number, self.count[number], np.cumsum([0, *map(len, lists)])

    def decode(self, packed: pa.Array) -> list[pa.Array]:
        """Texts of packed ids; bytes that are no UTF-8 become U+FFFD."""
        ids = [np.frombuffer(x, "<u4").astype(np.int64) for x in packed.to_pylist()]
        every = np.concatenate(ids) if ids else np.zeros(0, np.int64)
        size = self.sizes[every]
        data = self.bytes[spread(self.starts[every], size)].tobytes()
        ends = np.append(0, np.cumsum(size))[np.cumsum([0, *map(len, ids)])].tolist()
        return [pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)], pa.string())]


def _weight(chunks: list) -> int:
    # An entry takes some 200 bytes, and a character up to four with its share of the ids.
    return 200 * len(chunks) + 4 * sum(len(c) if type(c) is str else len(c[0]) for c in chunks)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def load_codec(path: str | None = None) -> BytePairCodec:
    """Read a vocabulary file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return BytePairCodec(f.read())


def encode_documents(docs: DataFrame, codec: BytePairCodec, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (packed ids of the whole text; none for a null or empty
    text) and ``n_tokens``.  Repeated rows stay; columns of these names are replaced."""
    encoded = map_texts(docs, codec.encode, [StructField("token_ids", BinaryType())], text, keep)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, codec: BytePairCodec, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for (null ids: the empty text)."""
    ids = encoded.withColumn("token_ids", F.coalesce("token_ids", F.lit(b"")))
    return map_texts(ids, codec.decode, [StructField("decoded", StringType())], "token_ids", keep)


def encode_and_check(docs: DataFrame, codec: BytePairCodec, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Like :func:`encode_documents`, with ``exact``: whether the ids decode to the same text.

    One pass does both, and the decoded text goes no further."""

    def both(texts: pa.Array) -> list[pa.Array]:
        (ids,) = codec.encode(texts)
        return [ids, pc.equal(codec.decode(ids)[0], texts)]

    coded = map_texts(docs, both, [StructField("token_ids", BinaryType()), StructField("exact", BooleanType())], text, keep)
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the text decoded from them."""
    codec = load_codec()

    def both(texts: pa.Array) -> list[pa.Array]:
        (ids,) = codec.encode(texts)
        return [ids, codec.decode(ids)[0]]

    docs = read_table(spark, folder, "documents")
    coded = map_texts(docs, both, [StructField("token_ids", BinaryType()), StructField("decoded", StringType())], keep=["doc_id"])
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
