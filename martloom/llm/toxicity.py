"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Text is compressed in windows of one word: a window that the toxic dictionary
shortens more than the ordinary one speaks for toxic text.  How much shorter it
must be, and what share of such windows makes a text toxic, is calibrated on labelled
documents that the dictionaries did not see.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from martloom.llm.batches import map_texts, read_table
from martloom.llm.labelled import fold, labelled_sample

# Labelled documents per class for dictionaries and thresholds together.
TRAINING_ROWS = 3000
HELD_OUT = (5, 0)
DICTIONARY_BYTES = 32 << 10
# Toxic text to train on: words this many times as frequent in toxic as in ordinary
# documents, and found in one of these shares of the toxic ones (calibration chooses).
TYPICAL, SHARES = 8, (0.02, 0.01, 0.04)
# Ends both dictionaries and every window.  zstandard looks for no match in the last
# bytes of its input, and stores very short input as it is.
CARRIER = b"|in the middle of the page|"
# Windows whose lengths a worker remembers before it starts afresh.
REMEMBERED_WINDOWS = 700_000
_WORD = re.compile(r"\w+")
# A word's number and how often a document has it.  Packed documents sort by their bytes.
_COUNTED = np.dtype([("word", ">u4"), ("count", ">u4")])


def _numbered(documents: Iterable[Mapping[str, int]]) -> tuple[list[str], list[np.ndarray]]:
    """All words in order, and each document packed in their order.  Documents are
    read one at a time: as Python objects, all of them take many times the room."""
    seen: dict[str, int] = {}
    packed = []
    for d in documents:
        packed.append(np.empty(len(d), _COUNTED))
        packed[-1]["word"] = [seen.setdefault(w, len(seen)) for w in d]
        packed[-1]["count"] = list(d.values())
    words = sorted(seen)
    place = np.empty(len(words), np.int64)
    place[[seen[w] for w in words]] = np.arange(len(words))
    for d in packed:
        d["word"] = place[d["word"]]
        d.sort(order="word")
    return words, packed


def _trained(samples: Iterable[list[str]]) -> bytes:
    """A dictionary of the text that recurs in the samples."""
    texts = [" ".join(["", *s, ""]).encode() for s in samples if s]
    try:
        content = zstandard.train_dictionary(DICTIONARY_BYTES, texts, k=64, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: it is the dictionary itself
        content = b"".join(texts)[-DICTIONARY_BYTES:]
    return content + CARRIER


class CompressionClassifier:
    """Scores texts by the compressed lengths of their words under two dictionaries."""

    def __init__(self) -> None:
        self.toxic = self.ordinary = CARRIER
        self.gain, self.limit = 1, 0.5
        self._open()

    def _open(self) -> None:
        self.gains: dict[str, int] = {}
        self.packers = [
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False)
            for d in (self.ordinary, self.toxic)
        ]

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("toxic", "ordinary", "gain", "limit")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._open()

    def fit(self, documents: Iterable[Mapping[str, int]], labels: Iterable[int]) -> CompressionClassifier:
        """``documents``: how often each has its words.  Every third document only calibrates."""
        words, packed = _numbered(documents)
        # Copies count once, and the order of the input does not matter.
        different = dict(sorted(zip((d.tobytes() for d in packed), labels, strict=True)))
        rows = [(np.frombuffer(d, _COUNTED), label) for d, label in different.items()]
        known, trial = [r for k, r in enumerate(rows) if k % 3], rows[::3]
        ordinary, toxic = ([d["word"].astype(np.int64) for d, label in known if label == side] for side in (0, 1))
        y = np.array([label for _, label in trial]) > 0
        if not ordinary or not toxic or y.all() or not y.any():
            return self
        plain, marked = (np.bincount(np.concatenate(side), minlength=len(words)) for side in (ordinary, toxic))
        tried = np.unique(np.concatenate([d["word"] for d, _ in trial])).tolist()
        saved = np.zeros(len(words), np.int64)
        best, chosen = -1.0, self.__getstate__()
        for share in SHARES:
            typical = (marked >= max(2, share * len(toxic))) & (marked / len(toxic) > TYPICAL * (plain + 0.5) / len(ordinary))
            common = (plain >= 3) & ~typical
            self.toxic = _trained([words[w] for w in d[typical[d]]] for d in toxic)
            self.ordinary = _trained([words[w] for w in d[common[d]]] for d in ordinary)
            self._open()
            saved[tried] = self.lengths_saved([words[w] for w in tried])
            for gain in range(1, 9):
                shares = np.array([_share(saved[d["word"]] >= gain, d["count"]) for d, _ in trial])
                levels = np.unique(shares)
                limits = (levels[1:] + levels[:-1]) / 2
                quality = np.searchsorted(np.sort(shares[~y]), limits) / (~y).sum() - np.searchsorted(np.sort(shares[y]), limits) / y.sum()
                if len(limits) and quality.max() > best:
                    self.gain, self.limit = gain, float(limits[quality.argmax()])
                    best, chosen = quality.max(), self.__getstate__()
        self.__setstate__(chosen)
        return self

    def lengths_saved(self, words: Sequence[str]) -> np.ndarray:
        """Bytes by which the toxic dictionary shortens each window more than the ordinary one."""
        if len(self.gains) > REMEMBERED_WINDOWS:
            self.gains.clear()
        plain, toxic = self.packers
        for w in set(words).difference(self.gains):
            window = f" {w} ".encode() + CARRIER
            self.gains[w] = len(plain.compress(window)) - len(toxic.compress(window))
        return np.fromiter(map(self.gains.__getitem__, words), np.int64, len(words))

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        """Between 0 and 1; 0.5 lies at the calibrated share of toxic windows."""
        documents = [Counter(_WORD.findall(t.lower())) for t in texts.to_pylist()]
        shares = np.array([_share(self.lengths_saved(list(d)) >= self.gain, np.array(list(d.values()), np.int64)) for d in documents], np.float64)
        return [shares / (shares + self.limit)]


def _share(toxic: np.ndarray, counts: np.ndarray) -> float:
    """Part of a document's words, repeats included, that are ``toxic``."""
    return float(counts[toxic].sum() / max(1, counts.sum()))


def _counted_words(texts: pa.Array) -> list[pa.Array]:
    documents = [Counter(_WORD.findall(t.lower())) for t in texts.to_pylist()]
    return [pa.array([list(d) for d in documents], pa.list_(pa.string())), pa.array([list(d.values()) for d in documents], pa.list_(pa.int64()))]


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, held_out: tuple[int, int] = HELD_OUT, text: str = "text") -> CompressionClassifier:
    """Fit on at most ``rows`` documents per class; only their distinct words and counts reach the driver."""
    sample = labelled_sample(docs, labels, "toxic", rows, held_out, text=text)
    fields = [StructField("_words", ArrayType(StringType())), StructField("_counts", ArrayType(LongType()))]
    labels, words, counts = map_texts(sample, _counted_words, fields, text, ["_label"]).toArrow().columns
    documents = (dict(zip(w.as_py(), n.as_py(), strict=True)) for w, n in zip(words, counts, strict=True))
    return CompressionClassifier().fit(documents, labels.to_pylist())


def score_toxicity(docs: DataFrame, model: CompressionClassifier, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) for the whole text of every
    row.  Null and empty texts have no toxic window and score lowest; an input
    column named ``score`` is replaced."""
    return map_texts(docs, model.scores, [StructField("score", DoubleType())], text, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept from the model."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1]).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
