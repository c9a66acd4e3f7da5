"""Vectorised hashing of the words and punctuation runs of many texts at once."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

SPACE, WORD, MARK = 0, 1, 2
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Bytes of text hashed at once.
_PIECE = 1 << 17


def _classes(marks: bool) -> np.ndarray:
    # Letters, digits, the underscore and every byte of a non-ASCII character
    # make words; other visible characters are marks.
    table = np.zeros(256, np.uint8)
    table[128:] = WORD
    for b in range(33, 127):
        table[b] = WORD if chr(b).isalnum() or b == 95 else MARK * marks
    return table


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, x)]), dtype=np.uint64) for x in (_STEP, _BACK))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last ends)."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def hash_tokens(texts: pa.Array, marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words (and, with ``marks``, punctuation runs) of all
    texts in a row, and the index of each text's first token (and the last's end)."""
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    kind = _classes(marks)[raw]
    change = np.empty(len(raw) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[bounds] = True
    edges = np.flatnonzero(change)
    real = kind[edges[:-1]] != SPACE
    starts, ends = edges[:-1][real], edges[1:][real]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _PIECE, "right")))
        a, b = int(starts[first]), int(ends[last - 1])
        up, down = _powers(max(_PIECE, 1 << (b - a).bit_length()))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((raw[a:b].astype(np.uint64) + np.uint64(1)) * up[: b - a], out=sums[1:])
        s, e = starts[first:last] - a, ends[first:last] - a
        hashes[first:last] = mix((sums[e] - sums[s]) * down[s])
        first = last
    return hashes, np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, and the bounds of
    each text's runs.  A text of fewer words has one run: all of them."""
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, counts > 0)
    out = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], runs)
    end = np.repeat(bounds[1:], runs)
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < end
        h = h * _STEP + np.where(inside, words[np.minimum(at + k, max(0, len(words) - 1))] if len(words) else 0, np.uint64(k))
    return mix(h), out
