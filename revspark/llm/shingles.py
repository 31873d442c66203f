"""Vectorised word and shingle hashes of Arrow text columns.

A word is a maximal run of bytes other than space and the controls 0x09 to 0x0D; A-Z count as a-z. Everything works
on whole columns of texts at once with numpy, so no Python code runs per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo 2**64; the longest table made so far is kept."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 20), base, np.uint64)
        table[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(table)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offsets at which each text starts; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each text the index of its first word (with a closing entry)."""
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & before)
    return starts, np.flatnonzero(inside & after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the lower-cased words, from one running polynomial sum over the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _power_table(_BASE, len(data)), out=sums[1:])
    own = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(own + (ends - starts).astype(np.uint64))


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k : k + n]
    return mix(total)


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words in order, repeats included, and the offsets of each text's part.

    A text of fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    counts = np.diff(first)
    found = np.maximum(counts - size + 1, (counts > 0).astype(np.int64))
    out_offsets = np.concatenate([[0], np.cumsum(found)])
    out = np.empty(out_offsets[-1], np.uint64)
    for length in range(1, size + 1):
        runs = sequence_hashes(hashes, length)
        rows = np.flatnonzero(counts == length if length < size else counts >= size)
        if len(rows):
            row = np.repeat(rows, found[rows])
            within = np.arange(len(row)) - np.repeat(np.cumsum(found[rows]) - found[rows], found[rows])
            out[out_offsets[row] + within] = runs[first[row] + within]
    return out, out_offsets


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    values, offsets = shingles(texts, size)
    return [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
