"""Words of many texts at once, as NumPy arrays over an Arrow string column.

A text is cut into words by a table that says which UTF-8 bytes belong to a word; A-Z count
as a-z. Each word becomes one 64-bit hash, and runs of words are hashed from prefix sums, so
the cost per byte is a few vector operations and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # text handled at once, which takes about 55 times as much memory; a longer text is its own chunk

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _bytes_outside(separators: list[range]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for part in separators:
        table[part.start:part.stop] = False
    return table


# Words between ASCII white space.
SPACED = _bytes_outside([range(9, 14), range(32, 33)])
# Runs of letters, digits and any non-ASCII character.
ALPHANUMERIC = _bytes_outside([range(0, 48), range(58, 97), range(123, 128)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BYTE_BASE, WORD_BASE = 0x5851F42D4C957F2D, 0xD1342543DE82EF95


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(step: int) -> np.ndarray:
        out = np.full(size, step, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(base), run(pow(base, -1, 1 << 64))


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, modulo 2^64."""
    powers, inverse = _powers(base, CHUNK_BYTES if len(values) < CHUNK_BYTES else 1 << len(values).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a run of texts: hashes, byte ranges in ``data``, and each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # word range of text i is bounds[i]:bounds[i + 1]
    offsets: np.ndarray  # byte range of text i is offsets[i]:offsets[i + 1]
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        at = np.arange(len(self.hashes))
        ends = at + size
        whole = ends <= np.repeat(self.bounds[1:], self.counts)
        return _run_hashes(self.hashes, at, np.where(whole, ends, at), WORD_BASE), whole

    def whole_texts(self) -> np.ndarray:
        """Hash of each text's sequence of words."""
        return _run_hashes(self.hashes, self.bounds[:-1], self.bounds[1:], WORD_BASE)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Words of a string array; null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = word_bytes[LOWER[data]]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = _run_hashes(BYTE_VALUES[LOWER[data]], starts, ends, BYTE_BASE)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), offsets, data)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over values[i:i + width], for every full window."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = pick(out[:-reach], out[reach:]) if len(out) > reach else out[:0]
        reach *= 2
    rest = width - reach
    return out if not rest else pick(out[:-rest], out[rest:]) if len(out) > rest else out[:0]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest value of some window of ``width`` values."""
    if len(values) < width:
        return np.zeros(0, dtype=np.int64)
    lows = sliding(values, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lows, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(sliding(padded, width, np.maximum) == values)
