"""Documents that quote benchmark items, found through suffix arrays of the documents' words.

Each task sorts the suffixes of a few megabytes of text and looks up every window of the
benchmark in them by binary search, which gives all places where it stands. Suffixes that
begin like no window are left out before sorting. Documents are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from paxcast.llm.tables import saved, schema_with
from paxcast.llm.words import ALPHANUMERIC, split_words, text_chunks
from paxcast.sources.tables import read_table

WINDOW = 13
BLOCK_BYTES = 16 << 20  # benchmark text that a task holds at once

SUMMARY = {"n_words": "long", "n_hit": "long", "longest_hit": "long", "n_items": "long", "items_sha256": "string", "contaminated": "boolean"}
FOUND = StructType([StructField("item", StringType()), StructField("at", ArrayType(IntegerType())), StructField("n", ArrayType(IntegerType()))])


class Windows:
    """All runs of 13 words of some items; an item of fewer words is one run. ``last``: no more items follow."""

    def __init__(self, ids: list, texts: pa.Array, last: bool = True):
        words = split_words(texts, ALPHANUMERIC)
        counts = words.counts
        sizes = np.minimum(counts, WINDOW)
        per_item = np.where(counts > 0, counts - sizes + 1, 0)
        item = np.repeat(np.arange(len(counts)), per_item)
        start = words.bounds[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        self.last = last
        self.ids, self.item, self.sizes = ["" if i is None else str(i) for i in ids], item, sizes[item]
        low = _rows(words.hashes, start, start + self.sizes)
        high = np.where(low == 0, np.uint64(2**64 - 1), low)
        self.low, self.high = _sortable(low), _sortable(high)
        self.seed = int(min(4, self.sizes.min(initial=4)))
        self.seeds = np.unique(words.grams(self.seed)[0][start])


def _rows(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first words from each start on, 0 from its end."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < ends[:, None], hashes[np.minimum(at, max(0, len(hashes) - 1))] | np.uint64(1), np.uint64(0)) if len(starts) else np.zeros((0, WINDOW), np.uint64)


def _sortable(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * WINDOW}").ravel()


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _search(windows: Windows, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; and for every place of a window: text, word within it, size and item."""
    words = split_words(texts, ALPHANUMERIC)
    grams, whole = words.grams(windows.seed)
    at = np.flatnonzero(whole)
    near = np.searchsorted(windows.seeds, grams[at])
    at = at[windows.seeds[np.minimum(near, len(windows.seeds) - 1)] == grams[at]] if len(windows.seeds) else at[:0]
    text = words.text_of_word[at]
    suffixes = _sortable(_rows(words.hashes, at, words.bounds[1:][text]))
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    low, high = np.searchsorted(suffixes, windows.low, "left"), np.searchsorted(suffixes, windows.high, "right")
    high = np.maximum(low, high)
    place, window = order[_ranges(low, high)], np.repeat(np.arange(len(low)), high - low)
    return words.counts, text[place], at[place] - words.bounds[:-1][text[place]], windows.sizes[window], windows.item[window]


def _grouped(windows: Windows, n_texts: int, text, word, size, item) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in range(n_texts)]
    if not len(text):
        return out
    order = np.lexsort([word, item, text])
    text, word, size, item = (x[order] for x in (text, word, size, item))
    cuts = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(item, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True):
        out[text[a]].append({"item": windows.ids[item[a]], "at": word[a:b].tolist(), "n": size[a:b].tolist()})
    return out


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Windows]:
    """The items' windows in blocks of about ``block_bytes`` of text, one at a time on the driver."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    items = saved(items, "benchmark-items")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow()
        yield Windows(part["item_id"].to_pylist(), part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string()), block == count - 1)


def _summary(counts: np.ndarray, found: list[list[dict]]) -> list[pa.Array]:
    """SUMMARY of each text, from its number of words and the places of windows in it."""
    hit, longest, items = (np.zeros(len(counts), np.int64) for _ in range(3))
    digests = [hashlib.sha256(b"").hexdigest()] * len(counts)
    for i, parts in enumerate(found):
        if not parts:
            continue
        edges = np.zeros(counts[i] + 1, np.int64)
        for part in parts:
            np.add.at(edges, part["at"], 1)
            np.add.at(edges, np.add(part["at"], part["n"]), -1)
        inside = np.cumsum(edges) > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(int)))
        names = sorted({part["item"] for part in parts})
        hit[i], longest[i], items[i] = inside.sum(), np.max(turns[1::2] - turns[::2]), len(names)
        digests[i] = hashlib.sha256(",".join(names).encode()).hexdigest()
    return [pa.array(counts, pa.int64()), pa.array(hit), pa.array(longest), pa.array(items), pa.array(digests),
            pa.array((hit > 0) & (20 * hit >= counts))]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with n_words, n_hit, longest_hit, n_items, items_sha256 and contaminated appended.

    Words are runs of a-z (A-Z as a-z), digits and non-ASCII characters. A document's word is hit if
    it stands in 13 consecutive words of an item, or in a whole item of fewer words. ``longest_hit``
    is the longest run of hit words. A document is contaminated if a twentieth of its words or more
    are hit. Null texts have no words; null item ids count as empty ones. A column of ``docs`` that
    bears one of the new names is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop(*SUMMARY, "_found")
    kept = docs.schema
    places = schema_with(docs, "_found", ArrayType(FOUND))
    summed = StructType([*kept.fields])
    for name, kind in SUMMARY.items():
        summed = summed.add(name, kind)
    for number, windows in enumerate(benchmark_blocks(benchmark, block_bytes)):
        first = number == 0
        if not first:
            docs = saved(docs, "searched")  # one block of windows in memory at a time
        shared = spark.sparkContext.broadcast(windows)

        # The last search also sums up, so that each task needs one Python worker and splits a text once.
        def search(batches, held=shared, first=first, last=windows.last):
            for chunk in text_chunks(batches, "text"):
                counts, *at = _search(held.value, chunk["text"])
                found = _grouped(held.value, chunk.num_rows, *at)
                if not first:
                    found = [(a or []) + b for a, b in zip(chunk["_found"].to_pylist(), found, strict=True)]
                kind = pa.list_(pa.struct([("item", pa.string()), ("at", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))]))
                added = _summary(counts, found) if last else [pa.array(found, kind)]
                yield pa.RecordBatch.from_arrays([*[chunk[n] for n in kept.names], *added], [*kept.names, *(SUMMARY if last else ["_found"])])

        docs = docs.mapInArrow(search, summed if windows.last else places)
    return docs


def without_benchmark_quotes(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated."""
    judged = benchmark_matches(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"), benchmark)
    return judged.where("not contaminated").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document's text stands in the benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return benchmark_matches(docs, read_table(spark, folder, "benchmark")).drop("text")
