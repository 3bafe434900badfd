"""Near-duplicate documents: MinHash bands propose, full shingle sets decide, components group.

Texts with equal shingle sets count as one from the start. In every band's bucket the other
texts are compared with the smallest one only, so a bucket of a million copies costs a million
comparisons. Buckets whose texts then still lie in several components are compared across
those components, in blocks, because two texts can be alike without being like the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from paxcast.llm.components import connected_components
from paxcast.llm.tables import saved, split_by_ids
from paxcast.llm.words import SPACED, mix, split_words, text_chunks
from paxcast.sources.tables import read_table

# Two texts at similarity 0.8 share none of 32 bands of 4 minima once in 20 million times.
BANDS, ROWS = 32, 4
BLOCK = 256  # texts of one group compared within a task

_DRAWS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
FACTORS, SHIFTS = _DRAWS[::2] | np.uint32(1), _DRAWS[1::2]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, end to end; and where each text's begin."""
    words = split_words(texts, SPACED)
    grams, whole = words.grams(size)
    owner = words.text_of_word
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    keys = np.concatenate([grams[whole], words.whole_texts()[short]]) >> np.uint64(16)
    owners = np.concatenate([owner[whole], short])
    sets = []
    for start in range(0, len(texts), 1 << 16):  # the text's number takes the upper 16 bits
        part = (owners >= start) & (owners < start + (1 << 16))
        sets.append(np.unique(keys[part] | (owners[part] - start).astype(np.uint64) << np.uint64(48)))
    numbers = np.concatenate([(s >> np.uint64(48)).astype(np.int64) + (i << 16) for i, s in enumerate(sets)] or [[]])
    values = np.concatenate(sets or [np.zeros(0, np.uint64)]) & np.uint64((1 << 48) - 1)
    return values, np.searchsorted(numbers, np.arange(len(texts) + 1))


def minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set the least value of every hash function, as rows of 32-bit numbers."""
    seeds = mix(values).astype(np.uint32)
    out = np.empty((len(starts), len(FACTORS)), dtype=np.uint32)
    for i, (factor, shift) in enumerate(zip(FACTORS, SHIFTS, strict=True)):
        out[:, i] = np.minimum.reduceat(seeds * factor + shift, starts)
    return out


SKETCH = "doc_id long, n_shingles long, set_key binary, signature binary"


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Each text's number of shingles, a key that equal sets share, and its minima."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            values, bounds = shingle_sets(chunk["text"], size)
            counts = np.diff(bounds)
            filled = np.flatnonzero(counts)
            keys, signs = [None] * len(counts), [None] * len(counts)
            if len(filled):
                starts = bounds[:-1][filled]
                sums = np.stack([np.add.reduceat(mix(values + np.uint64(seed)), starts) for seed in (1, 1 << 50)], 1)
                for i, key, sign in zip(filled, sums, minima(values, starts), strict=True):
                    keys[i], signs[i] = key.tobytes(), sign.tobytes()
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signs, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH)


def _blocks(condition: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.count_if(condition) / BLOCK)).cast("int")


def in_blocks(groups: DataFrame, texts: DataFrame) -> GroupedData:
    """Each group's probes and texts, dealt so that every probe meets every text of its group once.

    ``groups`` has a row (grp, doc_id, side, probe) per text of a group. A group is cut into blocks
    of probes and blocks of texts; a task holds one of each. ``as_probe`` tells them apart.
    """
    sizes = groups.groupBy("grp").agg(_blocks(F.col("probe")).alias("probe_blocks"), _blocks(F.lit(True)).alias("text_blocks"))
    dealt = groups.join(sizes, "grp").withColumn("h", F.xxhash64("doc_id"))
    all_of = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    own = lambda count: F.pmod("h", F.col(count)).cast("int")
    as_text = dealt.select("grp", "doc_id", "side", F.lit(False).alias("as_probe"),
                           F.explode(all_of("probe_blocks")).alias("p"), own("text_blocks").alias("t"))
    as_probe = dealt.where("probe").select("grp", "doc_id", "side", F.lit(True).alias("as_probe"),
                                           own("probe_blocks").alias("p"), F.explode(all_of("text_blocks")).alias("t"))
    return as_text.union(as_probe).join(texts, "doc_id").groupBy("grp", "p", "t")


def confirmed_links(groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between each group's probes and its other texts, decided on full shingle sets.

    ``groups`` is that of ``in_blocks``. Texts of the same side are not compared, and a probe gets
    one link to each other side from a block at most.
    """
    def compare(table: pa.Table) -> pa.Table:
        # A group of long texts holds far more than a chunk; only its shingles are kept together.
        parts = [shingle_sets(chunk["text"], size) for chunk in text_chunks(table.to_batches(), "text")]
        values = np.concatenate([v for v, _ in parts])
        bounds = np.cumsum(np.concatenate([[0], *[np.diff(b) for _, b in parts]]), dtype=np.int64)
        counts, ids = np.diff(bounds), table["doc_id"].to_numpy()
        sides, probes = table["side"].to_numpy(), table["as_probe"].to_numpy(zero_copy_only=False)
        filled = np.flatnonzero((counts > 0) & ~probes)
        found_a, found_b = [], []
        for i in np.flatnonzero(probes & (counts > 0)) if len(filled) else []:
            own = values[bounds[i]:bounds[i + 1]]
            at = np.minimum(np.searchsorted(own, values), len(own) - 1)
            hits = np.concatenate([[0], np.cumsum(own[at] == values)])
            both = (hits[bounds[1:]] - hits[bounds[:-1]])[filled]
            near = filled[(100 * both >= percent * (counts[i] + counts[filled] - both)) & (sides[filled] != sides[i])]
            _, first = np.unique(sides[near], return_index=True)
            found_a += [ids[i]] * len(first)
            found_b += list(ids[near[first]])
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    return in_blocks(groups, texts).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept (the component's smallest doc_id stays).

    Documents are linked when their sets of ``size``-word shingles share at least ``percent``
    hundredths of their union; a text of fewer words is one shingle. Null and empty texts have no
    shingles and are linked with nothing. Rows that repeat a doc_id count as linked. A row whose
    doc_id is null has a null component and is kept. Other columns are ignored.
    """
    sketch = saved(sketches(docs, size), "sketches")
    sets = sketch.where("n_shingles > 0 and doc_id is not null")
    firsts = saved(sets.groupBy("set_key").agg(F.min("doc_id").alias("first")), "shingle-sets")
    of_set = sets.select("doc_id", "set_key").join(firsts, "set_key").select("doc_id", "first")
    same_id = of_set.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("z"), F.count("*").alias("n"))
    repeated = same_id.where("n > 1 and a != z").select("doc_id", "a").join(of_set, "doc_id").select("a", F.col("first").alias("b"))

    unlike = sets.join(firsts.withColumnRenamed("first", "doc_id"), ["set_key", "doc_id"]).select("doc_id", "signature")
    width = 4 * ROWS
    bands = unlike.select("doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("signature", i * width + 1, F.lit(width))))
    ).select("doc_id", F.xxhash64("pos", "col").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    buckets = saved(bands.join(shared, "band"), "buckets")

    stars = saved(buckets.where("doc_id != lead").select(F.col("lead").alias("grp"), "doc_id").distinct(), "stars")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    in_buckets = buckets.select("doc_id").distinct()
    texts = saved(split_by_ids(texts, in_buckets)[0].join(in_buckets, "doc_id", "left_semi"), "candidate-texts")
    groups = (stars.select("grp", "doc_id", F.col("doc_id").alias("side"), F.lit(False).alias("probe"))
              .union(stars.select("grp", "grp", "grp", F.lit(True)).distinct()))
    links = saved(confirmed_links(groups, texts, size, percent), "links")
    parts = connected_components(links)

    side = lambda frame, node, name: (frame.join(parts.select(F.col("node").alias(node), F.col("component").alias(name)), node, "left")
                                      .withColumn(name, F.coalesce(name, node)))
    placed = saved(side(side(buckets.where("n > 2"), "doc_id", "side"), "lead", "grp"), "placed")
    mixed = placed.groupBy("band").agg(F.min("side").alias("low"), F.max("side").alias("high")).where("low != high").select("band")
    open_groups = saved(placed.join(mixed, "band").select("grp", "doc_id", "side").distinct()
                        .withColumn("probe", F.col("side") != F.col("grp")), "open-groups")
    more = confirmed_links(open_groups, texts, size, percent)
    parts = connected_components(links.union(more).union(repeated))

    of_first = firsts.join(parts, F.col("first") == F.col("node"), "left").select("set_key", F.coalesce("component", "first").alias("component"))
    return (sketch.select("doc_id", "n_shingles", "set_key").join(of_first, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with one of each near-duplicate group: that with the smallest doc_id.

    Of rows that repeat a doc_id one stays. Rows without a doc_id all stay.
    """
    judged = saved(near_duplicates(docs, size, percent).select("doc_id", "kept"), "judged")
    dropped = saved(judged.where("not kept").select("doc_id").distinct(), "dropped")
    doubtful, rest = split_by_ids(docs, dropped)
    rest = rest.union(doubtful.join(dropped, "doc_id", "left_anti").select(docs.columns))
    repeated = judged.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return rest
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        rest.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by 80 % or more."""
    return near_duplicates(read_table(spark, folder, "documents"), size=4)
