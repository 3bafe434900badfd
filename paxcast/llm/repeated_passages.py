"""Passages that repeat across documents, found in a sparse suffix array of the whole corpus.

Only suffixes that start at minimisers are kept: positions whose run of ``SEED`` words has the
smallest hash among ``STRIDE`` neighbouring ones. Equal passages keep equal positions, and every
passage of 50 words keeps at least one. Spark sorts the suffixes globally; those that begin alike
are then adjacent. Around suffixes that several documents hold, every run of 50 words is looked up
by its hash, and of equal runs the one in the document with the smallest doc_id is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paxcast.llm.firsts import with_first_document
from paxcast.llm.tables import saved, split_by_ids
from paxcast.llm.words import SPACED, split_words, text_chunks, window_minima
from paxcast.sources.tables import read_table

MIN_WORDS = 50
SEED = 30
STRIDE = MIN_WORDS - SEED + 1

SUFFIXES = "seed long, doc_id long, mark int, word int"
ORDER = ["seed", "doc_id"]
RUNS = "run long, doc_id long, mark int, first_word int"


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, "text"):
        words = split_words(chunk["text"], SPACED)
        seeds, whole = words.grams(SEED)
        at = window_minima(np.where(whole, seeds, np.uint64(2**64 - 1)), STRIDE)
        at = at[whole[at]]
        text = words.text_of_word[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(seeds[at].view(np.int64)), chunk["doc_id"].take(pa.array(text)), chunk["mark"].take(pa.array(text)),
             pa.array((at - words.bounds[:-1][text]).astype(np.int32))], [c.split()[0] for c in SUFFIXES.split(", ")])


def _held_by_several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those whose seed stands in several documents, or may go on in another batch."""
    for batch in batches:
        if batch.num_rows:
            seed, doc = batch["seed"].to_numpy(), batch["doc_id"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], seed[1:] != seed[:-1]]))
            ends = np.append(starts[1:], len(seed))
            several = doc[starts] != doc[ends - 1]
            several[[0, -1]] = True
            yield batch.filter(pa.array(np.repeat(several, ends - starts)))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of 50 words around the given seeds."""
    for chunk in text_chunks(batches, "text"):
        words = split_words(chunk["text"], SPACED)
        runs, whole = words.grams(MIN_WORDS)
        seeds = chunk["words"]
        at = seeds.flatten().to_numpy() + np.repeat(words.bounds[:-1], np.asarray(pc.list_value_length(seeds)))
        # A run holds the seed if it begins at it or up to STRIDE - 1 words before.
        turns = np.zeros(len(whole) + 1, np.int64)
        np.add.at(turns, np.maximum(at - STRIDE + 1, words.bounds[:-1][words.text_of_word[at]]), 1)
        np.add.at(turns, at + 1, -1)
        at = np.flatnonzero((np.cumsum(turns)[:-1] > 0) & whole)
        text = words.text_of_word[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs[at].view(np.int64)), chunk["doc_id"].take(pa.array(text)), chunk["mark"].take(pa.array(text)),
             pa.array((at - words.bounds[:-1][text]).astype(np.int32))], [c.split()[0] for c in RUNS.split(", ")])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, mark, first_word, n_words, kept_doc_id): passages that another document holds too.

    A passage has 50 words or more, cut at white space, A-Z as a-z. Its copy in the document with the
    smallest doc_id is kept and has no row. Touching passages are one row. Repetition within one
    document alone does not count. ``mark`` is Spark's
    ``hash(text)``; with doc_id it names the text, also where ids repeat. Null and short texts and
    rows without a doc_id have no passages. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("mark"))
    suffixes = texts.mapInArrow(_suffixes, SUFFIXES).repartitionByRange(*ORDER, "mark", "word").sortWithinPartitions(*ORDER)
    seeds = saved(suffixes.mapInArrow(_held_by_several, SUFFIXES).groupBy("doc_id", "mark").agg(F.collect_set("word").alias("words")), "seeds")
    runs = split_by_ids(texts, seeds.select("doc_id"))[0].join(seeds, ["doc_id", "mark"]).select("doc_id", "mark", "text", "words").mapInArrow(_runs, RUNS)
    found = (with_first_document(runs, "run", "runs")
             .select("doc_id", "mark", "first_word", (F.col("first_word") + MIN_WORDS).alias("end_word"), F.col("other_id").alias("kept_doc_id")))
    in_text = Window.partitionBy("doc_id", "mark").orderBy("first_word", "end_word")
    earlier = F.max("end_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("new", (F.coalesce(earlier, F.lit(-1)) < F.col("first_word")).cast("int"))
            .withColumn("passage", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "mark", "passage")
            .agg(F.min("first_word").alias("first_word"), (F.max("end_word") - F.min("first_word")).alias("n_words"),
                 F.min("kept_doc_id").alias("kept_doc_id"))
            .drop("passage"))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = texts.to_pylist()
    for i, cuts in enumerate(spans.to_pylist()):
        if cuts:
            words = split_words(texts.slice(i, 1), SPACED)
            starts, data, at, kept = np.append(words.starts, len(words.data)), words.data, 0, []
            for cut in sorted(cuts, key=lambda c: c["first_word"]):
                kept.append(data[at:starts[cut["first_word"]]].tobytes())
                at = starts[cut["first_word"] + cut["n_words"]]
            out[i] = b"".join([*kept, data[at:].tobytes()]).decode()
    return pa.array(out, pa.string())


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; n_chars, where it exists, counts what is left.

    One copy of each passage stays. A document that was nothing else keeps its row, with an empty text.
    """
    spans = (repeated_passages(docs).groupBy(F.col("doc_id").alias("cut_id"), F.col("mark").alias("cut_mark"))
             .agg(F.collect_list(F.struct("first_word", "n_words")).alias("cuts")))
    spans = saved(spans, "passages").hint("shuffle_hash")
    cut, whole = split_by_ids(docs, spans.select("cut_id"))
    joined = cut.alias("d").join(spans.alias("s"), (F.col("d.doc_id") == F.col("s.cut_id")) & (F.hash("d.text") == F.col("s.cut_mark")), "left")
    text = F.arrow_udf(_without, StringType())(F.col("d.text"), F.col("s.cuts"))
    kept = joined.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]).union(whole)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that a document with a smaller id holds already."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("mark")
