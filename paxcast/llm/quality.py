"""Document quality from boosted trees over statistics of the text.

The trees are grown from histograms of a bounded sample of labelled documents and kept as flat
arrays, so that tasks score a batch of documents with a few NumPy steps per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from paxcast.llm.tables import schema_with
from paxcast.llm.words import SPACED, split_words, text_chunks
from paxcast.sources.tables import read_table

SAMPLE_ROWS = 20_000  # labelled documents that the trees are fitted on, at most
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT = 80, 4, 64, 0.15, 2.0


def _class_table(test) -> np.ndarray:
    return np.array([test(chr(b)) for b in range(128)] + [False] * 128, dtype=bool)


BYTE_CLASSES = {
    "upper": _class_table(str.isupper), "lower": _class_table(str.islower), "digit": _class_table(str.isdigit),
    "space": _class_table(str.isspace), "stop": _class_table(lambda c: c in ".,;:?"),
    "mark": _class_table(lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:?'\"-()"),
    "bar": _class_table(lambda c: c in "|<>{}"), "line": _class_table(lambda c: c == "\n"),
}


def statistics(texts: pa.Array) -> np.ndarray:
    """A row per text: shares of character classes, word lengths and repetition; all 0 without words."""
    words = split_words(texts, SPACED)
    counts, sizes = words.counts, np.diff(words.offsets)
    total = lambda values, bounds: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[bounds])
    per = lambda values, by: np.divide(values, by, out=np.zeros(len(by)), where=by > 0)
    columns = [per(total(table[words.data], words.offsets), sizes) for table in BYTE_CLASSES.values()]
    lengths = (words.ends - words.starts).astype(np.float64)
    mean = per(total(lengths, words.bounds), counts)
    columns += [np.log1p(counts), mean, np.sqrt(np.maximum(0, per(total(lengths**2, words.bounds), counts) - mean**2))]
    owner = words.text_of_word
    for size in (1, 2, 4):
        grams, whole = words.grams(size)
        order = np.lexsort([grams[whole], owner[whole]])
        sorted_grams, sorted_owner = grams[whole][order], owner[whole][order]
        new = np.concatenate([[True], (np.diff(sorted_owner) != 0) | (sorted_grams[1:] != sorted_grams[:-1])])[:len(sorted_grams)]
        columns.append(per(np.bincount(sorted_owner, new, len(counts)), np.bincount(sorted_owner, minlength=len(counts))))
    again = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])[:len(owner)]
    columns.append(per(total(again, words.bounds), counts))
    last = words.data[words.ends - 1] if len(owner) else words.data
    columns += [per(total(BYTE_CLASSES[c][last], words.bounds), counts) for c in ("mark", "stop")]
    return np.stack(columns, axis=1)


@dataclass
class Trees:
    """Complete binary trees: node i of a tree has the children 2 i + 1 and 2 i + 2."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        out, each = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            out += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-out))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for the log loss; without rows every score is 0.5, with one label near that label."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    trees = Trees(np.zeros((TREES, 2**DEPTH - 1), int), np.full((TREES, 2**DEPTH - 1), np.inf), np.zeros((TREES, 2**DEPTH)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return trees
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    margin = np.full(len(labels), trees.base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight, node = labels - chance, chance * (1 - chance), np.zeros(len(labels), int)
        for depth in range(DEPTH):
            width = 2**depth
            best, choice = np.zeros(width), np.full((width, 2), -1)
            for feature, limits in enumerate(cuts):
                if not len(limits):
                    continue
                key = node * BINS + binned[:, feature]
                left = [np.bincount(key, v, width * BINS).reshape(width, BINS).cumsum(1) for v in (slope, weight)]
                whole = [x[:, -1:] for x in left]
                value = lambda s, w: s**2 / (w + 1)
                gain = value(*left) + value(*(w - x for w, x in zip(whole, left, strict=True))) - value(*whole)
                gain = np.where((left[1] >= LEAST_WEIGHT) & (whole[1] - left[1] >= LEAST_WEIGHT), gain, 0)[:, :len(limits)]
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best + 1e-9
                best = np.where(better, gain.max(1), best)
                choice[better] = np.stack([np.full(width, feature), at], 1)[better]
            first = width - 1
            for i, (feature, at) in enumerate(choice):
                if feature >= 0:
                    trees.features[tree, first + i], trees.limits[tree, first + i] = feature, cuts[feature][at]
            feature, at = choice[node].T
            node = 2 * node + ((feature >= 0) & (binned[np.arange(len(node)), feature] > at))
        leaf = RATE * np.bincount(node, slope, 2**DEPTH) / (np.bincount(node, weight, 2**DEPTH) + 1)
        trees.leaves[tree] = leaf
        margin += leaf[node]
    return trees


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees fitted on at most ``sample_rows`` labelled documents, those first by a hash of their id."""
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("labelled"))
              .agg(F.max("quality").alias("label")).orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            values = pa.array(list(statistics(chunk["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([chunk["label"], values], ["label", "x"])

    texts = docs.select(F.col("doc_id").cast("long").alias("labelled"), "text")
    sample = texts.join(F.broadcast(chosen), "labelled").select(F.col("label").cast("int"), "text").mapInArrow(measure, "label int, x array<double>").toArrow()
    rows = sample["x"].combine_chunks().flatten().to_numpy().reshape(sample.num_rows, -1) if sample.num_rows else np.zeros((0, 1))
    order = np.lexsort(rows.T)  # the same trees in whatever order the rows arrive
    return fit_trees(rows[order], sample["label"].to_numpy()[order])


def with_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """The documents with ``score``, from 0 to 1, appended or replaced. Null texts score as empty ones."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            score = pa.array(shared.value.score(statistics(chunk["text"])))
            yield pa.RecordBatch.from_arrays([*chunk.columns, score], [*chunk.schema.names, "score"])

    return docs.mapInArrow(judge, schema_with(docs, "score", DoubleType()))


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more. Only texts go to Python, and only scores come back."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels))

    def judge(texts: pa.Array) -> pa.Array:
        chunks = text_chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
        return pa.array(np.concatenate([np.zeros(0), *[shared.value.score(statistics(chunk["text"])) for chunk in chunks]]))

    return docs.where(F.arrow_udf(judge, DoubleType())("text") >= 0.5)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; labels of a third of the documents are held out from fitting."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trees = learn_quality(docs, read_table(spark, folder, "labels").where(~_held_out()))
    return (with_quality(docs, trees)
            .select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
