"""Language of a text by compression: the language whose sample helps most to compress it.

Passages drawn from labelled texts become one raw zstandard dictionary per language. A text is
compressed in short pieces with every dictionary in turn, so that the dictionary counts everywhere
in a long text, and the smallest total wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.sources.tables import read_table

PASSAGES, PASSAGE_CHARS = 700, 200  # the sample of one language; passages come from any place of a text
PIECE_BYTES = 256
LEVEL = 6
MIN_MARGIN = 0.01  # by how much the runner-up must be larger for a certain result
UNKNOWN = "und"

HAS_LETTER = r"\p{L}"


@dataclass
class Languages:
    """Languages and their samples, the one with most labelled texts first."""

    names: list[str]
    samples: list[bytes]

    def __getstate__(self) -> dict:
        return {"names": self.names, "samples": self.samples}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for sample in self.samples:
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                                 write_checksum=False, write_dict_id=False))
        return made

    def sizes(self, text: str) -> np.ndarray:
        """Bytes that the whole text takes with each language's sample."""
        data = memoryview(text.encode())
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        return np.array([sum(len(c.compress(piece)) for piece in pieces) for c in self._compressors], dtype=float)

    def judge(self, text: str) -> tuple[str, float, bool]:
        """The best language, its weight against the others (halved by each byte more), and whether it is certain."""
        sizes = self.sizes(text)
        best = int(np.argmin(sizes))
        others = np.delete(sizes, best)
        certain = not len(others) or others.min() >= (1 + MIN_MARGIN) * sizes[best]
        return self.names[best], float(1 / np.exp2(sizes[best] - sizes).sum()), bool(certain)


def learn_languages(docs: DataFrame) -> Languages:
    """Samples of at most ``PASSAGES`` passages per value of ``lang``, chosen by the texts' hashes.

    Copies of a text count once. Rows without language or without a letter teach nothing.
    """
    text = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER)).select(
        F.col("lang").cast("string").alias("lang"), "text", F.xxhash64("text").alias("draw"))
    start = F.pmod("draw", F.greatest(F.lit(1), F.length("text") - PASSAGE_CHARS + 1)).cast("int") + 1
    drawn = (text.select("lang", F.pmod(F.xxhash64("draw"), F.lit(PASSAGES)).alias("bucket"),
                         F.struct("draw", F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("passage")).alias("one"))
             .groupBy("lang", "bucket").agg(F.min("one")["passage"].alias("passage")))
    samples: dict[str, list[str]] = {}
    for row in drawn.orderBy("lang", "bucket").collect():  # PASSAGES rows a language at most
        samples.setdefault(row["lang"], []).append(row["passage"])
    sizes = {r["lang"]: r["count"] for r in docs.groupBy(F.col("lang").cast("string").alias("lang")).count().collect()}
    names = sorted(samples, key=lambda name: (-sizes[name], name))
    return Languages(names, ["\n".join(samples[name]).encode() for name in names])


def language_of(text: str | Column, languages: Languages) -> Column:
    """A struct of lang_pred, score (0 to 1) and certain for whole texts.

    Null texts and texts without a letter are ``und`` with score 0 and not certain, and so is every
    text if no language was learned. Where the runner-up is less than ``MIN_MARGIN`` larger, the
    result is rejected: lang_pred still names the best guess, but certain is false. Equal sizes go to
    the language with more labelled texts.
    """
    @F.pandas_udf("lang_pred string, score double, certain boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        judged = [languages.judge(t) if t is not None else (None, None, None) for t in texts]
        return pd.DataFrame(judged, columns=["lang_pred", "score", "certain"])

    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("certain"))
    if not languages.names:
        return unknown
    usable = F.coalesce(text.rlike(HAS_LETTER), F.lit(False))
    return F.when(usable, judge(F.when(usable, text))).otherwise(unknown)


def with_language(docs: DataFrame, languages: Languages) -> DataFrame:
    """The documents with columns lang_pred, score and certain, in place of any of these names."""
    names = ["lang_pred", "score", "certain"]
    judged = docs.withColumn("_language", language_of("text", languages))
    return judged.select(*[c for c in docs.columns if c not in names], *[f"_language.{name}" for name in names])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages = learn_languages(docs.where(~held_out))
    found = with_language(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")
