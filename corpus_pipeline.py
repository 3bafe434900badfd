"""From raw documents to piece ids: the stages of a training corpus, one after the other.

Each stage takes (spark, docs, folder of the tables) and works on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxcast.llm import decontamination, near_duplicates, pieces, quality, repeated_passages
from paxcast.llm.tables import saved
from paxcast.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.without_low_quality(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeated_passages.without_repeated_passages(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_benchmark_quotes(docs, read_table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their piece ids; the text becomes what the ids decode to."""
    encoded = pieces.with_pieces(docs, pieces.model_bytes(), decoded=True)
    return encoded.drop("text").withColumnRenamed("decoded", "text")


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark quotes", drop_benchmark_quotes),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
