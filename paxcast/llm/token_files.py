"""Token ids of a corpus as Parquet files that can be read in part.

A row holds a document's ids as a list. Files follow doc_id order; ids are dictionary encoded, row
groups and pages are kept small, and their indexes let a reader fetch the documents it wants.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from paxcast.llm.tables import saved
from paxcast.llm.words import text_chunks
from paxcast.session import work_dir
from paxcast.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
KEPT_WORDS = 1_000_000  # words whose ids a Python worker remembers; beyond that it starts anew
WRITE_OPTIONS = {
    "compression": "zstd", "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10), "parquet.page.row.count.limit": "1000",
}


class WordIds(dict):
    """Ids, as packed 32-bit numbers, of the words asked for, for tokenizers that keep words apart.

    Words of printable ASCII and accented Latin letters are cut by the tokenizer's own pattern and
    each part goes straight to its merges. All other words take the tokenizer's whole path.
    """

    def __init__(self, tokenizer: Tokenizer, description: dict):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        steps = (description["pre_tokenizer"] or {}).get("pretokenizers", [])
        kinds = [s["type"] for s in steps], [n["type"] for n in (description["normalizer"] or {}).get("normalizers", [])]
        self.cut = None
        if kinds == (["Split", "ByteLevel"], ["NFC", "Replace", "Lowercase"]):
            self.cut = regex.compile(steps[0]["pattern"]["Regex"]).findall
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}
        # Special tokens are found before words are cut, so a word with the first character of one isn't plain.
        special = {ord(t["content"][0]) for t in description["added_tokens"]}
        self.plain = {chr(i) for i in [*range(0x21, 0x7F), *self.letters] if i not in special}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if not self.cut or not self.plain.issuperset(word):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            lower = word.lower()
            parts = [lower] if lower.isalpha() else self.cut(lower)
            if parts == [word]:
                ids = array("I", [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.letters))]).tobytes()
            else:
                ids = b"".join([self[part] for part in parts])
        self[word] = ids
        return ids


@cache
def _tokenizer(description: str) -> tuple[Tokenizer, WordIds | None]:
    """One per Python worker, with the ids of words seen so far if the tokenizer drops white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    tokenizer = Tokenizer.from_str(description)
    split = tokenizer.pre_tokenizer and [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a b")]
    return tokenizer, WordIds(tokenizer, json.loads(description)) if split == ["a", "b"] else None


def token_ids(texts: list[str | None], description: str) -> list[bytes]:
    """Packed 32-bit ids of each text.

    A tokenizer that drops white space never joins what it separates, so that words can be encoded one
    by one, each distinct word once. Others encode whole texts.
    """
    tokenizer, known = _tokenizer(description)
    if known is None:
        return [array("I", found.ids).tobytes() for found in tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
    return [b"".join(map(known.__getitem__, (t or "").replace("\n", " ").split(" "))) for t in texts]


def write_token_files(docs: DataFrame, description: str, path: str, end_id: int = END_ID) -> None:
    """Write (doc_id, tokens) for every document, ``end_id`` last, in ascending doc_id order.

    ``description`` is a tokenizer's JSON text. Null and empty texts have the end id alone. Rows
    without a doc_id come first; rows that share one are ordered by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)
    end = np.array([end_id], np.uint32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            packed = [ids + end for ids in token_ids(chunk["text"].to_pylist(), shared.value)]
            bounds = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], ids], ["doc_id", "tokens"])

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id long, tokens array<int>").write.options(**WRITE_OPTIONS).parquet(path))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = batch["tokens"].flatten().to_numpy(), np.cumsum([0, *batch["tokens"].value_lengths().to_pylist()])
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["file"], batch["row"], pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                                             ["doc_id", "file", "row", "n_tokens", "ids_crc32"])

    rows = (spark.read.parquet(path).select("doc_id", "tokens", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
            .mapInArrow(measure, "doc_id long, file string, row long, n_tokens long, ids_crc32 long"))
    rows = saved(rows, "token-index")  # used twice below; the ids are read once
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    before = Window.orderBy(F.asc_nulls_first("first"), "file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    starts = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    in_file = Window.partitionBy("file").orderBy("row")
    return (rows.withColumn("through", F.sum("n_tokens").over(in_file)).join(starts, "file")
            .select("doc_id", (F.col("file_start") + F.col("through") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids and return what the files hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        description = file.read()
    path = work_dir(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), description, path)
    return token_index(spark, path)
