"""Large headed CSV files whose quoted text may hold line breaks, read by many tasks.

A task that starts in the middle of a file can't see whether it starts inside a quoted value. So
the quotes of every file part are counted first; a part starts inside one if the parts before it
hold an odd number. Each task then puts its lines together to records. Records that reach over the
end of a part come in pieces and are joined afterwards. Quotes must be written as the format asks:
values that hold one are quoted, and inner ones doubled.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxcast.sources.csv_io import MISSING_TOKENS

PART_BYTES = 128 << 20
SMALL_FILE_BYTES = 4 << 20  # what opening a file costs, in bytes read

GOOD, MALFORMED, PIECE = "good", "malformed", "piece"


def _parsed(text: str, header: str, columns: list[str], missing: list[str], closed: bool = True) -> tuple:
    """Kind, values of ``columns``, reason and record of one record's text."""
    csv.field_size_limit(sys.maxsize)
    names, fields = next(csv.reader([header])), next(csv.reader([text]))
    reason = ("unclosed quote" if not closed else "too few fields" if len(fields) < len(names)
              else "too many fields" if len(fields) > len(names) else None)
    if reason:
        return (MALFORMED, *[None] * len(columns), reason, text)
    values = [fields[names.index(c)] for c in columns]
    return (GOOD, *[None if v in missing else v for v in values], None, None)


def _file_parts(lines: DataFrame) -> DataFrame:
    """A row per file part: whether it starts inside quotes, and its file's header line."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    parts = lines.withColumn("line", F.monotonically_increasing_id()).groupBy("place", "start").agg(
        F.sum(quotes).alias("quotes"), F.min_by("value", "line").alias("first"))
    order = Window.partitionBy("place").orderBy("start")
    before = F.coalesce(F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    header = F.first("first").over(order)
    return parts.select("place", "start", (before % 2 == 1).alias("inside"), header.alias("header"))


def load_records(spark: SparkSession, path: str, columns: list[str], table: str,
                 missing_tokens: list[str] | None = None, part_bytes: int = PART_BYTES) -> None:
    """Write every record of the CSV files under ``path`` to ``table``: good ones, and malformed ones apart.

    ``good_records`` and ``malformed_records`` read the two. Columns bind by header name, and all values
    stay text. A record is malformed if it has more or fewer fields than its file's header, or if its
    last quote is never closed. A header is one line. Empty lines are no records. A task reads at most
    ``part_bytes`` of a file.
    """
    missing = MISSING_TOKENS if missing_tokens is None else missing_tokens
    # Both passes must cut the files in the same places, even if executors come or go in between.
    reader = spark.newSession()
    for name, value in (("minPartitionNum", spark.sparkContext.defaultParallelism), ("maxPartitionBytes", part_bytes),
                        ("openCostInBytes", min(part_bytes, SMALL_FILE_BYTES))):
        reader.conf.set(f"spark.sql.files.{name}", str(value))
    lines = reader.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_path").alias("place"),
        F.col("_metadata.file_block_start").alias("start"))
    parts = _file_parts(lines).checkpoint(eager=True)
    for row in parts.groupBy("header").agg(F.min("place").alias("place")).collect():  # a row per kind of header
        lacking = [c for c in columns if c not in next(csv.reader([row["header"]]), ())]
        if lacking:
            raise ValueError(f"{row['place']}: header lacks column(s) {lacking}; found {row['header']}")
    texts = ", ".join(f"`{c}` string" for c in columns)
    record = f"kind string, {texts}, reason string, record string"
    schema = f"file string, place string, start long, tail boolean, header string, {record}"

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, inside, began_before, at_header = None, [], False, False, False

        def piece(tail: bool) -> tuple:
            return (*part, tail, header, PIECE, *[None] * len(columns), None, "\n".join(held))

        for batch in batches:
            rows = []
            for value, *here, starts_inside, header_line in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if here != part:
                    if held:
                        rows.append(piece(not began_before))
                    part, held, header = here, [], header_line
                    inside = began_before = starts_inside
                    at_header = here[2] == 0
                held.append(value)
                inside ^= value.count('"') % 2 == 1
                if inside:
                    continue
                if began_before:
                    rows.append(piece(False))
                elif not at_header and held != [""]:
                    rows.append((*part, None, None, *_parsed("\n".join(held), header, columns, missing)))
                held, began_before, at_header = [], False, False
            yield as_batch(rows)
        if held:
            yield as_batch([piece(not began_before)])

    names = ["file", "place", "start", "tail", "header", "kind", *columns, "reason", "record"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.bool_(), *[pa.string()] * (len(names) - 4)]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        found = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds, strict=True)], names)

    # A broadcast join keeps the lines in order; there is one row per file part.
    told = lines.join(F.broadcast(parts), ["place", "start"]).select("value", "file", "place", "start", "inside", "header")
    told.mapInArrow(assemble, schema).write.partitionBy("kind").parquet(table)

    # A record's pieces: the tail of one part, whole parts, and the head of another.
    pieces = reader.read.schema(schema).parquet(table).where(F.col("kind") == PIECE)
    order = Window.partitionBy("place").orderBy("start", "tail")
    joined = pieces.withColumn("number", F.count_if("tail").over(order)).groupBy("file", "place", "number").agg(
        F.array_sort(F.collect_list(F.struct("start", "tail", "record"))).alias("pieces"), F.first("header").alias("header"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield as_batch([(file, None, None, None, None, *_parsed(text, header, columns, missing, text.count('"') % 2 == 0))
                            for file, text, header in zip(*[c.to_pylist() for c in batch.columns], strict=True)])

    whole = joined.select("file", F.array_join("pieces.record", "\n").alias("record"), "header")
    whole.mapInArrow(parse, schema).write.mode("append").partitionBy("kind").parquet(table)


def good_records(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """File name and values of the well-formed records."""
    schema = f"file string, {', '.join(f'`{c}` string' for c in columns)}, kind string"
    return spark.read.schema(schema).parquet(table).where(F.col("kind") == GOOD).select("file", *columns)


def malformed_records(spark: SparkSession, table: str) -> DataFrame:
    """File name, reason and whole text of the quarantined records."""
    rows = spark.read.schema("file string, reason string, record string, kind string").parquet(table)
    return rows.where(F.col("kind") == MALFORMED).select("file", "reason", "record")
