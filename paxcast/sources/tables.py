"""Reading the stored tables.

Tables are Parquet folders or files named ``<root>/<name>.parquet``. Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOOKING_TABLES = ("group_pnr", "group_pnr_score", "pnr_ticket", "pnr_ssr",
                  "pnr_actuals", "pnr_pax_hist", "agent_master")
IMAGE_TABLES = ("face_images", "face_boxes")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def with_file_position(spark: SparkSession, path: str, column: str = "row_pos") -> DataFrame:
    """Read a Parquet table with each row's 0-based position in file order.

    Positions come from the scan's ``_metadata`` (file name and row index
    within the file) plus the row counts of the files before it, which is a
    small per-file aggregate. No row is moved through one task.
    """
    df = spark.read.parquet(path)
    data_cols = df.columns
    meta = df.select(*data_cols,
                     F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row_index"))
    counts = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file: bounded by the file count, not the row count.
    rows = sorted(counts.collect(), key=lambda r: r["_file"])
    offsets, total = [], 0
    for r in rows:
        offsets.append((r["_file"], total))
        total += r["_n"]
    if len(offsets) == 1:
        return meta.select(*data_cols, F.col("_row_index").alias(column))
    offset_df = spark.createDataFrame(offsets, "_file string, _offset long")
    return (meta.join(F.broadcast(offset_df), "_file")
            .select(*data_cols, (F.col("_offset") + F.col("_row_index")).alias(column)))


def read_positioned(spark: SparkSession, root: str, name: str,
                    column: str = "row_pos") -> DataFrame:
    return with_file_position(spark, table_path(root, name), column)
