"""Keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from paxcast.session import work_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to a new folder beside the checkpoints and read from there.

    This cuts the lineage, so that a lost executor costs a read and not a recomputation.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


# Bits of the filter in ``split_by_ids``, in Spark's bitmaps of 32,768: 8 MB, however many ids there are.
FILTER_BITS = 1 << 26


def split_by_ids(rows: DataFrame, ids: DataFrame, name: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The rows whose id may be among ``ids`` (one column), and those whose id surely isn't.

    A join with ``ids`` then has to move only the first, so long texts that no join needs stay where
    they are. A filter of fixed size decides: the more ids, the more other rows are among the first.
    Rows without an id are among the second.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS)) + 1

    held = ids.toDF("_id").where("_id is not null").select(slot("_id").alias("_slot"))
    maps = held.groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    maps = saved(maps, "id-filter")
    place = F.bitmap_bit_position(slot(name))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)) & F.col(name).isNotNull()
    marked = rows.join(F.broadcast(maps), F.bitmap_bucket_number(slot(name)) == F.col("_bucket"), "left")
    return marked.where(found).select(rows.columns), marked.where(~found).select(rows.columns)


def schema_with(frame: DataFrame, name: str, kind: DataType) -> StructType:
    """The frame's schema and one more column."""
    return StructType([*frame.schema.fields, StructField(name, kind)])
