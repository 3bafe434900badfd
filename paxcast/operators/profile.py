"""Table profiles and data-quality checks for booking tables.

Each profile is one aggregate pass whose single result row is unpivoted,
so the cost is one scan however many columns a table has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from paxcast.functions import booking_columns as bc
from paxcast.sources import store


def _is_missing(df: DataFrame, c: str):
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_audit(df: DataFrame) -> DataFrame:
    """Per column, in table order: rows, NULL count (NaN included) and whether any."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = counts.select(
        "_rows", F.inline(F.array(*[
            F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(cols)])))
    return stacked.select("column_name", F.col("_rows").alias("rows"), "nulls",
                          (F.col("nulls") > 0).alias("any_null"))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: stored type, the table's row and column counts, non-NULL count."""
    cols = df.columns
    types = dict(df.dtypes)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"_n{i}").alias("non_null"))
        for i, c in enumerate(cols)])))
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name", "data_type",
                          F.col("_rows").alias("rows"), F.lit(len(cols)).alias("columns"),
                          "non_null")


# Sketch sizes: distinct counts are off by about 0.8 %, ranks of quantiles by about 0.4 %.
HLL_LOG_SIZE = 14
KLL_SIZE = 800
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def add_to_profile(table: str, batch: DataFrame, batch_id: str, quantile_columns: tuple[str, ...] = ("PAX",)) -> None:
    """Store a batch's counts and sketches, a row per column; a batch that comes again replaces itself.

    ``quantile_columns`` hold whole numbers and get quartiles.
    """
    def summary(i: int, name: str) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("non_null"),
                        F.col(f"_d{i}").alias("distinct_sketch"), F.col(f"_q{i}").alias("quantile_sketch"))

    aggregates = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(batch.columns):
        value = F.col(f"`{name}`")
        quantiles = F.kll_sketch_agg_bigint(value, KLL_SIZE) if name in quantile_columns else F.lit(None).cast("binary")
        aggregates += [F.count(value).alias(f"_n{i}"), quantiles.alias(f"_q{i}"),
                       # Hashed first, as the sketch would leave out empty text.
                       F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_LOG_SIZE).alias(f"_d{i}")]
    rows = batch.agg(*aggregates).select(F.inline(F.array(*[summary(i, c) for i, c in enumerate(batch.columns)])))
    store.put_batch(table, rows, batch_id)


def current_profile(spark: SparkSession, table: str) -> DataFrame:
    """Per column over all batches: rows, non_null, distinct_values (estimated) and quartiles where kept."""
    merged = spark.read.parquet(table).groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("non_null").alias("non_null"),
        F.hll_union_agg("distinct_sketch").alias("d"),
        F.kll_merge_agg_bigint(F.when(F.col("non_null") > 0, F.col("quantile_sketch"))).alias("q"),
        F.max(F.col("quantile_sketch").isNotNull() & (F.col("non_null") > 0)).alias("ranked"))
    quartiles = [F.when(F.col("ranked"), F.kll_sketch_get_quantile_bigint("q", F.lit(rank))).alias(name)
                 for name, rank in QUARTILES.items()]
    return merged.select("column_name", "rows", "non_null", F.hll_sketch_estimate("d").alias("distinct_values"), *quartiles)


def class_counts(rows: DataFrame, label: str = "FLOWN_STATUS") -> DataFrame:
    return rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def key_counts(rows: DataFrame, key: str = "PNR_KEY", name: str = "tickets") -> DataFrame:
    """Rows per distinct non-NULL key."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_values(rows: DataFrame, column: str, k: int = 10, count_name: str = "rows") -> DataFrame:
    """The ``k`` most frequent non-NULL values, ties by the smaller value, ranked 1..k.

    The ordering and limit run as a distributed top-k; the rank is added
    to the at most ``k`` remaining rows.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(column).asc()).limit(k)
    order = Window.orderBy(F.col(count_name).desc(), F.col(column).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), column, count_name)


def duplicate_keys(rows: DataFrame, key: str = "PNR_KEY",
                   row_columns: list[str] | None = None) -> DataFrame:
    """Keys held by two or more rows, with the number of distinct full rows."""
    row_columns = row_columns or [c for c in rows.columns if c != key]
    return (rows.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in row_columns])).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .withColumn("exact_repeats_only", F.col("distinct_rows") == 1))


VALID_STATUSES = [bc.FLOWN, bc.CANCELLED]


def validation_reasons(bookings: DataFrame, labelled: bool) -> DataFrame:
    """Add ``reasons`` (comma-joined, fixed order) and ``quarantined``.

    key: no booking key; departure: no day or month; pax: no passenger
    band; agent: no agent; label (training only): status is not exactly
    FLOWN or CANCELLED.
    """
    checks = [
        (F.col("PNR_KEY").isNull(), "key"),
        (F.col("DAY").isNull() | F.col("MONTH").isNull(), "departure"),
        (F.col("PAX_BIN").isNull(), "pax"),
        (F.col("inc_agent_no").isNull(), "agent"),
    ]
    if labelled:
        checks.append((~F.coalesce(F.col("PNR_TYPE").isin(VALID_STATUSES), F.lit(False)), "label"))
    parts = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))
    reasons = F.when(F.size(parts) > 0, F.array_join(parts, ","))
    return bookings.withColumn("reasons", reasons).withColumn(
        "quarantined", F.col("reasons").isNotNull())
