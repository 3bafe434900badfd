"""Jobs over the booking tables: keys, raw features, rates and profiles.

Every job takes a session and the folder holding the tables and returns
a DataFrame. Constants ending in ``_SQL`` are independent DuckDB
statements over the same tables (registered as views under their names)
that state what the job returns; the tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.functions import booking_columns as bc
from paxcast.functions import sql_fragments as q
from paxcast.operators import agents, features, profile, rates
from paxcast.session import work_dir
from paxcast.sources.bookings import KEY_SOURCES, load_parquet_dataset, load_training_bookings, with_key
from paxcast.sources.tables import BOOKING_TABLES, read_table


def training_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Training bookings keyed and with raw features; tickets and requests keyed alike."""
    return load_parquet_dataset(spark, root, "train").bookings


LOAD_BOOKINGS_SQL = f"""
SELECT REC_LOCATOR, PNR_CREATION_DATE, FIRST_DEPARTURE_DATE, FIRST_SEGMENTS_DTL, PAX, inc_agent_no,
       PNR_TYPE, PNR_KEY, DAY, MONTH, {q.quarter_sql('MONTH')} AS QUARTER, OD, PAX_BIN, FLOWN_STATUS
FROM ({q.train_features_cte()})
"""


def all_booking_keys(spark: SparkSession, root: str) -> DataFrame:
    """The key of every row of the two booking tables and the two evidence tables."""
    parts = []
    for name in ("group_pnr", "group_pnr_score", "pnr_ticket", "pnr_ssr"):
        loc, date = KEY_SOURCES[name]
        parts.append(read_table(spark, root, name).select(
            F.lit(name).alias("src"), F.col(loc).alias("locator"), F.col(date).alias("date_text"),
            bc.booking_key(loc, date).alias("PNR_KEY")))
    return reduce(DataFrame.unionByName, parts)


BOOKING_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS src, {loc} AS locator, {date} AS date_text, {q.key_sql(loc, date)} AS PNR_KEY "
    f"FROM {name}"
    for name, (loc, date) in KEY_SOURCES.items() if name in ("group_pnr", "group_pnr_score", "pnr_ticket", "pnr_ssr"))


def departure_day_month(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "group_pnr").select(
        "FIRST_DEPARTURE_DATE", bc.departure_day().alias("DAY"), bc.departure_month().alias("MONTH"))


DEPARTURE_DAY_MONTH_SQL = f"SELECT FIRST_DEPARTURE_DATE, {q.day_sql()} AS DAY, {q.month_sql()} AS MONTH FROM group_pnr"


def departure_quarter(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "group_pnr").select(
        "FIRST_DEPARTURE_DATE", bc.departure_month().alias("MONTH")).withColumn(
        "QUARTER", bc.quarter_of_month("MONTH"))


DEPARTURE_QUARTER_SQL = (f"SELECT FIRST_DEPARTURE_DATE, MONTH, {q.quarter_sql('MONTH')} AS QUARTER FROM "
                         f"(SELECT FIRST_DEPARTURE_DATE, {q.month_sql()} AS MONTH FROM group_pnr)")


def route_origin_destination(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "group_pnr").select("FIRST_SEGMENTS_DTL", bc.route_od().alias("OD"))


ROUTE_OD_SQL = f"SELECT FIRST_SEGMENTS_DTL, {q.od_sql()} AS OD FROM group_pnr"


def passenger_band(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "group_pnr").select("PAX", bc.pax_band().alias("PAX_BIN"))


PAX_BIN_SQL = f"SELECT PAX, {q.pax_bin_sql()} AS PAX_BIN FROM group_pnr"


def flown_label(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "group_pnr").select("PNR_TYPE", bc.flown_label().alias("FLOWN_STATUS"))


ENCODE_LABEL_SQL = f"SELECT PNR_TYPE, {q.flown_sql()} AS FLOWN_STATUS FROM group_pnr"


# ---------------------------------------------------------------- validation

def _checked_bookings(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for name, labelled in (("group_pnr", True), ("group_pnr_score", False)):
        ds = load_parquet_dataset(spark, root, "train" if labelled else "score")
        checked = profile.validation_reasons(ds.bookings, labelled)
        parts.append(checked.select(F.lit(name).alias("src"), "REC_LOCATOR", "PNR_CREATION_DATE",
                                    "PNR_KEY", "quarantined", "reasons"))
    return reduce(DataFrame.unionByName, parts)


def write_validated(checked: DataFrame, folder: str) -> tuple[str, str]:
    """Write clean rows and quarantined rows (with reasons) as two tables."""
    clean, quarantine = f"{folder}/clean", f"{folder}/quarantine"
    checked.where(~F.col("quarantined")).drop("quarantined", "reasons").write.mode("overwrite").parquet(clean)
    checked.where(F.col("quarantined")).drop("quarantined").write.mode("overwrite").parquet(quarantine)
    return clean, quarantine


def validate_bookings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Check both booking tables, write clean and quarantined rows, return all rows checked."""
    folder = folder or work_dir(spark, "validated-bookings")
    clean, quarantine = write_validated(_checked_bookings(spark, root), folder)
    back_clean = spark.read.parquet(clean).withColumns(
        {"quarantined": F.lit(False), "reasons": F.lit(None).cast("string")})
    back_q = spark.read.parquet(quarantine).withColumn("quarantined", F.lit(True))
    cols = ["src", "REC_LOCATOR", "PNR_CREATION_DATE", "PNR_KEY", "quarantined", "reasons"]
    return back_clean.select(*cols).unionByName(back_q.select(*cols))


def _reasons_sql(source: str, labelled: bool) -> str:
    label = ("CASE WHEN PNR_TYPE IS NULL OR PNR_TYPE NOT IN ('FLOWN', 'CANCELLED') THEN 'label' END"
             if labelled else "NULL")
    return f"""
SELECT '{source}' AS src, REC_LOCATOR, PNR_CREATION_DATE, PNR_KEY,
       NULLIF(concat_ws(',', CASE WHEN PNR_KEY IS NULL THEN 'key' END,
                        CASE WHEN DAY IS NULL OR MONTH IS NULL THEN 'departure' END,
                        CASE WHEN PAX_BIN IS NULL THEN 'pax' END,
                        CASE WHEN inc_agent_no IS NULL THEN 'agent' END, {label}), '') AS reasons
FROM ({q.train_features_cte(source, labelled)})"""


VALIDATE_BOOKINGS_SQL = f"""
SELECT src, REC_LOCATOR, PNR_CREATION_DATE, PNR_KEY, reasons IS NOT NULL AS quarantined, reasons
FROM ({_reasons_sql('group_pnr', True)} UNION ALL {_reasons_sql('group_pnr_score', False)})
"""


# ---------------------------------------------------------------- agents

def agent_enrich(spark: SparkSession, root: str) -> DataFrame:
    b = read_table(spark, root, "group_pnr").select("REC_LOCATOR", "PNR_CREATION_DATE", "inc_agent_no")
    return agents.enrich_with_agents(b, read_table(spark, root, "agent_master")).select(
        "REC_LOCATOR", "PNR_CREATION_DATE", "inc_agent_no", "AGENT_TYPE", "AGENT_CATEGORY")


_AGENTS_SQL = "(SELECT DISTINCT INC_AGENT_CODE, AGENT_TYPE, AGENT_CATEGORY FROM agent_master)"

AGENT_ENRICH_SQL = f"""
SELECT b.REC_LOCATOR, b.PNR_CREATION_DATE, b.inc_agent_no, coalesce(a.AGENT_TYPE, 'UNKNOWN') AS AGENT_TYPE,
       a.AGENT_CATEGORY
FROM group_pnr b LEFT JOIN {_AGENTS_SQL} a ON b.inc_agent_no = a.INC_AGENT_CODE
"""


def agent_type_flown_rate(spark: SparkSession, root: str) -> DataFrame:
    b = read_table(spark, root, "group_pnr").select("inc_agent_no", bc.flown_label().alias("FLOWN_STATUS"))
    enriched = agents.enrich_with_agents(b, read_table(spark, root, "agent_master"))
    counts = enriched.groupBy("AGENT_TYPE", "AGENT_CATEGORY").agg(
        F.sum("FLOWN_STATUS").cast("bigint").alias("flown_count"), F.count(F.lit(1)).alias("total_count"))
    return counts.withColumn("percent", F.col("flown_count") / F.col("total_count"))


AGENT_TYPE_FLOWN_RATE_SQL = f"""
SELECT coalesce(a.AGENT_TYPE, 'UNKNOWN') AS AGENT_TYPE, a.AGENT_CATEGORY,
       CAST(sum({q.flown_sql('b.PNR_TYPE')}) AS BIGINT) AS flown_count, count(*) AS total_count,
       sum({q.flown_sql('b.PNR_TYPE')}) / count(*) AS percent
FROM group_pnr b LEFT JOIN {_AGENTS_SQL} a ON b.inc_agent_no = a.INC_AGENT_CODE
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- rates

def flown_rate_by_agent_month(spark: SparkSession, root: str,
                              keys: tuple[str, ...] = ("inc_agent_no", "MONTH")) -> DataFrame:
    return rates.flown_rate(load_training_bookings(spark, root), list(keys))


FLOWN_RATE_SQL = f"""
SELECT inc_agent_no, MONTH, CAST(sum(FLOWN_STATUS) AS BIGINT) AS flown_count, count(*) AS total_count,
       sum(FLOWN_STATUS) / count(*) AS percent
FROM ({q.train_features_cte()}) WHERE inc_agent_no IS NOT NULL AND MONTH IS NOT NULL
GROUP BY inc_agent_no, MONTH
"""


def flown_rate_by_route_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Share of group bookings that flew, by origin-destination and departure quarter."""
    return rates.flown_rate(load_training_bookings(spark, root), ["OD", "QUARTER"])


FLOWN_RATE_BY_ROUTE_QUARTER_SQL = f"""
SELECT OD, QUARTER, CAST(sum(FLOWN_STATUS) AS BIGINT) AS flown_count, count(*) AS total_count,
       sum(FLOWN_STATUS) / count(*) AS percent
FROM (SELECT *, {q.quarter_sql('MONTH')} AS QUARTER FROM ({q.train_features_cte()}))
WHERE OD IS NOT NULL AND QUARTER IS NOT NULL
GROUP BY OD, QUARTER
"""


def rate_table_all_specs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All eight rate tables in one long table, persisted for scoring."""
    table = rates.rate_tables(load_training_bookings(spark, root))
    folder = folder or work_dir(spark, "rate-tables")
    table.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def _rate_item_sql(item: tuple[str, ...]) -> str:
    cols = ", ".join((c if c in item else f"NULL AS {c}") for c in rates.spec_key_columns())
    present = " AND ".join(f"{c} IS NOT NULL" for c in item)
    return (f"SELECT '{rates.rate_column(item)}' AS feature, {cols}, CAST(sum(FLOWN_STATUS) AS BIGINT) AS flown_count, "
            f"count(*) AS total_count, sum(FLOWN_STATUS) / count(*) AS percent "
            f"FROM tf WHERE {present} GROUP BY {', '.join(item)}")


RATE_TABLE_ALL_SPECS_SQL = (f"WITH tf AS ({q.train_features_cte()}) "
                            + " UNION ALL ".join(_rate_item_sql(item) for item in rates.DEFAULT_SPEC))


def encode_sql(source: str, labelled: bool, with_position: bool = False) -> str:
    """Rate features of ``source`` rows; with ``with_position`` also each row's 0-based file position."""
    joins, cols = [], []
    for i, item in enumerate(rates.DEFAULT_SPEC):
        name = rates.rate_column(item)
        cond = " AND ".join(f"b.{c} = r{i}.{c}" for c in item)
        joins.append(f"LEFT JOIN (SELECT {', '.join(item)}, sum(FLOWN_STATUS) / count(*) AS p FROM tf "
                     f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in item)} GROUP BY {', '.join(item)}) r{i} "
                     f"ON {cond}")
        cols.append(f"r{i}.p AS {name}")
    base = f"(SELECT row_number() OVER () - 1 AS pos, * FROM {source})" if with_position else source
    extra = ", b.pos" + (", b.FLOWN_STATUS" if labelled else "") if with_position else ""
    return (f"WITH tf AS ({q.train_features_cte()}), sb AS ({q.train_features_cte(base, labelled)}) "
            f"SELECT b.REC_LOCATOR, b.PNR_CREATION_DATE, {', '.join(cols)}{extra} FROM sb b {' '.join(joins)}")


def rate_encode_train(spark: SparkSession, root: str) -> DataFrame:
    """The eight rate features on every training booking (own label included)."""
    train = load_training_bookings(spark, root)
    encoder = rates.RateEncoder.fit(train)
    return encoder.transform(train).select("REC_LOCATOR", "PNR_CREATION_DATE", *rates.rate_columns())


RATE_ENCODE_TRAIN_SQL = encode_sql("group_pnr", True)


def rate_encode_score(spark: SparkSession, root: str) -> DataFrame:
    """Training rates on scoring bookings; unseen or NULL keys give NULL."""
    train = load_training_bookings(spark, root)
    score = load_parquet_dataset(spark, root, "score").bookings
    encoder = rates.RateEncoder.fit(train)
    return encoder.transform(score).select("REC_LOCATOR", "PNR_CREATION_DATE", *rates.rate_columns())


RATE_ENCODE_SCORE_SQL = encode_sql("group_pnr_score", False)


def mean_impute_score(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rates with gaps filled by each column's mean over the scoring rows."""
    # Written once: the means and the result both read the encoded rows.
    return features.mean_impute(rate_encode_score(spark, root).checkpoint(eager=True))


MEAN_IMPUTE_SQL = (f"WITH e AS ({RATE_ENCODE_SCORE_SQL}) SELECT REC_LOCATOR, PNR_CREATION_DATE, "
                   + ", ".join(f"coalesce({c}, (SELECT avg({c}) FROM e)) AS {c}" for c in rates.rate_columns())
                   + " FROM e")


def group_totals(spark: SparkSession, root: str) -> DataFrame:
    train = load_training_bookings(spark, root).select("REC_LOCATOR", "inc_agent_no", "FIRST_SEGMENTS_DTL",
                                                        "FLOWN_STATUS")
    return rates.group_totals(train, ["inc_agent_no", "FIRST_SEGMENTS_DTL"])


GROUP_TOTALS_SQL = f"""
SELECT REC_LOCATOR, inc_agent_no, FIRST_SEGMENTS_DTL, FLOWN_STATUS,
       CASE WHEN inc_agent_no IS NOT NULL AND FIRST_SEGMENTS_DTL IS NOT NULL
            THEN CAST(sum(FLOWN_STATUS) OVER (PARTITION BY inc_agent_no, FIRST_SEGMENTS_DTL) AS BIGINT) END AS flown_count,
       CASE WHEN inc_agent_no IS NOT NULL AND FIRST_SEGMENTS_DTL IS NOT NULL
            THEN count(*) OVER (PARTITION BY inc_agent_no, FIRST_SEGMENTS_DTL) END AS total_count
FROM ({q.train_features_cte()})
"""


def select_features(spark: SparkSession, root: str) -> DataFrame:
    return features.select_features(load_training_bookings(spark, root))


SELECT_FEATURES_SQL = (f"SELECT PNR_KEY, REC_LOCATOR, PNR_CREATION_DATE, inc_agent_no, FIRST_SEGMENTS_DTL, "
                       f"MONTH, PAX_BIN, PNR_TYPE, FLOWN_STATUS FROM ({q.train_features_cte()})")


def training_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rate features (gaps filled with training means) packed in spec order, with the label."""
    train = load_training_bookings(spark, root)
    encoded = rates.RateEncoder.fit(train).transform(train).select(
        "REC_LOCATOR", "PNR_CREATION_DATE", "FLOWN_STATUS", *rates.rate_columns()).checkpoint(eager=True)
    return features.feature_matrix(encoded, keep=["REC_LOCATOR", "PNR_CREATION_DATE"])


def incremental_rate_refresh(spark: SparkSession, batches: list[tuple[str, DataFrame]],
                             store: str | None = None) -> DataFrame:
    """Fold batches of training bookings into a stored rate-count table, in order.

    ``batches`` holds (batch id, raw booking rows). Each batch is reduced to
    its own counts and merged into the store by key; old rows are never
    read again. Returns the final store.
    """
    from paxcast.sources.bookings import with_raw_features

    store = store or work_dir(spark, "rate-count-store")
    counts_store = rates.RateCountStore(spark, store)
    for batch_id, rows in batches:
        counts_store.add_batch(batch_id, with_raw_features(rows, labelled=True))
    return counts_store.current()


# ---------------------------------------------------------------- profiles

def null_audit(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_audit(read_table(spark, root, "group_pnr"))


NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(*) - count({c}) > 0 AS any_null FROM group_pnr"
    for c in ["REC_LOCATOR", "PNR_CREATION_DATE", "FIRST_DEPARTURE_DATE", "FIRST_SEGMENTS_DTL", "PAX",
              "inc_agent_no", "PNR_TYPE"])


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_counts(read_table(spark, root, "group_pnr").select(
        bc.flown_label().alias("FLOWN_STATUS")))


CLASS_COUNTS_SQL = f"SELECT {q.flown_sql()} AS FLOWN_STATUS, count(*) AS rows FROM group_pnr GROUP BY 1"


def table_profiles(spark: SparkSession, root: str) -> DataFrame:
    parts = [profile.table_profile(read_table(spark, root, name), name) for name in BOOKING_TABLES]
    return reduce(DataFrame.unionByName, parts)


def ticket_key_counts(spark: SparkSession, root: str) -> DataFrame:
    tickets = with_key(read_table(spark, root, "pnr_ticket"), "PNR", "PNR_CREATION_DATE")
    return profile.key_counts(tickets, name="tickets")


DISTINCT_KEYS_SQL = (f"SELECT PNR_KEY, count(*) AS tickets FROM (SELECT {q.key_sql('PNR', 'PNR_CREATION_DATE')} "
                     f"AS PNR_KEY FROM pnr_ticket) WHERE PNR_KEY IS NOT NULL GROUP BY 1")


def top_locators(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_values(read_table(spark, root, "group_pnr"), "REC_LOCATOR", 10)


TOP_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, REC_LOCATOR) AS INTEGER) AS rank, REC_LOCATOR, rows
FROM (SELECT REC_LOCATOR, count(*) AS rows FROM group_pnr WHERE REC_LOCATOR IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""


def duplicate_booking_keys(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "group_pnr")
    cols = raw.columns
    keyed = with_key(raw, "REC_LOCATOR", "PNR_CREATION_DATE")
    return profile.duplicate_keys(keyed, "PNR_KEY", cols)


DUPLICATE_BOOKING_KEYS_SQL = f"""
SELECT PNR_KEY, count(*) AS rows, count(DISTINCT row(REC_LOCATOR, PNR_CREATION_DATE, FIRST_DEPARTURE_DATE,
       FIRST_SEGMENTS_DTL, PAX, inc_agent_no, PNR_TYPE)) AS distinct_rows,
       count(DISTINCT row(REC_LOCATOR, PNR_CREATION_DATE, FIRST_DEPARTURE_DATE,
       FIRST_SEGMENTS_DTL, PAX, inc_agent_no, PNR_TYPE)) = 1 AS exact_repeats_only
FROM (SELECT *, {q.key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS PNR_KEY FROM group_pnr)
WHERE PNR_KEY IS NOT NULL GROUP BY PNR_KEY HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- encoder diagnostics

def rate_key_support(spark: SparkSession, root: str) -> DataFrame:
    """Per rate feature: keys, rows, keys seen once and the share of rows in them.

    A row whose key occurs once carries its own label as its rate; a high
    singleton share means the feature leaks the label during fitting.
    """
    table = rates.rate_tables(load_training_bookings(spark, root))
    return table.groupBy("feature").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("total_count").alias("rows"),
        F.count_if(F.col("total_count") == 1).alias("singleton_keys"),
        (F.sum(F.when(F.col("total_count") == 1, 1).otherwise(0)) / F.sum("total_count")).alias("singleton_share"),
        F.max("total_count").alias("max_rows_per_key"))


RATE_KEY_SUPPORT_SQL = f"""
SELECT feature, count(*) AS keys, sum(total_count) AS rows, count(*) FILTER (WHERE total_count = 1) AS singleton_keys,
       (count(*) FILTER (WHERE total_count = 1)) / sum(total_count) AS singleton_share,
       max(total_count) AS max_rows_per_key
FROM ({RATE_TABLE_ALL_SPECS_SQL}) GROUP BY feature
"""


def rate_coverage_score(spark: SparkSession, root: str) -> DataFrame:
    """Per rate feature: scoring rows and how many find a training rate (before gap filling)."""
    encoded = rate_encode_score(spark, root)
    cols = rates.rate_columns()
    counts = encoded.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_n{i}").alias("rows_with_rate")) for i, c in enumerate(cols)])))
    return stacked.select("feature", F.col("_rows").alias("rows"), "rows_with_rate",
                          (F.col("rows_with_rate") / F.col("_rows")).alias("coverage"))


RATE_COVERAGE_SCORE_SQL = (f"WITH e AS ({RATE_ENCODE_SCORE_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS rows, count({c}) AS rows_with_rate, count({c}) / count(*) AS coverage "
    f"FROM e" for c in rates.rate_columns()))


FEATURE_MATRIX_SQL = ("SELECT REC_LOCATOR, PNR_CREATION_DATE, ["
                      + ", ".join(f"coalesce({c}, avg({c}) OVER ())" for c in rates.rate_columns())
                      + f"] AS features, FLOWN_STATUS AS label FROM ({encode_sql('group_pnr', True, True)})")
