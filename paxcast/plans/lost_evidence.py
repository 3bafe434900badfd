"""Finds the bookings behind tickets and service requests whose text key matches none.

The text key echoes the date as written, so a date in another spelling
loses its evidence. Here dates are compared as dates. Where an evidence row
has no readable booking date, it belongs to the latest booking of its
locator made by the day the evidence was recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.functions import booking_columns as bc
from paxcast.functions import sql_fragments as q
from paxcast.session import work_dir
from paxcast.sources.bookings import KEY_SOURCES
from paxcast.sources.tables import read_table

EVIDENCE_TIMES = {"pnr_ticket": "TICKET_ISSUE_TS", "pnr_ssr": "REQUEST_TS"}


def _locator(column: str) -> Column:
    return F.upper(bc.strip_space(column))


def _utc_date(moment: str) -> Column:
    """The day in UTC, whatever time zone the session is set to."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def _match_or_spread(column: str, *others: str) -> Column:
    """``column`` as a join key; NULL becomes text that matches nothing and differs from row to row."""
    return F.coalesce(F.col(column), F.concat(F.lit("\u0000"), F.xxhash64(*others).cast("string")))


def unmatched_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ticket and request rows whose text key no booking has."""
    bookings = [read_table(spark, root, name).select(bc.booking_key(*KEY_SOURCES[name]).alias("_key"))
                for name in ("group_pnr", "group_pnr_score")]
    known = bookings[0].unionByName(bookings[1]).where(F.col("_key").isNotNull()).distinct()
    parts = []
    for name, seen in EVIDENCE_TIMES.items():
        locator, date_text = KEY_SOURCES[name]
        parts.append(read_table(spark, root, name).distinct().select(
            F.lit(name).alias("source"), F.col(locator).alias("PNR"), F.col(date_text).alias("date_text"),
            F.col(seen).alias("recorded_at"), bc.booking_key(locator, date_text).alias("PNR_KEY")))
    rows = parts[0].unionByName(parts[1])
    rows = rows.withColumn("_join", _match_or_spread("PNR_KEY", "PNR", "date_text", "recorded_at"))
    return rows.join(known, F.col("_join") == F.col("_key"), "left_anti").drop("_join")


def dated_bookings(spark: SparkSession, root: str) -> DataFrame:
    """One row per locator and readable creation date, and whether the booking is yet to be scored."""
    parts = [read_table(spark, root, name).select(
        _locator("REC_LOCATOR").alias("locator"), bc.calendar_date("PNR_CREATION_DATE").alias("booked_on"),
        F.lit(name == "group_pnr_score").alias("to_score")) for name in ("group_pnr", "group_pnr_score")]
    return (parts[0].unionByName(parts[1]).where(F.col("locator").isNotNull() & F.col("booked_on").isNotNull())
            .groupBy("locator", "booked_on").agg(F.max("to_score").alias("to_score")))


def link_by_date(evidence: DataFrame, bookings: DataFrame) -> DataFrame:
    """``evidence`` with the ``booked_on`` and ``to_score`` of its booking, NULL where there is none.

    Days, not rows, are compared: a locator has at most as many claims and
    bookings as there are days, however many rows it holds.
    """
    rows = evidence.withColumns({"locator": _locator("PNR"), "own_date": bc.calendar_date("date_text")})
    rows = rows.withColumn("claim_date", F.coalesce("own_date", _utc_date("recorded_at")))
    rows = rows.withColumn("exact", F.col("own_date").isNotNull())
    claims = rows.where(F.col("locator").isNotNull() & F.col("claim_date").isNotNull()).select(
        "locator", "claim_date", "exact").distinct()
    fits = F.when(F.col("exact"), F.col("booked_on") == F.col("claim_date")).otherwise(
        F.col("booked_on") <= F.col("claim_date"))
    links = (claims.join(bookings, "locator").where(fits).groupBy("locator", "claim_date", "exact")
             .agg(F.max(F.struct("booked_on", "to_score")).alias("_booking"))
             .select(F.col("locator").alias("_locator"), F.col("claim_date").alias("_claim_date"),
                     F.col("exact").alias("_exact"), "_booking.*"))
    return rows.withColumn("_join", _match_or_spread("locator", "date_text", "recorded_at")).join(
        links, (F.col("_join") == F.col("_locator")) & (F.col("claim_date") == F.col("_claim_date"))
        & (F.col("exact") == F.col("_exact")), "left").drop("_join", "_locator", "_claim_date", "_exact")


def recover_lost_evidence(spark: SparkSession, root: str, orphans: str | None = None) -> DataFrame:
    """Bookings that gain tickets or requests; evidence that still finds none is written to ``orphans``."""
    linked = link_by_date(unmatched_evidence(spark, root), dated_bookings(spark, root)).checkpoint(eager=True)
    (linked.where(F.col("booked_on").isNull()).select("source", "PNR", "date_text", "recorded_at")
     .write.mode("overwrite").parquet(orphans or work_dir(spark, "orphan-evidence")))
    return linked.where(F.col("booked_on").isNotNull()).groupBy("locator", "booked_on").agg(
        F.count_if(F.col("source") == "pnr_ticket").alias("tickets"),
        F.count_if(F.col("source") == "pnr_ssr").alias("requests"), F.max("to_score").alias("to_score"))


_BOOKINGS_SQL = " UNION ALL ".join(
    f"SELECT upper({q.strip_sql('REC_LOCATOR')}) AS locator, {q.calendar_date_sql('PNR_CREATION_DATE')} AS booked_on, "
    f"{q.key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS k, {to_score} AS to_score FROM {name}"
    for name, to_score in (("group_pnr", "false"), ("group_pnr_score", "true")))

_EVIDENCE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, upper({q.strip_sql('PNR')}) AS locator, "
    f"{q.calendar_date_sql(KEY_SOURCES[name][1])} AS own_date, CAST({seen} AS DATE) AS seen_on, "
    f"{q.key_sql('PNR', KEY_SOURCES[name][1])} AS k FROM (SELECT DISTINCT * FROM {name})"
    for name, seen in EVIDENCE_TIMES.items())

RECOVER_LOST_EVIDENCE_SQL = f"""
WITH b AS ({_BOOKINGS_SQL}),
d AS (SELECT locator, booked_on, bool_or(to_score) AS to_score FROM b
      WHERE locator IS NOT NULL AND booked_on IS NOT NULL GROUP BY 1, 2),
e AS (SELECT row_number() OVER () AS n, * FROM ({_EVIDENCE_SQL})
      WHERE k IS NULL OR k NOT IN (SELECT k FROM b WHERE k IS NOT NULL)),
l AS (SELECT e.n, e.source, e.locator, max(d.booked_on) AS booked_on FROM e JOIN d ON e.locator = d.locator
      AND (d.booked_on = e.own_date OR (e.own_date IS NULL AND d.booked_on <= e.seen_on)) GROUP BY 1, 2, 3)
SELECT l.locator, l.booked_on, count(*) FILTER (WHERE source = 'pnr_ticket') AS tickets,
       count(*) FILTER (WHERE source = 'pnr_ssr') AS requests, any_value(d.to_score) AS to_score
FROM l JOIN d ON l.locator = d.locator AND l.booked_on = d.booked_on GROUP BY 1, 2
"""
