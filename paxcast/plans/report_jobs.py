"""Operational reports: agents, ticket lateness, service-request codes, busy routes.

The approximate reports use Spark's sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles), which keep a fixed-size state
per group and merge map-side, so a hot agent or route costs no more than
a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxcast.functions import booking_columns as bc
from paxcast.functions import sql_fragments as q
from paxcast.operators import agents, evidence
from paxcast.sources.bookings import with_key, with_raw_features
from paxcast.sources.tables import read_table

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def agent_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: bookings, passengers, flown rate, share with evidence, agent type."""
    train = with_raw_features(read_table(spark, root, "group_pnr"), labelled=True)
    tickets = with_key(read_table(spark, root, "pnr_ticket"), "PNR", "PNR_CREATION_DATE")
    requests = with_key(read_table(spark, root, "pnr_ssr"), "PNR", "BOOKING_DATE")
    flagged = evidence.add_evidence_flags(train, tickets, requests).withColumn(
        "has_evidence", F.col("has_ticket") | F.col("has_ssr"))
    return agents.agent_scorecard(flagged, read_table(spark, root, "agent_master"))


AGENT_SCORECARD_SQL = f"""
WITH ev AS (SELECT {q.key_sql('PNR', 'PNR_CREATION_DATE')} AS k FROM pnr_ticket
            UNION SELECT {q.key_sql('PNR', 'BOOKING_DATE')} FROM pnr_ssr),
b AS (SELECT *, {q.key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS PNR_KEY FROM group_pnr),
s AS (SELECT inc_agent_no, count(*) AS bookings, CAST(sum(PAX) AS BIGINT) AS pax,
             avg({q.flown_sql()}) AS flown_rate,
             avg(CASE WHEN PNR_KEY IN (SELECT k FROM ev WHERE k IS NOT NULL) THEN 1 ELSE 0 END) AS evidence_share
      FROM b WHERE inc_agent_no IS NOT NULL GROUP BY 1)
SELECT s.inc_agent_no, coalesce(a.AGENT_TYPE, 'UNKNOWN') AS AGENT_TYPE, bookings, pax, flown_rate, evidence_share
FROM s LEFT JOIN (SELECT DISTINCT INC_AGENT_CODE, AGENT_TYPE FROM agent_master) a ON s.inc_agent_no = a.INC_AGENT_CODE
"""


def ticket_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC load day: distinct tickets loaded, late ones (over 24 h after issue), largest delay."""
    t = read_table(spark, root, "pnr_ticket")
    delay = F.unix_micros("LOAD_TS") - F.unix_micros("TICKET_ISSUE_TS")
    per_ticket = (t.select(F.date_from_unix_date(F.floor(F.unix_micros("LOAD_TS") / _DAY_MICROS).cast("int"))
                           .alias("load_date"), "TICKET_NO", delay.alias("_delay"))
                  .groupBy("load_date", "TICKET_NO").agg(F.max("_delay").alias("_delay")))
    return per_ticket.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("_delay") > _DAY_MICROS).alias("late"),
        (F.max("_delay") / F.lit(float(_HOUR_MICROS))).alias("max_delay_hours"))


TICKET_LATENESS_REPORT_SQL = """
SELECT CAST(LOAD_TS AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS tickets,
       count(*) FILTER (WHERE d > 86400000000) AS late, max(d) / 3600000000.0 AS max_delay_hours
FROM (SELECT DISTINCT TICKET_NO, LOAD_TS, epoch_us(LOAD_TS) - epoch_us(TICKET_ISSUE_TS) AS d FROM pnr_ticket)
GROUP BY 1
"""


def ssr_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per request code: distinct requests, distinct booking keys, flown share of matched training bookings."""
    ssr = read_table(spark, root, "pnr_ssr")
    cols = ssr.columns
    keyed = with_key(ssr, "PNR", "BOOKING_DATE")
    per_code = keyed.groupBy("SSR_CODE").agg(
        F.count_distinct(F.struct(*cols)).alias("requests"),
        F.count_distinct("PNR_KEY").alias("bookings"))
    train = with_raw_features(read_table(spark, root, "group_pnr"), labelled=True)
    flown_keys = (train.where(F.col("PNR_KEY").isNotNull()).groupBy("PNR_KEY")
                  .agg(F.max("FLOWN_STATUS").alias("_flew")).withColumnRenamed("PNR_KEY", "_tk"))
    code_keys = keyed.where(F.col("PNR_KEY").isNotNull()).select("SSR_CODE", "PNR_KEY").distinct()
    share = (code_keys.join(flown_keys, F.col("PNR_KEY") == F.col("_tk"))
             .groupBy(F.col("SSR_CODE").alias("_code")).agg(F.avg("_flew").alias("flown_share")))
    return per_code.join(share, F.col("SSR_CODE").eqNullSafe(F.col("_code")), "left").select(
        "SSR_CODE", "requests", "bookings", "flown_share")


SSR_CODE_SUMMARY_SQL = f"""
WITH s AS (SELECT *, {q.key_sql('PNR', 'BOOKING_DATE')} AS k FROM pnr_ssr),
t AS (SELECT {q.key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS k, max({q.flown_sql()}) AS flew FROM group_pnr
      GROUP BY 1 HAVING k IS NOT NULL),
c AS (SELECT SSR_CODE, count(DISTINCT row(PNR, BOOKING_DATE, SSR_CODE, SSR_TEXT, REQUEST_TS)) AS requests,
             count(DISTINCT k) AS bookings FROM s GROUP BY 1),
f AS (SELECT ck.SSR_CODE, avg(t.flew) AS flown_share
      FROM (SELECT DISTINCT SSR_CODE, k FROM s WHERE k IS NOT NULL) ck JOIN t ON ck.k = t.k GROUP BY 1)
SELECT c.SSR_CODE, requests, bookings, flown_share FROM c LEFT JOIN f ON c.SSR_CODE IS NOT DISTINCT FROM f.SSR_CODE
"""


def approx_distinct_locators(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct locators per agent (HyperLogLog++, fixed state per agent)."""
    b = read_table(spark, root, "group_pnr")
    return (b.where(F.col("inc_agent_no").isNotNull()).groupBy("inc_agent_no")
            .agg(F.approx_count_distinct("REC_LOCATOR", rsd).alias("locators")))


def approx_pax_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate passenger-count quartiles per route (rank error at most n / accuracy)."""
    b = read_table(spark, root, "group_pnr").select(bc.route_od().alias("OD"), "PAX")
    qs = F.percentile_approx("PAX", [0.25, 0.5, 0.75], accuracy)
    return (b.where(F.col("OD").isNotNull() & F.col("PAX").isNotNull()).groupBy("OD").agg(qs.alias("_q"))
            .select("OD", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def top_routes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest routes over both booking tables, ranked by booking count.

    Counts are exact: a per-route count is already a small, map-side
    combined aggregate, so no sketch is needed to stay within the error
    the report allows.
    """
    both = read_table(spark, root, "group_pnr").select("FIRST_SEGMENTS_DTL").unionByName(
        read_table(spark, root, "group_pnr_score").select("FIRST_SEGMENTS_DTL"))
    counts = (both.select(bc.route_od().alias("OD")).where(F.col("OD").isNotNull())
              .groupBy("OD").agg(F.count(F.lit(1)).alias("bookings")))
    top = counts.orderBy(F.col("bookings").desc(), F.col("OD").asc()).limit(k)
    w = Window.orderBy(F.col("bookings").desc(), F.col("OD").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "OD", "bookings")


def evidence_lift(spark: SparkSession, root: str) -> DataFrame:
    """Training bookings and their flown share by evidence kind: none, ticket only, request only, both.

    Shows how much a ticket or a service request says about the outcome,
    which is what justifies overriding predictions with evidence.
    """
    train = with_raw_features(read_table(spark, root, "group_pnr"), labelled=True)
    tickets = with_key(read_table(spark, root, "pnr_ticket"), "PNR", "PNR_CREATION_DATE")
    requests = with_key(read_table(spark, root, "pnr_ssr"), "PNR", "BOOKING_DATE")
    flagged = evidence.add_evidence_flags(train, tickets, requests)
    kind = (F.when(F.col("has_ticket") & F.col("has_ssr"), F.lit("both"))
            .when(F.col("has_ticket"), F.lit("ticket"))
            .when(F.col("has_ssr"), F.lit("request")).otherwise(F.lit("none")))
    return flagged.groupBy(kind.alias("evidence")).agg(F.count(F.lit(1)).alias("bookings"),
                                                       F.avg("FLOWN_STATUS").alias("flown_share"))


EVIDENCE_LIFT_SQL = f"""
WITH t AS (SELECT DISTINCT {q.key_sql('PNR', 'PNR_CREATION_DATE')} AS k FROM pnr_ticket),
r AS (SELECT DISTINCT {q.key_sql('PNR', 'BOOKING_DATE')} AS k FROM pnr_ssr),
b AS (SELECT {q.key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS k, {q.flown_sql()} AS f FROM group_pnr),
e AS (SELECT f, k IN (SELECT k FROM t WHERE k IS NOT NULL) AS ht, k IN (SELECT k FROM r WHERE k IS NOT NULL) AS hr
      FROM b)
SELECT CASE WHEN coalesce(ht, false) AND coalesce(hr, false) THEN 'both' WHEN coalesce(ht, false) THEN 'ticket'
            WHEN coalesce(hr, false) THEN 'request' ELSE 'none' END AS evidence,
       count(*) AS bookings, avg(f) AS flown_share
FROM e GROUP BY 1
"""
