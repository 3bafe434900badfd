"""Jobs over ticket and service-request evidence, outcomes and the output file.

The stand-in prediction used where no model is wanted is the rule "the
booking's agent flew more than half of its training bookings": it gives
the override, output and scoring steps a deterministic input.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.functions import booking_columns as bc
from paxcast.functions import sql_fragments as q
from paxcast.operators import evidence, outcomes, rates
from paxcast.session import work_dir
from paxcast.sources import csv_io, store
from paxcast.sources.bookings import StoredDataset, load_parquet_dataset, with_key
from paxcast.sources.tables import read_table

OUTPUT_COLUMNS = ["PNR", "BOOKING_DATE", "PNR_TYPE"]
# Header names of the written output file.
OUTPUT_HEADER = {"BOOKING_DATE": "BOOKING DATE", "PNR_TYPE": "PNR TYPE"}
_COMPLETE_RUNS = "run string, completed_ns long"


def agent_rule_prediction(train_bookings: DataFrame, bookings: DataFrame, out: str = "predicted") -> DataFrame:
    """1 when the booking's agent has a training flown rate above 0.5, else 0."""
    agent_rates = rates.flown_rate(train_bookings, ["inc_agent_no"]).select(
        F.col("inc_agent_no").alias("_agent"), F.col("percent").alias("_agent_rate"))
    joined = bookings.join(agent_rates, F.col("inc_agent_no") == F.col("_agent"), "left")
    return joined.withColumn(out, F.when(F.col("_agent_rate") > 0.5, 1).otherwise(0).cast("int")).drop(
        "_agent", "_agent_rate")


def format_output(predictions: DataFrame, status: str = "FLOWN_STATUS") -> DataFrame:
    """Output layout: PNR, BOOKING_DATE as given, decoded PNR_TYPE."""
    return predictions.select(F.col("REC_LOCATOR").alias("PNR"), F.col("PNR_CREATION_DATE").alias("BOOKING_DATE"),
                              bc.decode_status(status).alias("PNR_TYPE"))


def write_output(spark: SparkSession, formatted: DataFrame, folder: str) -> DataFrame:
    """Write the output CSV (replacing the folder) and return it as read back."""
    csv_io.write_text_csv(formatted.select(*OUTPUT_COLUMNS), folder, OUTPUT_HEADER)
    return csv_io.read_back_csv(spark, folder, OUTPUT_COLUMNS, OUTPUT_HEADER)


def publish_output(spark: SparkSession, formatted: DataFrame, place: str) -> None:
    """Write the output CSV beside the one that ``place`` shows, and show it once it is complete.

    Each run writes to a folder of its own. The last step adds one line to a list of complete runs,
    so a stop at any moment leaves either the whole old or the whole new output in view.
    """
    run = uuid.uuid4().hex
    csv_io.write_text_csv(formatted.select(*OUTPUT_COLUMNS), f"{place}/{run}", OUTPUT_HEADER)
    spark.createDataFrame([(run, time.time_ns())], _COMPLETE_RUNS).coalesce(1).write.mode("append").json(f"{place}/complete")


def published_output(spark: SparkSession, place: str) -> DataFrame:
    """The output that was completed last."""
    run = spark.read.schema(_COMPLETE_RUNS).json(f"{place}/complete").orderBy(F.desc("completed_ns")).first()["run"]
    return csv_io.read_back_csv(spark, f"{place}/{run}", OUTPUT_COLUMNS, OUTPUT_HEADER)


def _score_dataset(spark: SparkSession, root: str) -> StoredDataset:
    return load_parquet_dataset(spark, root, "score")


def _train(spark: SparkSession, root: str) -> DataFrame:
    return load_parquet_dataset(spark, root, "train").bookings


def evidence_flags(spark: SparkSession, root: str) -> DataFrame:
    ds = _score_dataset(spark, root)
    flagged = evidence.add_evidence_flags(ds.bookings, ds.tickets, ds.requests)
    return flagged.select("REC_LOCATOR", "PNR_CREATION_DATE", "PNR_KEY", "has_ticket", "has_ssr")


_EVIDENCE_KEYS_SQL = (f"(SELECT DISTINCT {q.key_sql('PNR', 'PNR_CREATION_DATE')} AS k FROM pnr_ticket)",
                      f"(SELECT DISTINCT {q.key_sql('PNR', 'BOOKING_DATE')} AS k FROM pnr_ssr)")

_FLAGS_CTE = f"""
SELECT s.*, {q.key_sql('s.REC_LOCATOR', 's.PNR_CREATION_DATE')} AS PNR_KEY,
       EXISTS (SELECT 1 FROM {_EVIDENCE_KEYS_SQL[0]} t WHERE t.k = {q.key_sql('s.REC_LOCATOR', 's.PNR_CREATION_DATE')}) AS has_ticket,
       EXISTS (SELECT 1 FROM {_EVIDENCE_KEYS_SQL[1]} r WHERE r.k = {q.key_sql('s.REC_LOCATOR', 's.PNR_CREATION_DATE')}) AS has_ssr
FROM group_pnr_score s
"""

EVIDENCE_FLAGS_SQL = f"SELECT REC_LOCATOR, PNR_CREATION_DATE, PNR_KEY, has_ticket, has_ssr FROM ({_FLAGS_CTE})"


def overridden_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in agent-rule prediction, then forced to 1 by ticket or request evidence."""
    ds = _score_dataset(spark, root)
    predicted = agent_rule_prediction(_train(spark, root), ds.bookings)
    flagged = evidence.add_evidence_flags(predicted, ds.tickets, ds.requests)
    return evidence.override_with_evidence(flagged, "predicted", "FLOWN_STATUS")


def evidence_override(spark: SparkSession, root: str) -> DataFrame:
    return overridden_predictions(spark, root).select("REC_LOCATOR", "PNR_CREATION_DATE", "PNR_KEY",
                                                      "predicted", "FLOWN_STATUS")


_AGENT_RATE_SQL = (f"(SELECT inc_agent_no AS a, sum({q.flown_sql()}) / count(*) AS r FROM group_pnr "
                   f"WHERE inc_agent_no IS NOT NULL GROUP BY 1)")

EVIDENCE_OVERRIDE_SQL = f"""
SELECT REC_LOCATOR, PNR_CREATION_DATE, PNR_KEY, predicted,
       CASE WHEN has_ticket OR has_ssr THEN 1 ELSE predicted END AS FLOWN_STATUS
FROM (SELECT f.*, CASE WHEN ar.r > 0.5 THEN 1 ELSE 0 END AS predicted
      FROM ({_FLAGS_CTE}) f LEFT JOIN {_AGENT_RATE_SQL} ar ON f.inc_agent_no = ar.a)
"""


def evidence_coverage(spark: SparkSession, root: str) -> DataFrame:
    ds = _score_dataset(spark, root)
    return evidence.evidence_coverage(evidence.add_evidence_flags(ds.bookings, ds.tickets, ds.requests))


EVIDENCE_COVERAGE_SQL = f"""
SELECT count(*) AS bookings, count(*) FILTER (WHERE has_ticket) AS with_ticket,
       count(*) FILTER (WHERE has_ssr) AS with_ssr, count(*) FILTER (WHERE has_ticket OR has_ssr) AS with_either,
       count(*) FILTER (WHERE NOT (has_ticket OR has_ssr)) AS with_neither,
       count(*) FILTER (WHERE PNR_KEY IS NULL) AS null_key
FROM ({_FLAGS_CTE})
"""


def key_match_audit(spark: SparkSession, root: str) -> DataFrame:
    train = with_key(read_table(spark, root, "group_pnr"), "REC_LOCATOR", "PNR_CREATION_DATE")
    score = with_key(read_table(spark, root, "group_pnr_score"), "REC_LOCATOR", "PNR_CREATION_DATE")
    parts = [
        evidence.key_match_audit(with_key(read_table(spark, root, "pnr_ticket"), "PNR", "PNR_CREATION_DATE"),
                                 "pnr_ticket", train, score),
        evidence.key_match_audit(with_key(read_table(spark, root, "pnr_ssr"), "PNR", "BOOKING_DATE"),
                                 "pnr_ssr", train, score),
    ]
    return reduce(DataFrame.unionByName, parts)


def _audit_sql(src: str, date: str) -> str:
    tk = f"(SELECT DISTINCT {q.key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS k FROM group_pnr)"
    sk = f"(SELECT DISTINCT {q.key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS k FROM group_pnr_score)"
    return f"""
SELECT '{src}' AS src, count(*) AS rows, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE key IS NULL) AS null_key,
       count(*) FILTER (WHERE in_train) AS matched_train, count(*) FILTER (WHERE in_score) AS matched_score,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT in_train AND NOT in_score) AS orphan
FROM (SELECT key, key IN (SELECT k FROM {tk} WHERE k IS NOT NULL) AS in_train,
             key IN (SELECT k FROM {sk} WHERE k IS NOT NULL) AS in_score
      FROM (SELECT {q.key_sql('PNR', date)} AS key FROM {src}))"""


KEY_MATCH_AUDIT_SQL = _audit_sql("pnr_ticket", "PNR_CREATION_DATE") + " UNION ALL " + _audit_sql(
    "pnr_ssr", "BOOKING_DATE")


def formatted_predictions(spark: SparkSession, root: str) -> DataFrame:
    return format_output(overridden_predictions(spark, root))


FORMAT_OUTPUT_SQL = f"""
SELECT REC_LOCATOR AS PNR, PNR_CREATION_DATE AS BOOKING_DATE,
       CASE WHEN FLOWN_STATUS = 1 THEN 'FLOWN' ELSE 'CANCELLED' END AS PNR_TYPE
FROM ({EVIDENCE_OVERRIDE_SQL})
"""


def csv_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write formatted predictions as headed CSV and read the folder back."""
    folder = folder or work_dir(spark, "predictions-csv")
    return write_output(spark, formatted_predictions(spark, root), folder)


CSV_SINK_SQL = FORMAT_OUTPUT_SQL


def rule_based_predictions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """End to end with the agent rule: load by column name, rate, predict, override, write CSV."""
    return write_output(spark, formatted_predictions(spark, root), folder or work_dir(spark, "rule-predictions-csv"))


RULE_BASED_PREDICTIONS_SQL = FORMAT_OUTPUT_SQL


# ---------------------------------------------------------------- outcomes

def actuals_keyed(spark: SparkSession, root: str) -> DataFrame:
    return with_key(read_table(spark, root, "pnr_actuals"), "PNR", "BOOKING_DATE")


def upsert_outcomes(spark: SparkSession, store_path: str, actuals: DataFrame) -> DataFrame:
    """Add a batch of the outcome feed to the stored versions; adding it again changes nothing."""
    versions = outcomes.outcome_versions(actuals)
    store.put_batch(store_path, versions, store.content_id(versions))
    return store.distinct_rows(spark, store_path, versions.schema)


def latest_actuals(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """One current outcome per booking key, kept in an upserted outcome table."""
    store_path = store_path or work_dir(spark, "outcome-store")
    stored = upsert_outcomes(spark, store_path, actuals_keyed(spark, root))
    return outcomes.latest_outcomes(stored)


LATEST_ACTUALS_SQL = f"""
SELECT PNR_KEY, arg_max(PNR_TYPE, (UPDATED_TS, PNR_TYPE = 'FLOWN', PNR_TYPE)) AS PNR_TYPE, max(UPDATED_TS) AS UPDATED_TS,
       count(DISTINCT (PNR_TYPE, UPDATED_TS)) AS versions
FROM (SELECT {q.key_sql('PNR', 'BOOKING_DATE')} AS PNR_KEY, PNR_TYPE, UPDATED_TS FROM pnr_actuals)
WHERE PNR_KEY IS NOT NULL GROUP BY PNR_KEY
"""


def score_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based output compared with the latest outcome of each booking key."""
    preds = rule_based_predictions(spark, root)
    keyed = preds.withColumn("PNR_KEY", bc.booking_key("PNR", "BOOKING_DATE"))
    latest = outcomes.latest_outcomes(actuals_keyed(spark, root))
    return outcomes.score_against_outcomes(keyed, latest)


SCORE_ACTUALS_SQL = f"""
WITH p AS (SELECT *, {q.key_sql('PNR', 'BOOKING_DATE')} AS PNR_KEY FROM ({FORMAT_OUTPUT_SQL})),
     a AS ({LATEST_ACTUALS_SQL}),
     j AS (SELECT p.PNR_TYPE AS pred, a.PNR_TYPE AS actual, a.PNR_KEY IS NOT NULL AS m
           FROM p LEFT JOIN a ON p.PNR_KEY = a.PNR_KEY)
SELECT count(*) AS predictions, count(*) FILTER (WHERE m) AS matched, count(*) FILTER (WHERE NOT m) AS unmatched,
       count(*) FILTER (WHERE m AND pred = actual) AS correct,
       CASE WHEN count(*) FILTER (WHERE m) > 0
            THEN (count(*) FILTER (WHERE m AND pred = actual)) / (count(*) FILTER (WHERE m)) END AS accuracy
FROM j
"""


def score_output_files(spark: SparkSession, output: str, outcomes_path: str) -> DataFrame:
    """A written output file compared with an outcomes file, both CSV, joined by booking key.

    The row of ``score_actuals`` plus ``unused_outcomes``: outcome keys that no output row has.
    """
    names = [OUTPUT_HEADER.get(c, c) for c in OUTPUT_COLUMNS]
    written = csv_io.read_text_csv(spark, output, names, verbatim_columns=tuple(names)).toDF(*OUTPUT_COLUMNS)
    feed_columns = ("PNR", "BOOKING_DATE", "PNR_TYPE", "UPDATED_TS")
    feed = csv_io.read_text_csv(spark, outcomes_path, list(feed_columns), verbatim_columns=feed_columns)
    latest = outcomes.latest_outcomes(
        with_key(feed.withColumn("UPDATED_TS", F.col("UPDATED_TS").try_cast("timestamp")), "PNR", "BOOKING_DATE"))
    keyed = with_key(written, "PNR", "BOOKING_DATE")
    unused = latest.join(keyed.select("PNR_KEY").distinct(), "PNR_KEY", "left_anti").count()
    return outcomes.score_against_outcomes(keyed, latest).withColumn("unused_outcomes", F.lit(unused).cast("bigint"))


def latest_pax_per_booking(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Current passenger count per booking key, merged from the change history.

    The history is merged into a stored table of distinct change rows (a
    set union, so replays and out-of-order arrival change nothing); the
    current count is derived from that store.
    """
    keyed = [with_key(read_table(spark, root, n), "REC_LOCATOR", "PNR_CREATION_DATE").select("PNR_KEY", "PAX")
             for n in ("group_pnr", "group_pnr_score")]
    bookings = keyed[0].unionByName(keyed[1])
    hist = with_key(read_table(spark, root, "pnr_pax_hist"), "PNR", "BOOKING_DATE")
    store_path = store_path or work_dir(spark, "pax-history-store")
    keyed_hist = hist.where(F.col("PNR_KEY").isNotNull())
    store.put_batch(store_path, keyed_hist, store.content_id(keyed_hist))
    return outcomes.latest_pax(bookings, store.distinct_rows(spark, store_path, hist.schema))


LATEST_PAX_PER_BOOKING_SQL = f"""
WITH b AS (SELECT {q.key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS k, PAX FROM group_pnr
           UNION ALL SELECT {q.key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS k, PAX FROM group_pnr_score),
     bk AS (SELECT k, max(PAX) AS booked_pax FROM b WHERE k IS NOT NULL GROUP BY k),
     h AS (SELECT DISTINCT {q.key_sql('PNR', 'BOOKING_DATE')} AS k, PNR, BOOKING_DATE, CHANGE_TS, PAX, CHANGE_SOURCE
           FROM pnr_pax_hist),
     hl AS (SELECT k, arg_max(PAX, (CHANGE_TS, -PAX)) FILTER (WHERE PAX IS NOT NULL) AS lp, count(*) AS changes
            FROM h WHERE k IS NOT NULL GROUP BY k)
SELECT bk.k AS PNR_KEY, booked_pax, coalesce(hl.lp, booked_pax) AS latest_pax, coalesce(changes, 0) AS changes
FROM bk LEFT JOIN hl ON bk.k = hl.k
"""


def pax_attrition_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: training bookings with a key, booked and current passengers, and the share lost.

    A group that shrinks between booking and departure is a classic sign
    of a cancellation to come; this puts the change history to work per
    agent. Current counts come from ``latest_pax`` (latest change, else
    the booked count); each (agent, booking key) pair counts once.
    """
    train = with_key(read_table(spark, root, "group_pnr"), "REC_LOCATOR", "PNR_CREATION_DATE")
    hist = with_key(read_table(spark, root, "pnr_pax_hist"), "PNR", "BOOKING_DATE")
    current = outcomes.latest_pax(train.select("PNR_KEY", "PAX"), hist)
    pairs = (train.where(F.col("inc_agent_no").isNotNull() & F.col("PNR_KEY").isNotNull())
             .select("inc_agent_no", "PNR_KEY").distinct())
    joined = pairs.join(current, "PNR_KEY")
    return (joined.groupBy("inc_agent_no")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("booked_pax").cast("bigint").alias("booked_pax"),
                 F.sum("latest_pax").cast("bigint").alias("latest_pax"),
                 F.count_if(F.col("changes") > 0).alias("with_changes"))
            .withColumn("attrition", F.when(F.col("booked_pax") > 0,
                                            1 - F.col("latest_pax") / F.col("booked_pax"))))


PAX_ATTRITION_BY_AGENT_SQL = f"""
WITH b AS (SELECT {q.key_sql('REC_LOCATOR', 'PNR_CREATION_DATE')} AS k, PAX, inc_agent_no FROM group_pnr),
bk AS (SELECT k, max(PAX) AS booked_pax FROM b WHERE k IS NOT NULL GROUP BY k),
h AS (SELECT DISTINCT {q.key_sql('PNR', 'BOOKING_DATE')} AS k, PNR, BOOKING_DATE, CHANGE_TS, PAX, CHANGE_SOURCE
      FROM pnr_pax_hist),
hl AS (SELECT k, arg_max(PAX, (CHANGE_TS, -PAX)) FILTER (WHERE PAX IS NOT NULL) AS lp, count(*) AS changes
       FROM h WHERE k IS NOT NULL GROUP BY k),
cur AS (SELECT bk.k, booked_pax, coalesce(hl.lp, booked_pax) AS latest_pax, coalesce(changes, 0) AS changes
        FROM bk LEFT JOIN hl ON bk.k = hl.k),
p AS (SELECT DISTINCT inc_agent_no, k FROM b WHERE inc_agent_no IS NOT NULL AND k IS NOT NULL)
SELECT inc_agent_no, count(*) AS bookings, CAST(sum(booked_pax) AS BIGINT) AS booked_pax,
       CAST(sum(latest_pax) AS BIGINT) AS latest_pax, count(*) FILTER (WHERE changes > 0) AS with_changes,
       CASE WHEN sum(booked_pax) > 0 THEN 1 - sum(latest_pax) / sum(booked_pax) END AS attrition
FROM p JOIN cur ON p.k = cur.k GROUP BY inc_agent_no
"""
