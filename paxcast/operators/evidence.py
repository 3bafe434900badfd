"""Ticket and service-request evidence for bookings.

A booking that already has a ticket or a service request almost always
flies, so the evidence overrides a model's prediction upwards. Evidence
keys are made distinct before the join so that many tickets never
multiply a booking, and both evidence tables are reduced to ONE distinct
key table so a single left join adds both flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "PNR_KEY"


def evidence_keys(tickets: DataFrame, requests: DataFrame, key: str = KEY) -> DataFrame:
    """One row per non-NULL key with ``has_ticket`` and ``has_ssr``.

    The union is pre-aggregated map-side, so repeated tickets of one
    booking collapse before the shuffle.
    """
    t = tickets.where(F.col(key).isNotNull()).select(
        F.col(key).alias(key), F.lit(True).alias("t"), F.lit(False).alias("s"))
    s = requests.where(F.col(key).isNotNull()).select(
        F.col(key).alias(key), F.lit(False).alias("t"), F.lit(True).alias("s"))
    return t.unionByName(s).groupBy(key).agg(F.max("t").alias("has_ticket"),
                                             F.max("s").alias("has_ssr"))


def add_evidence_flags(bookings: DataFrame, tickets: DataFrame, requests: DataFrame,
                       key: str = KEY, match_null_keys: bool = False) -> DataFrame:
    """Left-join the flags; bookings without evidence (or a NULL key) get false.

    With ``match_null_keys`` a NULL booking key matches NULL evidence keys,
    as a pandas merge would.
    """
    ev = evidence_keys(tickets, requests, key).withColumnRenamed(key, "_ev_key")
    if match_null_keys:
        nulls = (tickets.where(F.col(key).isNull()).select(F.lit(True).alias("t"), F.lit(False).alias("s"))
                 .unionByName(requests.where(F.col(key).isNull())
                              .select(F.lit(False).alias("t"), F.lit(True).alias("s")))
                 .agg(F.max("t").alias("has_ticket"), F.max("s").alias("has_ssr"))
                 .where(F.col("has_ticket").isNotNull())
                 .select(F.lit(None).cast("string").alias("_ev_key"), "has_ticket", "has_ssr"))
        ev = ev.unionByName(nulls)
        cond = F.col(key).eqNullSafe(F.col("_ev_key"))
    else:
        cond = F.col(key) == F.col("_ev_key")
    joined = bookings.join(ev, cond, "left").drop("_ev_key")
    return joined.withColumns({
        "has_ticket": F.coalesce(F.col("has_ticket"), F.lit(False)),
        "has_ssr": F.coalesce(F.col("has_ssr"), F.lit(False)),
    })


def override_with_evidence(flagged: DataFrame, prediction: str = "FLOWN_STATUS",
                           out: str = "FLOWN_STATUS") -> DataFrame:
    """Force 1 when the booking has a ticket or a request; never lower a 1."""
    return flagged.withColumn(
        out, F.when(F.col("has_ticket") | F.col("has_ssr"), F.lit(1))
        .otherwise(F.col(prediction)).cast("int"))


def evidence_coverage(flagged: DataFrame, key: str = KEY) -> DataFrame:
    """One row of counts: bookings, with ticket, with request, either, neither, NULL key."""
    either = F.col("has_ticket") | F.col("has_ssr")
    return flagged.agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("has_ticket")).alias("with_ticket"),
        F.count_if(F.col("has_ssr")).alias("with_ssr"),
        F.count_if(either).alias("with_either"),
        F.count_if(~either).alias("with_neither"),
        F.count_if(F.col(key).isNull()).alias("null_key"),
    )


def key_match_audit(evidence: DataFrame, src: str, train_keys: DataFrame,
                    score_keys: DataFrame, key: str = KEY) -> DataFrame:
    """Counts of an evidence table's rows that match training or scoring bookings."""
    tk = train_keys.where(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct() \
        .withColumn("_in_train", F.lit(True))
    sk = score_keys.where(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct() \
        .withColumn("_in_score", F.lit(True))
    keys = tk.join(sk, "_k", "full").select("_k", F.coalesce("_in_train", F.lit(False)).alias("_in_train"),
                                           F.coalesce("_in_score", F.lit(False)).alias("_in_score"))
    marked = evidence.join(keys, F.col(key) == F.col("_k"), "left")
    in_train = F.coalesce(F.col("_in_train"), F.lit(False))
    in_score = F.coalesce(F.col("_in_score"), F.lit(False))
    return marked.agg(
        F.lit(src).alias("src"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_key"),
        F.count_if(in_train).alias("matched_train"),
        F.count_if(in_score).alias("matched_score"),
        F.count_if(F.col(key).isNotNull() & ~in_train & ~in_score).alias("orphan"),
    )
