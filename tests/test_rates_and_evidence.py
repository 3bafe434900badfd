"""Rates, imputation, evidence and output on small rows built here, plus invariants at sf0.01."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from paxcast.operators import evidence, features, rates
from paxcast.plans import booking_jobs, evidence_jobs


def test_flown_rate_drops_null_keys(spark):
    rows = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (1, 1), (2, 0), (None, 1)],
                                 "inc_agent_no int, FLOWN_STATUS int")
    got = sorted(tuple(r) for r in rates.flown_rate(rows, ["inc_agent_no"]).collect())
    assert got == [(1, 3, 4, 0.75), (2, 0, 1, 0.0)]


def test_encoder_scores_unseen_and_null_as_null_then_mean_fills(spark):
    train = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (1, 1), (2, 0), (None, 1)],
                                  "inc_agent_no int, FLOWN_STATUS int")
    spec = [("inc_agent_no",)]
    enc = rates.RateEncoder.fit(train, spec, checkpoint=False)
    score = spark.createDataFrame([(0, 1), (1, 1), (2, 2), (3, 3), (4, None)], "i int, inc_agent_no int")
    encoded = enc.transform(score).orderBy("i")
    assert [r[0] for r in encoded.select("inc_agent_no_FLOWN_RATE").collect()] == [0.75, 0.75, 0.0, None, None]
    filled = features.mean_impute(encoded, ["inc_agent_no_FLOWN_RATE"]).orderBy("i")
    assert [r[0] for r in filled.select("inc_agent_no_FLOWN_RATE").collect()] == [0.75, 0.75, 0.0, 0.5, 0.5]


def test_mean_impute_keeps_all_null_column_and_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, 1.0), (None, 3.0)], "a double, b double")
    got = features.mean_impute(df, ["a", "b"]).collect()
    assert [r["a"] for r in got] == [None, None, None]
    assert [r["b"] for r in got] == [2.0, 1.0, 3.0]


def test_rate_table_matches_single_rates(spark, sf_small):
    train = booking_jobs.load_training_bookings(spark, sf_small)
    long_table = rates.rate_tables(train)
    for item in rates.DEFAULT_SPEC:
        single = rates.flown_rate(train, list(item))
        part = long_table.where(F.col("feature") == rates.rate_column(item)).select(*single.columns)
        assert part.exceptAll(single).count() == 0 and single.exceptAll(part).count() == 0


def test_rates_lie_in_unit_interval_and_joins_keep_rows(spark, sf_small):
    encoded = booking_jobs.rate_encode_score(spark, sf_small)
    assert encoded.count() == spark.read.parquet(f"{sf_small}/group_pnr_score.parquet").count()
    for c in rates.rate_columns():
        bad = encoded.where((F.col(c) < 0) | (F.col(c) > 1)).count()
        assert bad == 0


def test_override_never_lowers_and_is_idempotent(spark):
    bookings = spark.createDataFrame(
        [("K1", 0), ("K2", 0), ("K3", 0), ("K4", 1), (None, 0)], "PNR_KEY string, predicted int")
    tickets = spark.createDataFrame([("K1",), ("K1",), (None,)], "PNR_KEY string")
    requests = spark.createDataFrame([("K2",)], "PNR_KEY string")
    flagged = evidence.add_evidence_flags(bookings, tickets, requests)
    once = evidence.override_with_evidence(flagged, "predicted", "FLOWN_STATUS")
    got = {r["PNR_KEY"]: r["FLOWN_STATUS"] for r in once.collect()}
    assert got == {"K1": 1, "K2": 1, "K3": 0, "K4": 1, None: 0}
    twice = evidence.override_with_evidence(once, "FLOWN_STATUS", "FLOWN_STATUS")
    assert sorted(map(tuple, twice.select("PNR_KEY", "FLOWN_STATUS").collect()), key=str) == \
        sorted(map(tuple, once.select("PNR_KEY", "FLOWN_STATUS").collect()), key=str)
    assert once.count() == 5
    nulls_match = evidence.add_evidence_flags(bookings, tickets, requests, match_null_keys=True)
    assert nulls_match.where(F.col("PNR_KEY").isNull()).first()["has_ticket"] is True


def test_csv_round_trip_keeps_text_exactly(spark, scratch_dir):
    # Made-up values covering commas, quotes, spaces, empty text and NULL.
    rows = [("a,b", ' "q" ', "FLOWN"), ("", None, "CANCELLED"), ("  lead", "trail  ", None), ("012345", "x\ty", "")]
    df = spark.createDataFrame(rows, "PNR string, BOOKING_DATE string, PNR_TYPE string")
    out = os.path.join(scratch_dir, "out")
    back = evidence_jobs.write_output(spark, df, out)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    header = [line for f in os.listdir(out) if f.endswith(".csv")
              for line in open(os.path.join(out, f)).read().splitlines()[:1]]
    assert set(header) == {"PNR,BOOKING DATE,PNR TYPE"}
    again = evidence_jobs.write_output(spark, df.limit(1), out)
    assert again.count() == 1


def test_incremental_refresh_equals_full_rates_and_ignores_a_repeated_batch(spark, sf_small, scratch_dir):
    raw = spark.read.parquet(f"{sf_small}/group_pnr.parquet")
    a, b = raw.where(F.col("inc_agent_no") % 2 == 0), raw.where(~(F.col("inc_agent_no") % 2 == 0)
                                                                 | F.col("inc_agent_no").isNull())
    store_path = os.path.join(scratch_dir, "rates")
    got = booking_jobs.incremental_rate_refresh(spark, [("a", a), ("b", b), ("a", a)], store_path)
    full = rates.rate_tables(booking_jobs.load_training_bookings(spark, sf_small))
    cols = full.columns
    assert got.select(*cols).exceptAll(full).count() == 0
    assert full.exceptAll(got.select(*cols)).count() == 0


def test_relational_jobs_have_no_python_in_the_plan(spark, sf_small):
    for job in (booking_jobs.rate_encode_train, evidence_jobs.evidence_flags, booking_jobs.group_totals):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_large_rate_tables_join_the_same_through_the_hot_key_split(spark, sf_small):
    train = booking_jobs.load_training_bookings(spark, sf_small)
    score = booking_jobs.load_parquet_dataset(spark, sf_small, "score").bookings
    small = rates.RateEncoder.fit(train)
    # Force every item through the split: nothing counts as small, keys with 50+ rows are hot.
    split = rates.RateEncoder.from_table(small.rates, max_broadcast_rows=0, hot_key_rows=50)
    cols = ["REC_LOCATOR", "PNR_CREATION_DATE", "PAX"] + rates.rate_columns()
    for rows in (train, score):
        a = small.transform(rows).select(*cols)
        b = split.transform(rows).select(*cols)
        assert a.count() == b.count() == rows.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = split.transform(score)._jdf.queryExecution().executedPlan().treeString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan


def _exchanges_carrying(df, column):
    """Shuffle exchanges in the physical plan whose output includes ``column``."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    found, stack = [], [plan]
    while stack:
        node = stack.pop()
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
        if node.nodeName() == "Exchange":
            out = node.output()
            if column in [out.apply(i).name() for i in range(out.size())]:
                found.append(node)
    return found


def test_several_large_rate_tables_shuffle_the_rows_once(spark, sf_small):
    train = booking_jobs.load_training_bookings(spark, sf_small)
    split = rates.RateEncoder.from_table(rates.RateEncoder.fit(train).rates, max_broadcast_rows=0, hot_key_rows=50)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = split.transform(train)
        assert len(_exchanges_carrying(encoded, "REC_LOCATOR")) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_key_combination_join_matches_broadcast_join_with_null_and_hot_keys(spark):
    spec = [("agent",), ("route",), ("agent", "route")]
    # Agent 1 on route A is a hot combination; NULL agents and routes appear in both tables.
    train_rows = [(1, "A", 1)] * 5 + [(1, "A", 0)] * 3 + [(1, "B", 0), (2, "B", 1), (None, "A", 1),
                                                          (2, None, 0), (None, None, 1)]
    train = spark.createDataFrame(train_rows, "agent int, route string, FLOWN_STATUS int")
    score_rows = [(i, 1, "A") for i in range(6)] + [(6, 2, "B"), (7, None, "A"), (8, 2, None), (9, None, None),
                                                    (10, 3, "C"), (11, 1, "B"), (11, 1, "B")]
    score = spark.createDataFrame(score_rows, "i int, agent int, route string")
    small = rates.RateEncoder.fit(train, spec, checkpoint=False)
    split = rates.RateEncoder.from_table(small.rates, spec, max_broadcast_rows=0, hot_key_rows=3)
    a = small.transform(score)
    b = split.transform(score)
    assert a.columns == b.columns == ["i", "agent", "route"] + rates.rate_columns(spec)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    got = {r["i"]: r for r in b.collect()}
    assert got[0]["agent_route_FLOWN_RATE"] == 5 / 8
    assert got[7]["agent_FLOWN_RATE"] is None and got[7]["route_FLOWN_RATE"] == 6 / 9
    assert got[9]["agent_route_FLOWN_RATE"] is None and got[10]["route_FLOWN_RATE"] is None
    assert b.count() == len(score_rows)
