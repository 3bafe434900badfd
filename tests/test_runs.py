"""Whole runs: what they write, that reruns are safe, and that scoring needs only saved state."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from paxcast.plans import booking_jobs, evidence_jobs


def test_validation_writes_clean_and_quarantined_tables(spark, sf_small, scratch_dir):
    folder = os.path.join(scratch_dir, "checked")
    out = booking_jobs.validate_bookings(spark, sf_small, folder)
    clean = spark.read.parquet(f"{folder}/clean")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    assert clean.count() + quarantine.count() == out.count()
    assert quarantine.where(F.col("reasons").isNull()).count() == 0
    assert "reasons" not in clean.columns
    total = sum(spark.read.parquet(f"{sf_small}/{t}.parquet").count() for t in ("group_pnr", "group_pnr_score"))
    assert out.count() == total


def test_outcome_upsert_rerun_changes_nothing(spark, sf_small, scratch_dir):
    path = os.path.join(scratch_dir, "outcomes")
    actuals = evidence_jobs.actuals_keyed(spark, sf_small)
    first = sorted(map(tuple, evidence_jobs.upsert_outcomes(spark, path, actuals).collect()), key=str)
    second = sorted(map(tuple, evidence_jobs.upsert_outcomes(spark, path, actuals).collect()), key=str)
    assert first == second
