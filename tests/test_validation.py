"""Fits that never see what they predict."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from paxcast.operators import rates
from paxcast.plans.model_jobs import training_rows
from tests.oracle import spark_rows

SPEC = [("inc_agent_no",), ("MONTH", "OD")]


def test_rates_of_a_run_come_from_its_own_parts(spark, sf_tiny):
    rows = training_rows(spark, sf_tiny).withColumn("fold", F.col("row_id") % 3).checkpoint()
    table = rates.rate_tables_by_run(rows, SPEC, "fold", [F.col("fold") != k for k in range(3)])
    for k in range(3):
        own = table.select("feature", *rates.spec_key_columns(SPEC), F.get("percent", F.lit(k)).alias("percent"))
        expected = rates.rate_tables(rows.where(F.col("fold") != k), SPEC).select(own.columns)
        assert spark_rows(own.where("percent is not null")) == spark_rows(expected)


def quarter(text: str | None) -> str | None:
    text = (text or "").split()[0] if (text or "").split() else ""
    for pattern, order in ((r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})", (3, 2, 1)), (r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3))):
        if found := re.fullmatch(pattern, text):
            year, month, day = (int(found[i]) for i in order)
            try:
                date = dt.date(year + 2000 if len(found[order[0]]) == 2 else year, month, day)
            except ValueError:
                return None
            return f"{date.year:04}Q{(date.month + 2) // 3}"
    return None
