"""Evidence matched by calendar date, dataset folders with optional files, output files and image files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from paxcast.functions import booking_columns as bc
from paxcast.plans import evidence_jobs, lost_evidence
from paxcast.sources import bookings
from tests.oracle import assert_same, duck_connection


def test_calendar_date(spark):
    cases = {"1/2/2017": dt.date(2017, 2, 1), "01/02/17": dt.date(2017, 2, 1), " 2017-3-05 ": dt.date(2017, 3, 5),
             "9/12/2017 10:45": dt.date(2017, 12, 9), "29/2/2017": None, "00/00/0000": None, "1/2": None, "": None,
             "TBA": None, "1/2/201": None, "2017-13-01": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", bc.calendar_date("t").alias("d"))
    assert {r["t"]: r["d"] for r in df.collect()} == cases


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_evidence_matches_sql_and_the_rest_is_kept(spark, data_dir, scratch_dir, folder):
    root, orphans = f"{data_dir}/{folder}", os.path.join(scratch_dir, "orphans")
    found = lost_evidence.recover_lost_evidence(spark, root, orphans)
    assert_same(found, duck_connection(root), lost_evidence.RECOVER_LOST_EVIDENCE_SQL)
    gained = sum(r["tickets"] + r["requests"] for r in found.collect())
    assert gained + spark.read.parquet(orphans).count() == lost_evidence.unmatched_evidence(spark, root).count()


def test_undated_evidence_goes_to_the_latest_booking_before_it(spark):
    # Made-up bookings and tickets.
    booked = spark.createDataFrame([("AAAAAA", dt.date(2017, 1, 1), False), ("AAAAAA", dt.date(2017, 6, 1), True)],
                                   "locator string, booked_on date, to_score boolean")
    at = dt.datetime
    tickets = spark.createDataFrame([
        (1, " aaaaaa", "TBA", at(2017, 5, 31)), (2, "AAAAAA", None, at(2017, 6, 1, 9)),
        (3, "AAAAAA", "", at(2016, 12, 31)), (4, "AAAAAA", "2017-1-1", at(2018, 1, 1)),
        (5, "AAAAAA", "2/1/2017", at(2018, 1, 1)), (6, None, "1/1/2017", at(2018, 1, 1)), (7, "AAAAAA", None, None)],
        "n int, PNR string, date_text string, recorded_at timestamp")
    got = {r["n"]: r["booked_on"] for r in lost_evidence.link_by_date(tickets, booked).collect()}
    first, second = dt.date(2017, 1, 1), dt.date(2017, 6, 1)
    assert got == {1: first, 2: second, 3: None, 4: first, 5: None, 6: None, 7: None}


def _csv(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_inventory_reads_quoted_line_breaks_and_optional_files(spark, scratch_dir):
    # Made-up dataset.
    _csv(scratch_dir, "Group_Pnr.csv", "REC_LOCATOR,PNR_CREATION_DATE\nAAAAAA,1/2/2017\nNA,1/2/2017\n")
    _csv(scratch_dir, "Agent_Master.csv", "INC_AGENT_CODE\n1\n")
    _csv(scratch_dir, "Group_BKNG_PNR_TICKET.csv", "PNR_CREATION_DATE,PNR\n01/02/17,aaaaaa\n01/02/17,aaaaaa\nTBA,BBBBBB\n")
    with pytest.raises(FileNotFoundError, match="GROUP_BKNG_PNR_SSR.csv"):
        bookings.dataset_inventory(spark, scratch_dir)
    _csv(scratch_dir, "GROUP_BKNG_PNR_SSR.csv", 'PNR,BOOKING_DATE,SSR_TEXT\nAAAAAA,1/2/17,"two, ""quoted""\nlines"\n')
    _csv(scratch_dir, "Gwp_Details.csv", "PNR,PNR_CREATION_DATE\n")
    got = {r["file"]: tuple(r)[1:] for r in bookings.dataset_inventory(spark, scratch_dir).collect()}
    assert got == {
        "Group_Pnr.csv": (True, 2, 1, 1), "Agent_Master.csv": (True, 1, None, None),
        "Group_BKNG_PNR_TICKET.csv": (True, 3, 1, 2), "GROUP_BKNG_PNR_SSR.csv": (True, 1, 0, 1),
        "GROUP_BKNG_PNR_PAX_HIST.csv": (False, None, None, None), "GROUP_BKNG_PNR_EMD.csv": (False, None, None, None),
        "GROUP_BKNG_PNR_TLT.csv": (False, None, None, None), "Gwp_Details.csv": (True, 0, 0, 0)}


def test_output_file_against_outcomes_file(spark, scratch_dir):
    # Made-up output and outcomes.
    _csv(scratch_dir, "out.csv", "PNR TYPE,PNR,BOOKING DATE\nFLOWN,AAAAAA,1/2/2017\nFLOWN,BBBBBB,1/2/2017\nFLOWN,,\n")
    head = "PNR,BOOKING_DATE,PNR_TYPE,UPDATED_TS\n"
    _csv(scratch_dir, "seen.csv", head + "AAAAAA,1/2/17,CANCELLED,2017-03-01 00:00:00.000001\n"
         "AAAAAA,1/2/17,FLOWN,2017-03-01 00:00:00.000002\nCCCCCC,1/2/17,FLOWN,2017-03-01 00:00:00\n")
    row = evidence_jobs.score_output_files(spark, f"{scratch_dir}/out.csv", f"{scratch_dir}/seen.csv").first()
    assert tuple(row) == (3, 1, 2, 1, 1.0, 1)
    with pytest.raises(ValueError, match="UPDATED_TS"):
        evidence_jobs.score_output_files(spark, f"{scratch_dir}/out.csv", f"{scratch_dir}/out.csv")
