"""Booking datasets: bookings, tickets, service requests and agents.

A dataset is four tables with a role: ``train`` bookings carry a status,
``score`` bookings do not. Loading keys the three booking-shaped tables
with one rule and adds the raw features the rate encoder and the model
use. Everything stays lazy until a job acts on it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.functions import booking_columns as bc
from paxcast.sources import csv_io
from paxcast.sources.tables import read_positioned, read_table

BOOKING_COLUMNS = ["REC_LOCATOR", "PNR_CREATION_DATE", "FIRST_DEPARTURE_DATE",
                   "FIRST_SEGMENTS_DTL", "PAX", "inc_agent_no"]
STATUS_COLUMN = "PNR_TYPE"
TICKET_COLUMNS = ["PNR", "PNR_CREATION_DATE"]
REQUEST_COLUMNS = ["PNR", "BOOKING_DATE"]
AGENT_COLUMNS = ["INC_AGENT_CODE", "AGENT_TYPE", "AGENT_CATEGORY"]

# Which columns key each booking-shaped table: (locator, date text).
KEY_SOURCES = {
    "group_pnr": ("REC_LOCATOR", "PNR_CREATION_DATE"),
    "group_pnr_score": ("REC_LOCATOR", "PNR_CREATION_DATE"),
    "pnr_ticket": ("PNR", "PNR_CREATION_DATE"),
    "pnr_ssr": ("PNR", "BOOKING_DATE"),
    "pnr_actuals": ("PNR", "BOOKING_DATE"),
    "pnr_pax_hist": ("PNR", "BOOKING_DATE"),
}

# File names of a dataset folder in CSV form.
CSV_FILES = {
    "bookings": "Group_Pnr.csv",
    "tickets": "Group_BKNG_PNR_TICKET.csv",
    "requests": "GROUP_BKNG_PNR_SSR.csv",
    "agents": "Agent_Master.csv",
}


# Every file a CSV dataset may hold, with the columns that key it; the agent file has no key.
DATASET_FILES = {
    "Group_Pnr.csv": ("REC_LOCATOR", "PNR_CREATION_DATE"),
    "Agent_Master.csv": None,
    "Group_BKNG_PNR_TICKET.csv": ("PNR", "PNR_CREATION_DATE"),
    "GROUP_BKNG_PNR_SSR.csv": ("PNR", "BOOKING_DATE"),
    "GROUP_BKNG_PNR_PAX_HIST.csv": ("PNR", "BOOKING_DATE"),
    "GROUP_BKNG_PNR_EMD.csv": ("PNR", "PNR_CREATION_DATE"),
    "GROUP_BKNG_PNR_TLT.csv": ("PNR", "BOOKING_DATE"),
    "Gwp_Details.csv": ("PNR", "PNR_CREATION_DATE"),
}


@dataclass(frozen=True)
class BookingDataset:
    role: str
    bookings: DataFrame
    tickets: DataFrame
    requests: DataFrame
    agents: DataFrame | None = None


def with_key(df: DataFrame, locator: str, date_text: str, name: str = "PNR_KEY") -> DataFrame:
    return df.withColumn(name, bc.booking_key(locator, date_text))


def with_raw_features(bookings: DataFrame, labelled: bool) -> DataFrame:
    """Add PNR_KEY, DAY, MONTH, QUARTER, OD, PAX_BIN and, for training, FLOWN_STATUS."""
    out = bookings.withColumns({
        "PNR_KEY": bc.booking_key("REC_LOCATOR", "PNR_CREATION_DATE"),
        "DAY": bc.departure_day(),
        "MONTH": bc.departure_month(),
    })
    out = out.withColumns({
        "QUARTER": bc.quarter_of_month("MONTH"),
        "OD": bc.route_od(),
        "PAX_BIN": bc.pax_band(),
    })
    if labelled:
        out = out.withColumn("FLOWN_STATUS", bc.flown_label())
    return out


def keyed_dataset(role: str, bookings: DataFrame, tickets: DataFrame,
                  requests: DataFrame, agents: DataFrame) -> BookingDataset:
    labelled = role == "train"
    return BookingDataset(
        role=role,
        bookings=with_raw_features(bookings, labelled),
        tickets=with_key(tickets, "PNR", "PNR_CREATION_DATE"),
        requests=with_key(requests, "PNR", "BOOKING_DATE"),
        agents=agents,
    )


class StoredDataset:
    """A dataset of Parquet tables under ``root``; each table is opened when first used.

    With ``row_id``, bookings carry their position in the table under that name.
    """

    def __init__(self, spark: SparkSession, root: str, role: str, row_id: str | None = None):
        self.spark, self.root, self.role, self.row_id = spark, root, role, row_id

    @cached_property
    def bookings(self) -> DataFrame:
        name = "group_pnr" if self.role == "train" else "group_pnr_score"
        rows = (read_positioned(self.spark, self.root, name, self.row_id) if self.row_id
                else read_table(self.spark, self.root, name))
        return with_raw_features(rows, self.role == "train")

    @cached_property
    def tickets(self) -> DataFrame:
        return with_key(read_table(self.spark, self.root, "pnr_ticket"), *KEY_SOURCES["pnr_ticket"])

    @cached_property
    def requests(self) -> DataFrame:
        return with_key(read_table(self.spark, self.root, "pnr_ssr"), *KEY_SOURCES["pnr_ssr"])

    @cached_property
    def agents(self) -> DataFrame:
        return read_table(self.spark, self.root, "agent_master")


def load_parquet_dataset(spark: SparkSession, root: str, role: str) -> StoredDataset:
    """The dataset stored as Parquet tables under ``root``."""
    return StoredDataset(spark, root, role)


def load_csv_dataset(spark: SparkSession, folder: str, role: str) -> BookingDataset:
    """The dataset as a folder of four headed CSV files, read by column name."""
    labelled = role == "train"
    booking_cols = BOOKING_COLUMNS + ([STATUS_COLUMN] if labelled else [])
    folder = folder.rstrip("/")
    bookings = csv_io.read_text_csv(spark, f"{folder}/{CSV_FILES['bookings']}", booking_cols,
                                    integer_columns=["PAX", "inc_agent_no"],
                                    verbatim_columns=("REC_LOCATOR", "PNR_CREATION_DATE"))
    tickets = csv_io.read_text_csv(spark, f"{folder}/{CSV_FILES['tickets']}", TICKET_COLUMNS)
    requests = csv_io.read_text_csv(spark, f"{folder}/{CSV_FILES['requests']}", REQUEST_COLUMNS, line_breaks=True)
    agents = csv_io.read_text_csv(spark, f"{folder}/{CSV_FILES['agents']}", AGENT_COLUMNS,
                                  integer_columns=["INC_AGENT_CODE"])
    return keyed_dataset(role, bookings, tickets, requests, agents)


def load_keyed_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The files of a CSV dataset that are present, by name, each with all its columns and PNR_KEY.

    A missing required file is an error that names it.
    """
    folder = folder.rstrip("/")
    out = {}
    for name, key in DATASET_FILES.items():
        path = f"{folder}/{name}"
        if csv_io.exists(spark, path):
            rows = csv_io.read_text_csv(spark, path, csv_io.header_columns(spark, path), line_breaks=True)
            out[name] = with_key(rows, *key) if key else rows
        elif name in CSV_FILES.values():
            raise FileNotFoundError(f"the dataset lacks a required file: {path}")
    return out


def dataset_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per file a dataset may hold: is it present, its rows, rows without a key, rows whose key a booking has.

    Rows are counted per key first, so a key that many rows share is one row of the join.
    """
    tables = load_keyed_files(spark, folder)
    counts = reduce(DataFrame.unionByName, [
        table.select(F.lit(name).alias("file"), F.col("PNR_KEY") if DATASET_FILES[name] else F.lit(None).alias("PNR_KEY"))
        for name, table in tables.items()]).groupBy("file", "PNR_KEY").agg(F.count(F.lit(1)).alias("n"))
    booked = tables[CSV_FILES["bookings"]].select(F.col("PNR_KEY").alias("_booked")).distinct()
    joined = counts.join(booked, F.col("PNR_KEY") == F.col("_booked"), "left")
    keyed = F.col("file") != CSV_FILES["agents"]
    found = joined.groupBy(F.col("file").alias("_file")).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(keyed, F.when(F.col("PNR_KEY").isNull(), F.col("n")).otherwise(0))).alias("null_key"),
        F.sum(F.when(keyed, F.when(F.col("_booked").isNotNull(), F.col("n")).otherwise(0))).alias("matched"))
    files = spark.createDataFrame([(name, name in tables) for name in DATASET_FILES], "file string, present boolean")
    # A present file without rows has counts of 0.
    zero = {c: F.when(F.col("present") & (keyed if c != "rows" else F.lit(True)), F.coalesce(c, F.lit(0)))
            for c in ("rows", "null_key", "matched")}
    return files.join(found, F.col("file") == F.col("_file"), "left").select(
        "file", "present", *[c.cast("bigint").alias(name) for name, c in zero.items()])


def load_training_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Training bookings with their key and raw features, one row per input row."""
    return load_parquet_dataset(spark, root, "train").bookings
