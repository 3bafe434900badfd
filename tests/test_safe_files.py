"""CSV records over file parts, output that is replaced whole, and profiles kept up to date."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paxcast.operators import profile
from paxcast.plans import evidence_jobs
from paxcast.sources import csv_records

COLUMNS = ["A", "B"]


def record(values: list[str | None]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(values)
    return out.getvalue()


@pytest.mark.parametrize("part_bytes", [30, 1 << 20])
def test_records_over_file_parts(spark, tmp_path, part_bytes):
    draw = random.Random(1)
    # Values made up for the test; the long ones reach over several parts.
    text = lambda: "".join(draw.choices(['"', "\n", ",", "a", "é", " ", "\r"], k=draw.choice([0, 1, 5, 9, 40])))
    good, bad, rows = [], [], {"1.csv": [["A", "B"]], "2.csv": [["B", "C", "A"]]}
    for name in rows:
        for _ in range(40):
            row = [text() or "NA" for _ in rows[name][0]]
            change = draw.choice([0, 0, 0, -1, 1])
            if change:
                row = row[:-1] if change < 0 else [*row, "x"]
                bad.append((name, "too few fields" if change < 0 else "too many fields", record(row)))
            else:
                found = dict(zip(rows[name][0], row, strict=True))
                good.append((name, *[None if found[c] == "NA" else found[c] for c in COLUMNS]))
            rows[name].append(row)
    bad.append(("2.csv", "unclosed quote", 'x,y,"z\n\n'))
    (tmp_path / "in").mkdir()
    for name, lines in rows.items():
        end = '\n\nx,y,"z\n\n\n' if name == "2.csv" else "\n"
        (tmp_path / "in" / name).write_bytes(("\n".join(map(record, lines)) + end).encode())
    csv_records.load_records(spark, str(tmp_path / "in"), COLUMNS, str(tmp_path / "out"), part_bytes=part_bytes)
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(map(tuple, csv_records.good_records(spark, str(tmp_path / "out"), COLUMNS).collect()), key=key) == sorted(good, key=key)
    assert sorted(map(tuple, csv_records.malformed_records(spark, str(tmp_path / "out")).collect()), key=key) == sorted(bad, key=key)


def test_a_file_without_a_named_column_is_an_error(spark, tmp_path):
    (tmp_path / "1.csv").write_text("A,AB\n1,2\n")
    with pytest.raises(ValueError, match="lacks"):
        csv_records.load_records(spark, str(tmp_path / "1.csv"), COLUMNS, str(tmp_path / "out"))


def test_a_stopped_run_leaves_the_old_output(spark, tmp_path):
    place = str(tmp_path / "published")
    rows = spark.createDataFrame([(f"L{i}", " 1/2/2020", "FLOWN") for i in range(20)], "PNR string, BOOKING_DATE string, PNR_TYPE string")
    evidence_jobs.publish_output(spark, rows, place)
    stops = F.when(F.col("PNR") == "L19", F.raise_error(F.lit("stopped"))).otherwise("CANCELLED")
    with pytest.raises(PySparkException):
        evidence_jobs.publish_output(spark, rows.repartition(4).withColumn("PNR_TYPE", stops), place)
    assert sorted(evidence_jobs.published_output(spark, place).collect()) == sorted(rows.collect())
    evidence_jobs.publish_output(spark, rows.limit(1), place)
    assert evidence_jobs.published_output(spark, place).collect() == rows.limit(1).collect()


def test_profiles_grow_by_batch(spark, tmp_path):
    values = [(i * 7919 % 50_000, ["", "a", "b", None][i % 4]) for i in range(60_000)]
    rows = spark.createDataFrame(values, "PAX long, text string").checkpoint()
    empty = rows.where("PAX < 0")
    for number, cuts in enumerate(([0.5], [0.1, 0.7], [])):
        table = str(tmp_path / str(number))
        parts = rows.randomSplit([b - a for a, b in zip([0.0, *cuts], [*cuts, 1.0])], seed=number)
        for i, part in enumerate([*parts, empty, rows.limit(9).selectExpr("cast(null as long) PAX", "text"), parts[0]]):
            profile.add_to_profile(table, part, "0" if i == len(parts) + 2 else str(i))
        found = {r.column_name: r for r in profile.current_profile(spark, table).collect()}
        assert (found["PAX"].rows, found["PAX"].non_null, found["text"].rows) == (60_009, 60_000, 60_009)
        assert abs(found["PAX"].distinct_values - 50_000) < 2_500 and found["text"].distinct_values == 3
        ranked = sorted(v for v, _ in values)
        for name, share in profile.QUARTILES.items():
            assert ranked[int((share - 0.01) * 60_000)] <= found["PAX"][name] <= ranked[int((share + 0.01) * 60_000)]
        assert found["text"].p50 is None
    profile.add_to_profile(str(tmp_path / "none"), empty, "0")
    assert {tuple(r)[1:] for r in profile.current_profile(spark, str(tmp_path / "none")).collect()} == {(0, 0, 0, None, None, None)}
