"""Rows told apart by a filter of fixed size."""

from __future__ import annotations

import pytest

from paxcast.llm import tables


@pytest.mark.parametrize("bits", [1 << 15, 1 << 17, 1 << 26])
def test_split_by_ids(spark, monkeypatch, bits):
    monkeypatch.setattr(tables, "FILTER_BITS", bits)
    rows = spark.createDataFrame([(None if i == 7 else i, f"t{i}", i) for i in range(-500, 20_000)], "doc_id long, text string, _n int")
    ids = spark.createDataFrame([(i,) for i in [*range(-500, 5000, 5), 5, None]], "doc_id long")
    maybe, surely_not = (sorted(r.text for r in part.collect()) for part in tables.split_by_ids(rows, ids))
    assert sorted(maybe + surely_not) == sorted(r.text for r in rows.collect())
    assert {f"t{i}" for i in range(-500, 5000, 5)} <= set(maybe) and "t7" in surely_not
    assert len(maybe) - 1100 < 25_000 * 1100 / bits + 20
    assert tables.split_by_ids(rows, ids.limit(0))[0].count() == 0
