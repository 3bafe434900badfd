"""Report jobs against independently written DuckDB statements, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest
from paxcast.plans import report_jobs as rj
from tests.oracle import duck_connection


def test_approximate_reports_stay_within_their_bounds(spark, sf_small):
    con = duck_connection(sf_small)
    exact = dict(con.sql("SELECT inc_agent_no, count(DISTINCT REC_LOCATOR) FROM group_pnr "
                         "WHERE inc_agent_no IS NOT NULL GROUP BY 1").fetchall())
    approx = {r[0]: r[1] for r in rj.approx_distinct_locators(spark, sf_small).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for a, n in exact.items() if abs(approx[a] - n) <= max(0.05 * n, 2 if n < 100 else 0))
    assert close >= 0.95 * len(exact)
    top = rj.top_routes(spark, sf_small).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    counts = dict(con.sql("SELECT split_part(FIRST_SEGMENTS_DTL, '-', 1) AS od, count(*) FROM "
                          "(SELECT FIRST_SEGMENTS_DTL FROM group_pnr UNION ALL SELECT FIRST_SEGMENTS_DTL "
                          "FROM group_pnr_score) WHERE FIRST_SEGMENTS_DTL IS NOT NULL GROUP BY 1").fetchall())
    assert all(counts[r["OD"]] == r["bookings"] for r in top)
    assert top[-1]["bookings"] >= sorted(counts.values(), reverse=True)[19]
    quart = rj.approx_pax_quantiles(spark, sf_small).collect()
    pax = {}
    for od, p in con.sql("SELECT split_part(FIRST_SEGMENTS_DTL, '-', 1), PAX FROM group_pnr "
                         "WHERE FIRST_SEGMENTS_DTL IS NOT NULL AND PAX IS NOT NULL").fetchall():
        pax.setdefault(od, []).append(p)
    for r in quart:
        values = sorted(pax[r["OD"]])
        n = len(values)
        for q_, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q_ * n <= hi + 0.01 * n + 1
