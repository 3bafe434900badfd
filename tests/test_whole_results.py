"""Results that must not depend on caps, file layout, precision or partitioning."""

from __future__ import annotations

import numpy as np

from paxcast.operators import neighbors


def test_approximate_neighbours_fill_all_places_and_are_mostly_exact(spark):
    draw = np.random.default_rng(3)
    centres = draw.random((20, 8))
    vectors = lambda n: [(i, (centres[draw.integers(20)] + draw.normal(0, 0.05, 8)).tolist()) for i in range(n)]
    # A crowded spot and a lone query far from every row.
    refs = vectors(3000) + [(5000 + i, [0.5] * 8) for i in range(600)]
    queries = [*vectors(150), (900, [9.0] * 8), (901, [0.5] * 8)]
    q, r = spark.createDataFrame(queries, "qid long, features array<double>"), spark.createDataFrame(refs, "rid long, features array<double>")
    found = neighbors.approximate_neighbours(q, r, 5, block_rows=200).collect()
    exact = neighbors.nearest_neighbours(q, r, 5).collect()
    assert len(found) == 5 * len(queries)
    right = {(e.qid, e.rid) for e in exact}
    assert len(right & {(f.qid, f.rid) for f in found}) >= 0.9 * len(right)
    few = neighbors.approximate_neighbours(q, r.limit(3), 5)
    assert few.count() == 3 * len(queries) and neighbors.approximate_neighbours(q, r.limit(0), 5).count() == 0
