"""Splits, folds, SMOTE and exact neighbours against brute force, on rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxcast.operators import neighbors, sampling


def _rows(spark, n, labels=None, dims=3, seed=7, ties=False):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        if ties:
            vec = [float(rnd.randint(0, 2)) / 2 for _ in range(dims)]
        else:
            vec = [round(rnd.random(), 6) for _ in range(dims)]
        data.append((i, vec, labels[i] if labels else rnd.randint(0, 1)))
    return spark.createDataFrame(data, "row_id long, features array<double>, label int")


@pytest.mark.parametrize("n,fraction", [(17772, 0.0001), (1000, 0.2), (7, 0.5), (1, 0.0001)])
def test_split_size_is_exact_and_partitioning_free(spark, n, fraction):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    a = sampling.train_test_split(df, "row_id", fraction, 42)
    b = sampling.train_test_split(df.repartition(5), "row_id", fraction, 42)
    test_a = sorted(r[0] for r in a.where("is_test").select("row_id").collect())
    test_b = sorted(r[0] for r in b.where("is_test").select("row_id").collect())
    assert len(test_a) == math.ceil(n * fraction)
    assert test_a == test_b
    assert a.count() == n


def test_rank_with_many_buckets_is_a_permutation(spark):
    df = spark.range(5000).withColumnRenamed("id", "row_id").withColumn("c", F.col("row_id") % 3)
    ranked = sampling.hash_rank(df, "row_id", 42, "t", strata=["c"], target_bucket_rows=100)
    per = ranked.groupBy("c").agg(F.count(F.lit(1)).alias("n"), F.min("_rank").alias("lo"),
                                  F.max("_rank").alias("hi"), F.count_distinct("_rank").alias("d")).collect()
    for r in per:
        assert (r["lo"], r["hi"], r["d"]) == (0, r["n"] - 1, r["n"])


def test_folds_are_stratified_and_balanced(spark):
    labels = [1 if i % 4 == 0 else 0 for i in range(1003)]
    df = _rows(spark, 1003, labels)
    folds = sampling.assign_folds(df, "row_id", "label", 10, 42)
    sizes = folds.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == lab]
        assert len(counts) == 10 and max(counts) - min(counts) <= 1
    again = sampling.assign_folds(df.repartition(3), "row_id", "label", 10, 42)
    assert folds.select("row_id", "fold").exceptAll(again.select("row_id", "fold")).count() == 0


def _brute_knn(q, r, k, exclude_self=False):
    out = {}
    for qi, qv in q:
        cands = []
        for ri, rv in r:
            if exclude_self and qi == ri:
                continue
            d = 0.0
            for a, b in zip(qv, rv):
                d += (round(a, 6) - round(b, 6)) ** 2
            cands.append((math.sqrt(d), ri))
        cands.sort()
        out[qi] = [(ri, d) for d, ri in cands[:k]]
    return out


@pytest.mark.parametrize("ties", [False, True])
def test_exact_neighbours_match_brute_force(spark, ties):
    q = _rows(spark, 60, seed=1, ties=ties)
    r = _rows(spark, 250, seed=2, ties=ties)
    got = neighbors.nearest_neighbours(q, r, 5, query_id="row_id", ref_id="row_id", block_rows=40)
    expected = _brute_knn([(x[0], x[1]) for x in q.collect()], [(x[0], x[1]) for x in r.collect()], 5)
    rows = got.orderBy("qid", "rank").collect()
    by_q = {}
    for row in rows:
        by_q.setdefault(row["qid"], []).append((row["rid"], row["distance"]))
    assert set(by_q) == set(expected)
    for qid, lst in expected.items():
        assert [x[0] for x in by_q[qid]] == [x[0] for x in lst]
        assert np.allclose([x[1] for x in by_q[qid]], [x[1] for x in lst])


def test_self_neighbours_are_excluded(spark):
    r = _rows(spark, 80, seed=3, ties=True)
    got = neighbors.nearest_neighbours(r, r, 5, query_id="row_id", ref_id="row_id", exclude_self=True,
                                       block_rows=30)
    assert got.where(F.col("qid") == F.col("rid")).count() == 0
    expected = _brute_knn([(x[0], x[1]) for x in r.collect()], [(x[0], x[1]) for x in r.collect()], 5, True)
    for row in got.collect():
        assert expected[row["qid"]][row["rank"] - 1][0] == row["rid"]


def test_more_rows_are_compared_with_a_smaller_share(spark):
    """Eight times the rows take far fewer than 64 times the comparisons, and the answer stays exact."""
    def compared(count):
        draw = np.random.default_rng(count)
        points = draw.random((count, 3)).round(6)
        rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "_id long, _f array<double>")
        index, _ = neighbors.build_index(rows, ring_rows=50)
        assert index.rows.sum() == count
        far = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
        radius = np.partition(far, 5, axis=1)[:, 5]
        starts = neighbors.own_ring(rows, index, 6)
        assert all(r.radius >= radius[r._id] - 1e-12 for r in starts.collect())
        radii = spark.createDataFrame([(i, float(r)) for i, r in enumerate(radius)], "_id long, radius double")
        visits = neighbors.other_rings(starts.drop("radius").join(radii, "_id"), index).union(starts.select("_id", "_f", "ring"))
        return sum(int(index.rows[r.ring]) for r in visits.collect())

    few, many = compared(500), compared(4000)
    assert many < 4000 ** 2 / 4 and many < 32 * few


def test_queries_far_from_all_rows_visit_few_rings(spark):
    """New bookings on unseen routes get mean rates, which no training booking has."""
    draw = np.random.default_rng(11)
    points = np.hstack([draw.random((2000, 2)).round(6), np.zeros((2000, 4))])
    asked = np.hstack([draw.random((200, 2)).round(6), np.full((200, 4), 0.4)])
    schema = "_id long, _f array<double>"
    index, _ = neighbors.build_index(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], schema), 50)
    far = np.sqrt(((asked[:, None] - points[None]) ** 2).sum(axis=2))
    radius = np.partition(far, 4, axis=1)[:, 4]
    queries = spark.createDataFrame([(i, q.tolist()) for i, q in enumerate(asked)], schema)
    radii = spark.createDataFrame([(i, float(r)) for i, r in enumerate(radius)], "_id long, radius double")
    starts = neighbors.own_ring(queries, index, 5).drop("radius").join(radii, "_id")
    visits = neighbors.other_rings(starts, index).collect()
    assert sum(int(index.rows[v.ring]) for v in visits) < 200 * 2000 / 8


@pytest.mark.parametrize("exclude_self", [False, True])
def test_neighbours_over_many_rings_match_brute_force(spark, exclude_self):
    draw = np.random.default_rng(7)
    # Few distinct values make ties and repeated vectors; one vector holds a third of all rows.
    rows = [(i, [0.5] * 3 if i % 3 == 0 else (draw.integers(0, 12, 3) / 12).tolist()) for i in range(900)]
    frame = spark.createDataFrame(rows + [(9999, [None, 0.1, 0.2])], "row_id long, features array<double>")
    got = neighbors.nearest_neighbours(frame, frame, 5, "row_id", "row_id", exclude_self=exclude_self, block_rows=10)
    found = {}
    for r in got.orderBy("qid", "rank").collect():
        found.setdefault(r.qid, []).append(r.rid)
    assert found == {i: [n for n, _ in near] for i, near in _brute_knn(rows, rows, 5, exclude_self).items()}


def test_exact_search_compares_vectors_with_few_rings(spark, monkeypatch):
    """Every vector is held against the bounds of every ring, so their number decides how the search grows."""
    built, build = [], neighbors.build_index
    monkeypatch.setattr(neighbors, "build_index", lambda *args: built.append(build(*args)) or built[-1])
    points = np.random.default_rng(13).random((9000, 3)).round(6)
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "row_id long, features array<double>")
    got = neighbors.nearest_neighbours(frame.where("row_id % 100 = 0"), frame, 5, "row_id", "row_id").collect()
    assert len(built[0][0].rows) <= 2
    far = np.sqrt(((points[::100, None] - points[None]) ** 2).sum(axis=2))
    assert {(r.qid, r["rank"]): r.rid for r in got} == {
        (100 * i, n + 1): j for i, row in enumerate(far.argsort(axis=1, kind="stable")[:, :5]) for n, j in enumerate(row)}


def _smote_input(spark, n_major, n_minor):
    labels = [0] * n_major + [1] * n_minor
    return _rows(spark, n_major + n_minor, labels, seed=5)


def _neighbours(rows, k=5):
    mins = rows.where("label = 1")
    nb = neighbors.nearest_neighbours(mins, mins, k, query_id="row_id", ref_id="row_id", exclude_self=True)
    feats = mins.select(F.col("row_id").alias("rid"), F.col("features").alias("nb_features"))
    return nb.join(feats, "rid").select(F.col("qid").alias("base"), F.col("rank").alias("nb_rank"), "nb_features")


def test_smote_balances_and_interpolates(spark):
    rows = _smote_input(spark, 20, 6)
    out = sampling.smote(rows, _neighbours(rows), "row_id", 5, 42)
    counts = {(r["label"], r["synthetic"]): r["count"] for r in out.groupBy("label", "synthetic").count().collect()}
    assert counts == {(0, False): 20, (1, False): 6, (1, True): 14}
    mins = np.array([r["features"] for r in rows.where("label = 1").collect()])
    for r in out.where("synthetic").collect():
        v = np.array(r["features"])
        assert np.all(v >= mins.min(axis=0) - 1e-12) and np.all(v <= mins.max(axis=0) + 1e-12)
    ids = [r["row_id"] for r in out.collect()]
    assert len(ids) == len(set(ids))
    again = sampling.smote(rows.repartition(4), _neighbours(rows), "row_id", 5, 42)
    assert out.exceptAll(again).count() == 0


def test_smote_rejects_too_few_minority_rows_and_keeps_balanced_input(spark):
    rows = _smote_input(spark, 20, 5)
    with pytest.raises(ValueError):
        sampling.smote(rows, _neighbours(rows), "row_id", 5, 42)
    balanced = _smote_input(spark, 8, 8)
    assert sampling.smote(balanced, _neighbours(balanced), "row_id", 5, 42).count() == 16
