"""Metrics worked by hand, and every classifier on a separable toy set built here."""

from __future__ import annotations

import random

import pytest

from paxcast.operators import models, sampling


def _pairs(spark):
    return spark.createDataFrame([(1, 1), (1, 1), (1, 0), (0, 0), (0, 1)], "label int, prediction int")


def _separable(spark, n=200):
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        label = i % 2
        base = 0.75 if label else 0.25
        rows.append((i, [base + rnd.uniform(-0.1, 0.1) for _ in range(8)], label))
    return spark.createDataFrame(rows, "row_id long, features array<double>, label int")


@pytest.mark.parametrize("name", models.MODEL_NAMES)
def test_each_model_separates_a_toy_set(spark, name):
    data = _separable(spark)
    model = models.fit(name, data, "row_id", 42, gbt_rounds=10)
    scored = model.predict(data, "row_id")
    wrong = scored.where("prediction <> label").count()
    assert wrong == 0


def test_boosted_trees_keep_no_nodes_between_levels_and_stay_the_same(spark):
    rows = spark.range(600).selectExpr("array(id % 7 / 7D, id % 11 / 11D) as features", "int(id * id % 13 > 5) as label")
    estimator = models.make_estimator("XGB", 600, 2, gbt_rounds=4)
    assert not estimator.getCacheNodeIds()
    vectors = models._ml_input(rows).checkpoint()
    trees = [estimator.copy({estimator.cacheNodeIds: kept}).fit(vectors).toDebugString.split("\n", 1)[1]
             for kept in (False, True)]
    assert trees[0] == trees[1] and trees[0].count("Tree ") == 4


def test_unknown_model_name_lists_the_names(spark):
    with pytest.raises(ValueError, match="LR, NB, DT, RF, SVM, XGB, KNN, ANN"):
        models.fit("XYZ", _separable(spark, 10), "row_id")


def test_saved_model_predicts_the_same(spark, scratch_dir):
    data = _separable(spark)
    model = models.fit("NB", data, "row_id")
    model.save(f"{scratch_dir}/nb")
    loaded = models.FittedModel.load(spark, "NB", f"{scratch_dir}/nb")
    a = model.predict(data, "row_id").select("row_id", "prediction")
    b = loaded.predict(data.repartition(3), "row_id").select("row_id", "prediction")
    assert a.exceptAll(b).count() == 0


def test_cross_validation_gives_one_score_per_fold(spark):
    data = sampling.assign_folds(_separable(spark), "row_id", "label", 10, 42)
    scores = models.cross_validate("NB", data, 10, "row_id")
    rows = scores.orderBy("fold").collect()
    assert [r["fold"] for r in rows] == list(range(10))
    assert sum(r["rows"] for r in rows) == 200
    assert all(r["accuracy"] == 1.0 for r in rows)


def _brute_auc(pairs):
    """Share of (flown, cancelled) pairs the score orders right, ties counting half."""
    pos = [s for y, s in pairs if y == 1 and s is not None]
    neg = [s for y, s in pairs if y == 0 and s is not None]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))
