"""Model runs with a rule in place of the model, so that every prediction is known.

The rule predicts flown where the first rate, the agent's, is above one half.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxcast.operators import models
from paxcast.plans import evidence_jobs, model_jobs
from tests.oracle import duck_connection, spark_rows

RULE = "cast(features[0] > 0.5 as int)"


class Rule:
    fitted: list = []

    def predict(self, rows, id_col=None, score=None):
        return rows.withColumn("prediction", F.expr(RULE))

    def save(self, path):
        self.path = path


@pytest.fixture()
def rule(monkeypatch):
    Rule.fitted = []

    def fit(name, train, *args, **kwargs):
        Rule.fitted.append({r[0] for r in train.select("row_id").collect()})
        return Rule()

    monkeypatch.setattr(models, "fit", fit)
    monkeypatch.setattr(models.FittedModel, "load", classmethod(lambda cls, *args: Rule()))


def test_saved_model_on_scoring_rows(spark, sf_tiny, rule):
    expected = evidence_jobs.evidence_override(spark, sf_tiny).select("REC_LOCATOR", "PNR_CREATION_DATE", "predicted")
    assert spark_rows(model_jobs.batch_predict(spark, sf_tiny, model_dir="unused")) == spark_rows(expected)


def test_a_fit_and_its_predictions_share_their_inputs(spark, sf_tiny, rule, monkeypatch):
    built, build = [], model_jobs.model_inputs
    monkeypatch.setattr(model_jobs, "model_inputs", lambda *args: built.append(args) or build(*args))
    expected = evidence_jobs.evidence_override(spark, sf_tiny).select("REC_LOCATOR", "PNR_CREATION_DATE", "predicted")
    assert spark_rows(model_jobs.batch_predict(spark, sf_tiny)) == spark_rows(expected)
    assert len(built) == len(Rule.fitted) == 1


def test_comparison_scores_each_model_against_outcomes(spark, sf_tiny, rule):
    row = model_jobs.model_comparison(spark, sf_tiny, ["LR"]).first()
    expected = duck_connection(sf_tiny).sql(evidence_jobs.SCORE_ACTUALS_SQL).fetchall()[0]
    assert row["model"] == "LR" and row["score_accuracy"] == pytest.approx(expected[-1])
    assert 0 < row["cv_mean"] < 1 and row["cv_spread"] > 0 and len(Rule.fitted) == 11


def test_holdout_rows_are_validated_alone(spark, sf_tiny, rule):
    inputs = model_jobs.model_inputs(spark, sf_tiny)
    known = {r.row_id: (r.label, r.prediction) for r in inputs.train.withColumn("prediction", F.expr(RULE)).collect()}
    rows = model_jobs.holdout_cv(spark, sf_tiny).collect()
    assert len(rows) == math.ceil(0.2 * len(known))
    fitted, *folds = Rule.fitted
    held_out = set(known) - fitted
    assert len(held_out) == len(rows) and all(fold < held_out for fold in folds) and len(folds) == 10
    assert sorted((r.label, r.prediction) for r in rows) == sorted(known[i] for i in held_out)
    for fold in range(10):
        own = [r for r in rows if r.fold == fold]
        share = np.mean([r.label == r.prediction for r in own])
        assert own and all(r.fold_accuracy == pytest.approx(share) for r in own)


def test_a_named_model_predicts_the_rows_it_was_not_fitted_on(spark, sf_tiny, scratch_dir, rule, monkeypatch):
    monkeypatch.setattr(model_jobs, "SPLIT_FRACTION", 0.25)
    _, balanced = model_jobs.balanced_training(spark, sf_tiny)
    known = {r.row_id: (r.label, r.prediction) for r in balanced.withColumn("prediction", F.expr(RULE)).collect()}
    rows = model_jobs.run_model(spark, sf_tiny, "NB", folds_out=f"{scratch_dir}/folds").collect()
    fitted = set.union(*Rule.fitted)
    assert len(rows) == math.ceil(len(known) / 4) == len(known) - len(fitted)
    assert sorted(map(tuple, rows)) == sorted(known[i] for i in set(known) - fitted)
    folds = spark.read.parquet(f"{scratch_dir}/folds").collect()
    assert sum(r.rows for r in folds) == len(fitted)
    right = sum(known[i][0] == known[i][1] for i in fitted)
    assert sum(r.rows * r.accuracy for r in folds) == pytest.approx(right)
