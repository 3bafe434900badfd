"""Jobs that build model inputs, balance them, fit, validate and score classifiers.

Row identity is each row's 0-based position in its table's file order
(``row_id``), so repeated booking rows stay separate members and every
seeded draw is reproducible. The training vectors carry eight rate
features whose lineage holds eight joins; it is cut with a checkpoint
before any fit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.functions import booking_columns as bc
from paxcast.functions import sql_fragments as q
from paxcast.operators import evidence, features, metrics, models, neighbors, outcomes, rates, sampling
from paxcast.plans import evidence_jobs
from paxcast.plans.booking_jobs import encode_sql
from paxcast.session import work_dir
from paxcast.sources.bookings import with_key, with_raw_features
from paxcast.sources.tables import read_positioned, read_table

ID = "row_id"
SCORE_COLUMNS = [ID, "REC_LOCATOR", "PNR_CREATION_DATE", "inc_agent_no", "PNR_KEY"]
SPLIT_FRACTION = 0.0001
HOLDOUT_FRACTION = 0.2
SEED = 42


@dataclass
class ModelInputs:
    """Fitted rates and training vectors; the scoring vectors are built when first used."""

    spark: SparkSession
    root: str
    encoder: rates.RateEncoder
    train: DataFrame      # row_id, REC_LOCATOR, PNR_CREATION_DATE, features, label
    train_means: dict     # training mean of each rate column

    @cached_property
    def _score_rates(self) -> DataFrame:
        encoded = self.encoder.transform(scoring_rows(self.spark, self.root)).select(
            *SCORE_COLUMNS, *rates.rate_columns()).checkpoint(eager=True)
        return features.mean_impute(encoded)

    @cached_property
    def score(self) -> DataFrame:
        """SCORE_COLUMNS and features; a rate that no scoring row has stays NULL."""
        return self._score_rates.select(*SCORE_COLUMNS, features.feature_array())

    @cached_property
    def model_score(self) -> DataFrame:
        """The same with such rates taken from training: a model needs a number there."""
        return features.fill_means(self._score_rates, self.train_means).select(
            *SCORE_COLUMNS, features.feature_array())


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return with_raw_features(read_positioned(spark, root, "group_pnr", ID), labelled=True)


def scoring_rows(spark: SparkSession, root: str) -> DataFrame:
    return with_raw_features(read_positioned(spark, root, "group_pnr_score", ID), labelled=False)


def training_vectors(encoder: rates.RateEncoder, rows: DataFrame, keep: list[str]) -> tuple[DataFrame, dict]:
    """``keep``, features and label per training row, gaps filled with the returned column means.

    The encoded rows are written once; the means and the vectors both read them from there.
    """
    cols = rates.rate_columns(encoder.spec)
    encoded = encoder.transform(rows).select(*keep, *cols, "FLOWN_STATUS").checkpoint(eager=True)
    means = features.column_means(encoded, cols)
    return features.fill_means(encoded, means).select(
        *keep, features.feature_array(cols), F.col("FLOWN_STATUS").cast("int").alias("label")), means


def model_inputs(spark: SparkSession, root: str) -> ModelInputs:
    rows = training_rows(spark, root)
    encoder = rates.RateEncoder.fit(rows)
    train, means = training_vectors(encoder, rows, [ID, "REC_LOCATOR", "PNR_CREATION_DATE"])
    return ModelInputs(spark, root, encoder, train, means)


def minority_neighbours(rows: DataFrame, k: int = 5) -> DataFrame:
    """Each minority row's k nearest other minority rows: (base, nb_rank, nb_features)."""
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    minority = min(counts, key=lambda c: (counts[c], c))
    mins = rows.where(F.col("label") == minority).select(ID, "features")
    nb = neighbors.nearest_neighbours(mins, mins, k, query_id=ID, ref_id=ID, exclude_self=True)
    feats = mins.select(F.col(ID).cast("long").alias("rid"), F.col("features").alias("nb_features"))
    return nb.join(feats, "rid").select(F.col("qid").alias("base"), F.col("rank").alias("nb_rank"), "nb_features")


def balance(train: DataFrame, seed: int = SEED) -> DataFrame:
    """SMOTE over (row_id, features, label); returns the same plus ``synthetic``."""
    rows = train.select(ID, "features", "label")
    if len(set(sampling.class_sizes(rows).values())) == 1:
        return rows.withColumn("synthetic", F.lit(False))
    return sampling.smote(rows, minority_neighbours(rows), ID, 5, seed)


def balanced_training(spark: SparkSession, root: str) -> tuple[ModelInputs, DataFrame]:
    inputs = model_inputs(spark, root)
    return inputs, balance(inputs.train).checkpoint(eager=True)


# ---------------------------------------------------------------- sampling jobs

def smote_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training feature vectors balanced by SMOTE: features, label, synthetic."""
    inputs = model_inputs(spark, root)
    return balance(inputs.train).select("features", "label", "synthetic")


def split_bookings(spark: SparkSession, root: str, fraction: float = SPLIT_FRACTION,
                   seed: int = SEED) -> DataFrame:
    rows = read_positioned(spark, root, "group_pnr", ID)
    return sampling.train_test_split(rows, ID, fraction, seed).select("REC_LOCATOR", "PNR_CREATION_DATE",
                                                                      "is_test")


def fold_assignment(spark: SparkSession, root: str, folds: int = 10, seed: int = SEED) -> DataFrame:
    rows = read_positioned(spark, root, "group_pnr", ID).withColumn("FLOWN_STATUS", bc.flown_label())
    return sampling.assign_folds(rows, ID, "FLOWN_STATUS", folds, seed).select(
        "REC_LOCATOR", "PNR_CREATION_DATE", "FLOWN_STATUS", "fold")


# ---------------------------------------------------------------- rule-based metrics

def agent_rule_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(label, prediction) per training row: the agent-rate rule scored on its own rows."""
    train = with_raw_features(read_table(spark, root, "group_pnr"), labelled=True)
    predicted = evidence_jobs.agent_rule_prediction(train, train, "prediction")
    return predicted.select(F.col("FLOWN_STATUS").alias("label"), "prediction")


def rule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.accuracy(agent_rule_pairs(spark, root))


def rule_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(agent_rule_pairs(spark, root))


def rule_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(agent_rule_pairs(spark, root))


_RULE_PAIRS_SQL = f"""
SELECT {q.flown_sql('g.PNR_TYPE')} AS label, CASE WHEN ar.r > 0.5 THEN 1 ELSE 0 END AS prediction
FROM group_pnr g LEFT JOIN (SELECT inc_agent_no AS a, sum({q.flown_sql()}) / count(*) AS r FROM group_pnr
                            WHERE inc_agent_no IS NOT NULL GROUP BY 1) ar ON g.inc_agent_no = ar.a
"""

ACCURACY_SQL = (f"SELECT count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS correct, "
                f"(count(*) FILTER (WHERE label = prediction)) / count(*) AS accuracy FROM ({_RULE_PAIRS_SQL})")

CONFUSION_MATRIX_SQL = f"""
SELECT g.a AS actual, g.p AS predicted, count(x.label) AS rows
FROM (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, p)) g
LEFT JOIN ({_RULE_PAIRS_SQL}) x ON x.label = g.a AND x.prediction = g.p
GROUP BY 1, 2
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
                  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
                  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM ({_RULE_PAIRS_SQL})),
k AS (SELECT 'CANCELLED' AS class_name, tn AS t, fn AS fpos, fp AS fneg, tn + fp AS support FROM c
      UNION ALL SELECT 'FLOWN', tp, fp, fn, tp + fn FROM c),
m AS (SELECT class_name, CASE WHEN t + fpos > 0 THEN t / (t + fpos) ELSE 0 END AS precision,
             CASE WHEN t + fneg > 0 THEN t / (t + fneg) ELSE 0 END AS recall, support FROM k),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
      FROM m)
SELECT class_name, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""


# ---------------------------------------------------------------- classifiers

def fit_and_save(spark: SparkSession, root: str, name: str, model_dir: str,
                 gbt_rounds: int = 100) -> tuple[ModelInputs, models.FittedModel]:
    """Fit one model on SMOTE-balanced training vectors and save it; the inputs serve for scoring too."""
    inputs, balanced = balanced_training(spark, root)
    model = models.fit(name, balanced, ID, SEED, gbt_rounds)
    model.save(model_dir)
    return inputs, model


def classify(spark: SparkSession, root: str, name: str, model_dir: str | None = None,
             gbt_rounds: int = 100) -> DataFrame:
    """Fit one model on SMOTE-balanced training vectors, save it, predict every scoring row."""
    inputs, model = fit_and_save(spark, root, name, model_dir or work_dir(spark, f"model-{name.lower()}"), gbt_rounds)
    scored = model.predict(inputs.model_score, ID)
    return scored.select("REC_LOCATOR", "PNR_CREATION_DATE", F.col("prediction").cast("int"))


def classify_lr(spark: SparkSession, root: str) -> DataFrame:
    return classify(spark, root, "LR")


def classify_nb(spark: SparkSession, root: str) -> DataFrame:
    return classify(spark, root, "NB")


def classify_dt(spark: SparkSession, root: str) -> DataFrame:
    return classify(spark, root, "DT")


def classify_rf(spark: SparkSession, root: str) -> DataFrame:
    return classify(spark, root, "RF")


def classify_svm(spark: SparkSession, root: str) -> DataFrame:
    return classify(spark, root, "SVM")


def classify_gbt(spark: SparkSession, root: str) -> DataFrame:
    return classify(spark, root, "XGB")


def classify_mlp(spark: SparkSession, root: str) -> DataFrame:
    return classify(spark, root, "ANN")


def batch_predict(spark: SparkSession, root: str, model_name: str = "XGB",
                  model_dir: str | None = None) -> DataFrame:
    """Apply a saved model to the scoring vectors; fits and saves one first when none is given."""
    if model_dir is None:
        model_dir = work_dir(spark, f"model-{model_name.lower()}")
        inputs, _ = fit_and_save(spark, root, model_name, model_dir)
    else:
        inputs = model_inputs(spark, root)
    model = models.FittedModel.load(spark, model_name, model_dir, ID)
    scored = model.predict(inputs.model_score, ID)
    return scored.select("REC_LOCATOR", "PNR_CREATION_DATE", F.col("prediction").cast("int").alias("FLOWN_STATUS"))


# ---------------------------------------------------------------- neighbours

def _vectors_sql() -> str:
    """CTEs ``tv`` (training vectors, training-mean filled) and ``sv`` (scoring vectors, scoring-mean
    filled), each with the row's 0-based file position."""
    cols = rates.rate_columns()
    tfill = ", ".join(f"round(coalesce({c}, avg({c}) OVER ()), 6)" for c in cols)
    sfill = ", ".join(f"round(coalesce({c}, avg({c}) OVER ()), 6)" for c in cols)
    return (f"tv AS (SELECT pos AS train_row, [{tfill}] AS f, FLOWN_STATUS AS train_label "
            f"FROM ({encode_sql('group_pnr', True, True)})), "
            f"sv AS (SELECT pos AS score_row, [{sfill}] AS f FROM ({encode_sql('group_pnr_score', False, True)}))")


def _pairs_sql() -> str:
    d = " + ".join(f"(s.f[{i}] - t.f[{i}]) * (s.f[{i}] - t.f[{i}])" for i in range(1, len(rates.rate_columns()) + 1))
    return (f"WITH {_vectors_sql()}, "
            f"p AS (SELECT s.score_row, t.train_row, sqrt({d}) AS distance, t.train_label FROM sv s, tv t "
            f"WHERE NOT list_has_any(s.f, [NULL]) AND list_count(s.f) = {len(rates.rate_columns())} "
            f"AND list_count(t.f) = {len(rates.rate_columns())}), "
            f"r AS (SELECT *, CAST(row_number() OVER (PARTITION BY score_row ORDER BY distance, train_row) AS INTEGER)"
            f" AS rank FROM p QUALIFY rank <= 5)")


NEAREST_NEIGHBORS_SQL = "{} SELECT score_row, rank, train_row, distance, train_label FROM r"

CLASSIFY_KNN_SQL = ("{} SELECT score_row, CAST(sum(train_label) AS INTEGER) AS votes, "
                    "CASE WHEN sum(train_label) >= 3 THEN 1 ELSE 0 END AS prediction FROM r GROUP BY score_row")


def nearest_neighbors_sql() -> str:
    return NEAREST_NEIGHBORS_SQL.format(_pairs_sql())


def classify_knn_sql() -> str:
    return CLASSIFY_KNN_SQL.format(_pairs_sql())


def nearest_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact five nearest training vectors of every scoring vector."""
    inputs = model_inputs(spark, root)
    nb = neighbors.nearest_neighbours(inputs.score, inputs.train, 5, query_id=ID, ref_id=ID)
    labels = inputs.train.select(F.col(ID).alias("rid"), F.col("label").alias("train_label"))
    return nb.join(labels, "rid").select(F.col("qid").alias("score_row"), "rank", F.col("rid").alias("train_row"),
                                         "distance", "train_label")


def classify_knn(spark: SparkSession, root: str) -> DataFrame:
    """Majority vote of the five nearest (unbalanced) training vectors per scoring row."""
    inputs = model_inputs(spark, root)
    votes = models.knn_votes(inputs.train, inputs.score, ID, ID)
    return votes.select(F.col("qid").alias("score_row"), "votes",
                        (F.col("votes") >= 3).cast("int").alias("prediction"))


def approximate_nearest_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Approximate five nearest training vectors per scoring vector (search of the nearest cells)."""
    inputs = model_inputs(spark, root)
    nb = neighbors.approximate_neighbours(inputs.score, inputs.train, 5, query_id=ID, ref_id=ID)
    return nb.select(F.col("qid").alias("score_row"), "rank", F.col("rid").alias("train_row"), "distance")


# ---------------------------------------------------------------- validation

def cross_validate_model(spark: SparkSession, root: str, name: str = "NB", gbt_rounds: int = 100) -> DataFrame:
    """Ten-fold stratified accuracy of a model on the SMOTE-balanced training vectors."""
    _, balanced = balanced_training(spark, root)
    with_folds = sampling.assign_folds(balanced, ID, "label", 10, SEED)
    return models.cross_validate(name, with_folds, 10, ID, SEED, gbt_rounds)


def cv_summary(spark: SparkSession, root: str, name: str = "NB") -> DataFrame:
    return metrics.cv_summary(cross_validate_model(spark, root, name))


def run_model(spark: SparkSession, root: str, name: str = "XGB", gbt_rounds: int = 100,
              folds_out: str | None = None) -> DataFrame:
    """Fit a named model on the split's train rows, cross-validate them, predict the test rows.

    The ten fold accuracies are written beside the result as a side output.
    """
    models._check_name(name)
    _, balanced = balanced_training(spark, root)
    split = sampling.train_test_split(balanced, ID, SPLIT_FRACTION, SEED).checkpoint(eager=True)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    model, fold_scores = models.fit_and_cross_validate(
        name, sampling.assign_folds(train, ID, "label", 10, SEED), 10, ID, SEED, gbt_rounds)
    fold_scores.write.mode("overwrite").parquet(folds_out or work_dir(spark, f"fold-scores-{name.lower()}"))
    return model.predict(test, ID).select(F.col("label").cast("int"), F.col("prediction").cast("int"))


def holdout_cv(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on a 80/20 split, then ten-fold validation on the test rows alone."""
    inputs = model_inputs(spark, root)
    split = sampling.train_test_split(inputs.train, ID, HOLDOUT_FRACTION, SEED).checkpoint(eager=True)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    predicted = models.fit("LR", train, ID, SEED).predict(test, ID)
    test_folds = sampling.assign_folds(test, ID, "label", 10, SEED)
    fold_scores = models.cross_validate("LR", test_folds, 10, ID, SEED)
    joined = predicted.select(ID, "REC_LOCATOR", "PNR_CREATION_DATE", F.col("label").cast("int"),
                              F.col("prediction").cast("int")).join(test_folds.select(ID, "fold"), ID)
    return joined.join(F.broadcast(fold_scores.select("fold", F.col("accuracy").alias("fold_accuracy"))), "fold") \
        .select("REC_LOCATOR", "PNR_CREATION_DATE", "label", "prediction", "fold", "fold_accuracy")


def model_comparison(spark: SparkSession, root: str, names: list[str] | None = None,
                     gbt_rounds: int = 100, model_parallelism: int = 3) -> DataFrame:
    """Per model: ten-fold mean and spread, and accuracy on the scoring set after the evidence override."""
    names = names or models.MODEL_NAMES
    inputs, balanced = balanced_training(spark, root)
    with_folds = sampling.assign_folds(balanced, ID, "label", 10, SEED).checkpoint(eager=True)
    score_keyed = inputs.model_score.checkpoint(eager=True)
    tickets = with_key(read_table(spark, root, "pnr_ticket"), "PNR", "PNR_CREATION_DATE")
    requests = with_key(read_table(spark, root, "pnr_ssr"), "PNR", "BOOKING_DATE")
    flagged = evidence.add_evidence_flags(score_keyed, tickets, requests).checkpoint(eager=True)
    latest = outcomes.latest_outcomes(evidence_jobs.actuals_keyed(spark, root)).checkpoint(eager=True)
    def compare(name: str):
        model, scores = models.fit_and_cross_validate(name, with_folds, 10, ID, SEED, gbt_rounds)
        summary = metrics.cv_summary(scores).first()
        final = evidence.override_with_evidence(model.predict(flagged, ID), "prediction", "FLOWN_STATUS")
        scored = outcomes.score_against_outcomes(final.withColumn("PNR_TYPE", bc.decode_status("FLOWN_STATUS")),
                                                 latest).first()
        return (name, summary["mean_accuracy"], summary["spread"], scored["accuracy"])

    # Models are compared a few at a time; each already runs its eleven fits together.
    with ThreadPoolExecutor(max_workers=max(1, model_parallelism)) as pool:
        rows = list(pool.map(compare, names))
    return spark.createDataFrame(rows, "model string, cv_mean double, cv_spread double, score_accuracy double")


def balanced_score_report(spark: SparkSession, root: str, names: list[str] | None = None,
                          gbt_rounds: int = 100, model_parallelism: int = 4) -> DataFrame:
    """Per model: recall of each class, balanced accuracy, accuracy and ROC area on the scoring set.

    Each model is fitted once on the SMOTE-balanced training rows and scores
    the scoring bookings; the evidence override is applied and every
    prediction is matched to the latest known outcome of its booking key.
    Balanced accuracy (the mean of the two recalls) and the ROC area are the
    measures a class-balanced fit aims at, where plain accuracy rewards
    predicting the larger class. The ROC area ranks the model's own score,
    before the override.
    """
    names = names or models.MODEL_NAMES
    inputs, balanced = balanced_training(spark, root)
    n_rows = balanced.count()
    tickets = with_key(read_table(spark, root, "pnr_ticket"), "PNR", "PNR_CREATION_DATE")
    requests = with_key(read_table(spark, root, "pnr_ssr"), "PNR", "BOOKING_DATE")
    flagged = evidence.add_evidence_flags(inputs.model_score, tickets, requests).checkpoint(eager=True)
    latest = outcomes.latest_outcomes(evidence_jobs.actuals_keyed(spark, root))
    actual = latest.select(F.col(outcomes.KEY).alias("_ok"), bc.flown_label("PNR_TYPE").alias("label")) \
        .checkpoint(eager=True)

    def report(name: str):
        model = models.fit(name, balanced, ID, SEED, gbt_rounds, n_rows=n_rows)
        final = evidence.override_with_evidence(model.predict(flagged, ID, score="score"), "prediction", "prediction")
        pairs = final.join(actual, F.col(outcomes.KEY) == F.col("_ok")).select(
            "label", "prediction", "score").checkpoint(eager=True)
        row = metrics.balanced_scores(pairs).first()
        return (name, row["rows"], row["flown_recall"], row["cancelled_recall"], row["balanced_accuracy"],
                row["accuracy"], metrics.area_under_roc(pairs))

    with ThreadPoolExecutor(max_workers=max(1, model_parallelism)) as pool:
        rows = list(pool.map(report, names))
    return spark.createDataFrame(rows, "model string, matched bigint, flown_recall double, cancelled_recall double, "
                                       "balanced_accuracy double, accuracy double, roc_auc double")
