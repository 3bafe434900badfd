"""Classifiers of whether a group booking flies, and their cross-validation.

Seven are MLlib estimators; k-nearest-neighbours is built on the tiled
neighbour search. All take rows of (id, ``features`` array<double>,
``label`` int) and give a 0/1 ``prediction``. scikit-learn style ``C``
maps to MLlib's averaged loss as ``regParam = 1 / (C * n)``, and features
are never standardised, matching unscaled inputs.

Cross-validation fits the folds from a small thread pool: each fold is an
independent Spark job over the same cached training rows, so the
cluster runs several fits at once instead of one after another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import BoundedSemaphore

from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       GBTClassificationModel, GBTClassifier, LinearSVC, LinearSVCModel,
                                       LogisticRegression, LogisticRegressionModel,
                                       MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier,
                                       NaiveBayes, NaiveBayesModel, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast.operators.neighbors import nearest_neighbours

MODEL_NAMES = ["LR", "NB", "DT", "RF", "SVM", "XGB", "KNN", "ANN"]
DEFAULT_SEED = 42
# The deepest tree MLlib grows; stands for "no depth limit".
MAX_TREE_DEPTH = 30
KNN_K = 5
# However many folds and models are compared, no more than this many fits run together.
CONCURRENT_FITS = BoundedSemaphore(12)


def _check_name(name: str) -> str:
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model name {name!r}; choose one of {', '.join(MODEL_NAMES)}")
    return name


def make_estimator(name: str, n_rows: int, n_features: int, seed: int = DEFAULT_SEED,
                   gbt_rounds: int = 100):
    """The unfitted MLlib estimator for a model name (not KNN)."""
    common = {"featuresCol": "_vec", "labelCol": "_label_d", "predictionCol": "_pred"}
    reg = 1.0 / max(1, n_rows)
    if name == "LR":
        return LogisticRegression(regParam=reg, elasticNetParam=0.0, standardization=False, maxIter=100,
                                  **common)
    if name == "NB":
        return NaiveBayes(modelType="gaussian", **common)
    if name == "DT":
        return DecisionTreeClassifier(impurity="entropy", maxDepth=MAX_TREE_DEPTH, seed=seed, **common)
    if name == "RF":
        return RandomForestClassifier(numTrees=10, impurity="entropy", maxDepth=MAX_TREE_DEPTH,
                                      featureSubsetStrategy="sqrt", seed=seed, **common)
    if name == "SVM":
        return LinearSVC(regParam=reg, standardization=False, maxIter=100, **common)
    if name == "XGB":
        # Walking down seven levels costs less than keeping every row's node from level to level.
        return GBTClassifier(maxDepth=7, maxIter=gbt_rounds, stepSize=0.1, seed=seed, cacheNodeIds=False,
                             **common)
    if name == "ANN":
        return MultilayerPerceptronClassifier(layers=[n_features, 6, 6, 2], maxIter=100, blockSize=10,
                                              seed=seed, **common)
    raise ValueError(name)


def _ml_input(df: DataFrame, label: str = "label") -> DataFrame:
    out = df.withColumn("_vec", array_to_vector(F.col("features")))
    if label in df.columns:
        out = out.withColumn("_label_d", F.col(label).cast("double"))
    return out


@dataclass
class FittedModel:
    """A fitted classifier with one ``predict`` for every kind."""

    name: str
    model: object = None
    refs: DataFrame | None = None
    id_col: str = "row_id"

    def predict(self, rows: DataFrame, id_col: str | None = None, score: str | None = None) -> DataFrame:
        """``rows`` with an int ``prediction`` column added; rows keep all columns.

        With ``score``, a double column of that name ranks rows by how likely
        the model finds class 1: the class-1 probability where the model
        gives one, the class-1 raw margin for the SVM, the share of flown
        neighbours for k-NN.
        """
        if self.name == "KNN":
            return knn_predict(self.refs, rows, id_col or self.id_col, self.id_col, score=score)
        scored = self.model.transform(_ml_input(rows))
        if score:
            source = "probability" if "probability" in scored.columns else "rawPrediction"
            scored = scored.withColumn(score, vector_to_array(F.col(source))[1])
        return scored.withColumn("prediction", F.col("_pred").cast("int")).drop(
            "_vec", "_label_d", "_pred", "rawPrediction", "probability")

    def save(self, path: str) -> None:
        if self.name == "KNN":
            self.refs.write.mode("overwrite").parquet(path)
        else:
            self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, spark, name: str, path: str, id_col: str = "row_id") -> "FittedModel":
        _check_name(name)
        if name == "KNN":
            return cls(name=name, refs=spark.read.parquet(path), id_col=id_col)
        return cls(name=name, model=_MODEL_CLASSES[name].load(path), id_col=id_col)


_MODEL_CLASSES = {
    "LR": LogisticRegressionModel,
    "NB": NaiveBayesModel,
    "DT": DecisionTreeClassificationModel,
    "RF": RandomForestClassificationModel,
    "SVM": LinearSVCModel,
    "XGB": GBTClassificationModel,
    "ANN": MultilayerPerceptronClassificationModel,
}


def fit(name: str, train: DataFrame, id_col: str = "row_id", seed: int = DEFAULT_SEED,
        gbt_rounds: int = 100, n_rows: int | None = None) -> FittedModel:
    """Fit a model by name on (id, features, label) rows."""
    _check_name(name)
    if name == "KNN":
        return FittedModel(name=name, refs=train.select(id_col, "features", "label"), id_col=id_col)
    n_rows = n_rows if n_rows is not None else train.count()
    n_features = len(train.select("features").first()["features"])
    est = make_estimator(name, n_rows, n_features, seed, gbt_rounds)
    with CONCURRENT_FITS:
        return FittedModel(name=name, model=est.fit(_ml_input(train)), id_col=id_col)


def knn_votes(refs: DataFrame, rows: DataFrame, row_id: str, ref_id: str = "row_id",
              k: int = KNN_K) -> DataFrame:
    """Per query row: ``votes`` (neighbours labelled 1) among its k nearest references."""
    nb = nearest_neighbours(rows.select(row_id, "features"), refs.select(ref_id, "features"), k,
                            query_id=row_id, ref_id=ref_id)
    labels = refs.select(F.col(ref_id).cast("long").alias("rid"), F.col("label").alias("_nb_label"))
    return (nb.join(labels, "rid").groupBy("qid")
            .agg(F.sum(F.col("_nb_label")).cast("int").alias("votes")))


def knn_predict(refs: DataFrame, rows: DataFrame, row_id: str, ref_id: str = "row_id",
                k: int = KNN_K, score: str | None = None) -> DataFrame:
    """Majority vote of the k nearest references; rows without neighbours get NULL.

    With ``score``, that column holds the share of flown votes.
    """
    votes = knn_votes(refs, rows, row_id, ref_id, k)
    joined = rows.join(votes, F.col(row_id).cast("long") == F.col("qid"), "left").drop("qid")
    if score:
        joined = joined.withColumn(score, F.col("votes").cast("double") / k)
    return joined.withColumn("prediction", F.when(F.col("votes").isNotNull(),
                                                  (F.col("votes") * 2 > k).cast("int"))).drop("votes")


def _fold_scores(name: str, data: DataFrame, folds: int, id_col: str, seed: int, gbt_rounds: int):
    """Callables that fit on all folds but one and score the held-out fold."""
    sizes = {r["fold"]: r["n"] for r in data.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())

    def one(k: int):
        train = data.where(F.col("fold") != k)
        test = data.where(F.col("fold") == k)
        model = fit(name, train, id_col, seed, gbt_rounds, n_rows=total - sizes.get(k, 0))
        row = model.predict(test, id_col).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("c")).first()
        return (k, int(row["n"]), (row["c"] / row["n"]) if row["n"] else None)

    return [lambda k=k: one(k) for k in range(folds)], total


def fit_and_cross_validate(name: str, rows: DataFrame, folds: int = 10, id_col: str = "row_id",
                           seed: int = DEFAULT_SEED, gbt_rounds: int = 100,
                           parallelism: int | None = None) -> tuple[FittedModel, DataFrame]:
    """Fit on all ``rows`` and score ``folds`` folds, all fits submitted together.

    ``rows`` needs id, features, label and ``fold``. Each fit is its own
    set of Spark jobs over the same checkpointed rows; submitting them
    from a thread pool lets the scheduler overlap them. Returns the model
    fitted on all rows and (fold, rows, accuracy), one row per fold.
    """
    _check_name(name)
    spark = rows.sparkSession
    data = rows.select(id_col, "features", "label", "fold").checkpoint(eager=True)
    fold_jobs, total = _fold_scores(name, data, folds, id_col, seed, gbt_rounds)
    workers = parallelism or folds + 1
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        full = pool.submit(fit, name, data.drop("fold"), id_col, seed, gbt_rounds, total)
        scores = [f.result() for f in [pool.submit(job) for job in fold_jobs]]
        model = full.result()
    return model, spark.createDataFrame(scores, "fold int, rows long, accuracy double")


def cross_validate(name: str, rows: DataFrame, folds: int = 10, id_col: str = "row_id",
                   seed: int = DEFAULT_SEED, gbt_rounds: int = 100, parallelism: int | None = None) -> DataFrame:
    """Accuracy per fold: fit on the other folds, score the held-out fold.

    ``rows`` needs id, features, label and ``fold``. Returns (fold, rows,
    accuracy), one row per fold, built from ``folds`` small results.
    """
    _check_name(name)
    spark = rows.sparkSession
    data = rows.select(id_col, "features", "label", "fold").checkpoint(eager=True)
    fold_jobs, _ = _fold_scores(name, data, folds, id_col, seed, gbt_rounds)
    with ThreadPoolExecutor(max_workers=max(1, parallelism or folds)) as pool:
        results = [f.result() for f in [pool.submit(job) for job in fold_jobs]]
    return spark.createDataFrame(results, "fold int, rows long, accuracy double")
