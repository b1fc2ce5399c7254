"""Named jobs that build training matrices, split them and fit single models."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..operators import features as feat
from ..operators import models as mdl
from ..operators import splits
from ..session import work_path
from ..sources.cohort import target_labels
from . import matrix as mx
from .context import Tables

CONFIG_ID = 3
SPLIT_SEED = 7
STORED_RESULT = 9


def _matrix(t: Tables, config_id: int = CONFIG_ID) -> DataFrame:
    return mx.training_matrix(t, config_id).persist(StorageLevel.MEMORY_AND_DISK)


def training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled matrix of one configuration, from the snapshot that is taken before any transform of a caller's."""
    made = mx.training_matrix(Tables(spark, base_dir), CONFIG_ID)
    path = work_path(spark, "training-matrix")
    made.write.parquet(path)
    return spark.read.schema(made.schema).parquet(path)


def merge_to_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-window occurring counts and numeric means attached to every cohort occurrence."""
    t = Tables(spark, base_dir)
    occ = feat.occurring_features(t.occurrences, t.events, [(-360, -1)], 0.01, t.n_cohort)
    num = feat.numeric_features(t.occurrences, t.events, [(-360, -1)], feat.builtin_aggregates(("mean",)),
                                0.01, t.n_cohort)
    rows = occ.select(*KEY, "feature", "value").unionByName(num.select(*KEY, "feature", "value"))
    return mx.assemble_features(t.occurrences, rows, mx.dense_catalog(occ))


def merge_demographics(spark: SparkSession, base_dir: str, target: str = "adverse_event") -> DataFrame:
    t = Tables(spark, base_dir)
    m = mx.with_attributes(merge_to_base(spark, base_dir), t.raw("demographics"),
                           target_labels(t.raw("outcome_labels"), target))
    return m.select(*KEY, "gender", "race", "religion", "age_years", "label", "features")


def split_features_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number the matrix's features (code-point order) so models can take a vector."""
    cat = mdl.feature_catalog(mx.training_matrix(Tables(spark, base_dir), CONFIG_ID))
    names = sorted(r["feature"] for r in cat.select("feature").collect())
    index = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "feature_index int, feature string")
    return index.join(cat, "feature").select("feature_index", "feature", "n_rows")


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    m = mx.training_matrix(Tables(spark, base_dir), CONFIG_ID)
    return splits.stratified_folds(m, 5, SPLIT_SEED).select(*KEY, "label", "fold")


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    m = mx.training_matrix(Tables(spark, base_dir), CONFIG_ID)
    return splits.holdout_split(m, 0.2, SPLIT_SEED, by_patient=True).select(*KEY, "is_test")


def fit_holdout(spark: SparkSession, base_dir: str, algorithm: str, save: bool = True):
    """Fit one algorithm on the training side of the by-patient holdout; score the test side."""
    t = Tables(spark, base_dir)
    m = splits.holdout_split(_matrix(t), 0.2, SPLIT_SEED, by_patient=True)
    train, test = m.where(~F.col("is_test")), m.where(F.col("is_test"))
    fitted = mdl.fit(train, algorithm)
    if save:
        mdl.save_model(fitted, work_path(spark, f"model-{algorithm}"))
    return fitted, train, test


def _train(algorithm: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        fitted, _, test = fit_holdout(spark, base_dir, algorithm)
        return mdl.test_rows(fitted.score(test))
    job.__name__ = f"train_{algorithm}"
    job.__doc__ = f"Fit {algorithm.replace('_', ' ')} on the training side of the holdout; score the test side."
    return job


train_logistic_regression = _train("logistic_regression")
train_decision_tree = _train("decision_tree")
train_random_forest = _train("random_forest")
train_gradient_boosting = _train("gradient_boosting")


def _stored_result_folds(t: Tables, matrix: DataFrame, result_id: int = STORED_RESULT) -> DataFrame:
    """The matrix rows with the test fold they had in a stored result; rows without one drop out."""
    folds = t.raw("fold_predictions").where(F.col("result_id") == result_id).select(*KEY, "fold").distinct()
    return matrix.join(folds, KEY, "inner")


def train_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fold, the outcome rate of the other folds, for every row of the fold."""
    t = Tables(spark, base_dir)
    m = _stored_result_folds(t, mx.training_matrix(t, CONFIG_ID))
    per_fold = m.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"))
    tot = m.agg(F.count(F.lit(1)).alias("tn"), F.sum("label").alias("tp"))
    tot_row = tot.collect()[0]
    rate = (F.lit(int(tot_row["tp"] or 0)) - F.col("pos")) / (F.lit(int(tot_row["tn"])) - F.col("n"))
    per_fold = per_fold.withColumn("y_prob", F.when(F.lit(int(tot_row["tn"])) - F.col("n") > 0, rate).otherwise(F.lit(0.0)))
    return m.join(per_fold.select("fold", "y_prob"), "fold").select(
        "fold", *KEY, F.col("label").alias("y_true"), "y_prob", (F.col("y_prob") > 0.5).cast("int").alias("y_pred"))


def resample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Under-sample the majority label of the training folds (1 to 4); fold 0 is never touched."""
    t = Tables(spark, base_dir)
    m = _stored_result_folds(t, mx.training_matrix(t, CONFIG_ID))
    train = m.where(F.col("fold") != 0)
    return splits.random_under_sample(train, SPLIT_SEED).select(*KEY, "label")


def fill_from_training(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fill each numeric feature missing from a test row with its mean over training rows having it."""
    long = train.select(F.explode("features").alias("feature", "value")).where(~F.col("feature").startswith("count__"))
    means = {r["feature"]: r["m"] for r in long.groupBy("feature").agg(F.avg("value").alias("m")).collect()
             if r["m"] is not None}
    names = sorted(means)
    k = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    v = F.array(*[F.lit(float(means[n])) for n in names]).cast("array<double>")
    fills = F.map_from_arrays(k, v)
    missing = F.map_filter(fills, lambda key, val: ~F.array_contains(F.map_keys("features"), key))
    return test.withColumn("features", F.map_concat("features", missing))


def preprocess_hooks(spark: SparkSession, base_dir: str, whole=None, per_fold=fill_from_training) -> DataFrame:
    """Apply a whole-matrix transform, then per fold a transform fitted on the other folds."""
    t = Tables(spark, base_dir)
    m = _stored_result_folds(t, _matrix(t))
    if whole is not None:
        m = whole(m)
    folds = sorted(r[0] for r in m.select("fold").distinct().collect())
    parts = [per_fold(m.where(F.col("fold") != k), m.where(F.col("fold") == k)) for k in folds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("fold", *KEY, "label", "features")


def gender_rate_estimator(train: DataFrame, test: DataFrame) -> DataFrame:
    """A caller-style estimator: the label rate of training rows with the same gender spelling."""
    overall = train.agg(F.avg(F.col("label").cast("double")).alias("r")).collect()[0]["r"]
    rates = train.groupBy("gender").agg(F.avg(F.col("label").cast("double")).alias("_r"))
    scored = test.join(rates, test["gender"].eqNullSafe(rates["gender"]), "left").drop(rates["gender"])
    return scored.withColumn("y_prob", F.coalesce("_r", F.lit(float(overall or 0.0)))).drop("_r")


def custom_estimator(spark: SparkSession, base_dir: str, estimator=gender_rate_estimator) -> DataFrame:
    """Cross-validate a caller-supplied estimator (a train/test DataFrame function) over stored folds."""
    t = Tables(spark, base_dir)
    m = _stored_result_folds(t, _matrix(t))
    folds = sorted(r[0] for r in m.select("fold").distinct().collect())
    parts = [estimator(m.where(F.col("fold") != k), m.where(F.col("fold") == k)) for k in folds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("fold", *KEY, F.col("label").alias("y_true"), "y_prob",
                      (F.col("y_prob") > 0.5).cast("int").alias("y_pred"))
