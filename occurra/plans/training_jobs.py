"""Named jobs for cross-validation, sweeps, elimination, refits, predictors, calibration and risk."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..operators import metrics as M
from ..operators import models as mdl
from ..operators import risk as R
from ..operators import splits
from ..session import work_path
from ..sources import store
from . import matrix as mx
from . import training as tr
from .context import Tables
from .model_jobs import CONFIG_ID, STORED_RESULT, SPLIT_SEED

def _matrix(t: Tables, config_id: int = CONFIG_ID, labelled_only: bool = True) -> DataFrame:
    return mx.training_matrix(t, config_id, labelled_only).persist(StorageLevel.MEMORY_AND_DISK)


def _holdout(t: Tables):
    m = splits.holdout_split(_matrix(t), 0.2, SPLIT_SEED, by_patient=True)
    return m.where(~F.col("is_test")).drop("is_test"), m.where(F.col("is_test")).drop("is_test")


def rfe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic-regression elimination on the training side until half of the inputs remain."""
    t = Tables(spark, base_dir)
    train, _ = _holdout(t)
    space = mdl.fit_feature_space(train)
    inputs, kept = mdl.model_inputs(train, space)
    x = mdl.in_few_tasks(kept)
    names = mdl.input_names(mdl.FittedModel(space, inputs))
    est = mdl.classifier("logistic_regression").setLabelCol("label")
    kept, rounds = mdl.eliminate(x, est, list(range(len(names))), tr.RFE_STEP, len(names) // 2)
    return spark.createDataFrame([(names[i], int(rounds[i])) for i in kept], "feature string, rounds int")


def _stored_result(t: Tables, result_id: int = STORED_RESULT) -> dict:
    r = t.raw("sweep_results").where(F.col("result_id") == result_id).collect()[0].asDict()
    return r


def refit(t: Tables, result_id: int = STORED_RESULT):
    """Retrain a stored result's configuration on the training side of the holdout, as in its sweep."""
    res = _stored_result(t, result_id)
    m = splits.holdout_split(_matrix(t, res["config_id"]), 0.2, SPLIT_SEED, by_patient=True)
    train, test = m.where(~F.col("is_test")).drop("is_test"), m.where(F.col("is_test")).drop("is_test")
    sampler = None if res["sampler"] == "none" else (lambda df: splits.SAMPLERS[res["sampler"]](df, SPLIT_SEED))
    fitted = mdl.fit(train, res["algorithm"], rfe_step=tr.RFE_STEP, sampler=sampler)
    return res, fitted, train, test


def save_predictor(spark: SparkSession, path: str, fitted: mdl.FittedModel, train: DataFrame, test: DataFrame,
                   target: str, config_id: int, comment: str, version: str) -> None:
    """Store a model with its catalog, training and test rows, target and configuration."""
    mdl.save_model(fitted, f"{path}/model")
    train.write.mode("overwrite").parquet(f"{path}/train")
    test.write.mode("overwrite").parquet(f"{path}/test")
    meta = {"target": target, "config_id": config_id, "comment": comment, "version": version,
            "created_at": store.now().isoformat()}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").parquet(f"{path}/meta")


def load_predictor(spark: SparkSession, path: str):
    meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
    return mdl.load_model(spark, f"{path}/model"), spark.read.parquet(f"{path}/train"), \
        spark.read.parquet(f"{path}/test"), meta


def refit_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit result 9 on 80% of its matrix and measure AUROC on the held-out 20%."""
    t = Tables(spark, base_dir)
    res, fitted, train, test = refit(t)
    save_predictor(spark, work_path(spark, "refit"), fitted, train, test, "adverse_event", res["config_id"],
                   "refit of a sweep result", "1")
    scored = fitted.score(test).select("label", F.col("y_prob").alias("score"))
    auc = M.auc_from_scores(scored)
    n_train, n_test = train.count(), test.count()
    return spark.createDataFrame([(int(res["result_id"]), n_train, n_test, len(fitted.selected), auc)],
                                 "result_id long, n_train long, n_test long, n_features int, auc_roc double")


def _stored_predictor(spark: SparkSession, t: Tables) -> str:
    res, fitted, train, test = refit(t)
    path = work_path(spark, "predictor")
    save_predictor(spark, path, fitted, train, test, "adverse_event", int(res["config_id"]), "refit predictor", "1")
    return path


def predictor_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the refitted model with its data, reload it and score the test rows with both."""
    t = Tables(spark, base_dir)
    res, fitted, train, test = refit(t)
    path = work_path(spark, "predictor")
    save_predictor(spark, path, fitted, train, test, "adverse_event", int(res["config_id"]), "refit predictor", "1")
    before = fitted.score(test).select(*KEY, F.col("y_prob").alias("y_prob_before"))
    loaded, _, test_back, meta = load_predictor(spark, path)
    if meta["target"] != "adverse_event" or int(meta["config_id"]) != int(res["config_id"]):
        raise ValueError("stored predictor metadata does not match")
    after = loaded.score(test_back).select(*KEY, F.col("y_prob").alias("y_prob_after"))
    return before.join(after, KEY, "inner")


def predict_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every cohort occurrence, labelled or not, with the stored predictor."""
    t = Tables(spark, base_dir)
    path = _stored_predictor(spark, t)
    loaded, _, _, meta = load_predictor(spark, path)
    rows = mx.training_matrix(t, int(meta["config_id"]), labelled_only=False)
    return loaded.score(rows).select(*KEY, "probabilities", "y_pred")


def _result_scores(t: Tables, result_id: int = STORED_RESULT) -> DataFrame:
    """One row per occurrence of a stored result (its copies collapse)."""
    return t.raw("fold_predictions").where(F.col("result_id") == result_id) \
        .dropDuplicates(["medical_record_number", "age_in_days"])


def _calibrate(spark, base_dir, method):
    p = _result_scores(Tables(spark, base_dir)).withColumnRenamed("y_prob", "score")
    cal, scored = p.where(F.col("fold") != 0), p.where(F.col("fold") == 0)
    out = method(cal, scored)
    return out.select(*KEY, "y_true", "score", "calibrated")


def calibrate_sigmoid(spark: SparkSession, base_dir: str) -> DataFrame:
    return _calibrate(spark, base_dir, tr.platt_scaling)


def calibrate_isotonic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _calibrate(spark, base_dir, tr.isotonic_calibration)


def _groups(spark, base_dir, approximate=False):
    p = _result_scores(Tables(spark, base_dir)).select(*KEY, F.col("y_prob").alias("risk"), "y_true")
    return R.risk_groups(p, approximate)


def risk_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    g, _ = _groups(spark, base_dir)
    return g.select(*KEY, "risk", "risk_group", "age_years", "y_true")


def risk_groups_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    g, limits = _groups(spark, base_dir, approximate=True)
    return g.select(*KEY, "risk", "risk_group", *[F.lit(v).alias(f"limit_{i + 1}") for i, v in enumerate(limits)])


PROFILE_COUNTS = ["count__Drug__RX__40007", "count__Drug__RX__40013", "count__Drug__RX__40021"]


def risk_group_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of age, outcome and the planted drug counts in each risk group."""
    t = Tables(spark, base_dir)
    g, _ = _groups(spark, base_dir)
    m = mx.training_matrix(t, CONFIG_ID).select(
        *KEY, *[F.try_element_at("features", F.lit(c)).alias(c) for c in PROFILE_COUNTS])
    rows = g.join(m, KEY, "left").fillna(0.0, PROFILE_COUNTS)
    return R.group_profile(rows, ["age_years", "y_true", *PROFILE_COUNTS])


def nested_grid_search(spark: SparkSession, base_dir: str, reg_params=(0.001, 0.01, 0.1)) -> DataFrame:
    """Outer stratified folds; inner five-fold search of the regularisation by AUROC.

    Feature space and input transforms are fitted inside each outer training side, so
    the outer test fold never shapes the model that scores it.
    """
    t = Tables(spark, base_dir)
    outer = splits.stratified_folds(_matrix(t), 5, SPLIT_SEED).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for k in sorted(r[0] for r in outer.select("fold").distinct().collect()):
        train = outer.where(F.col("fold") != k).drop("fold")
        test = outer.where(F.col("fold") == k)
        inner = splits.stratified_folds(train, 5, SPLIT_SEED + 1).withColumnRenamed("fold", "inner_fold")
        n_inner = inner.select(F.max("inner_fold")).first()[0] + 1
        space = mdl.fit_feature_space(train)
        lr = LogisticRegression(featuresCol="model_input", labelCol="label", maxIter=100)
        pipe = Pipeline(stages=mdl.input_pipeline() + [lr])
        grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
        cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(),
                            foldCol="inner_fold", numFolds=int(n_inner), parallelism=4, seed=SPLIT_SEED)
        kept = mdl.vectorize(inner, space).drop("features").persist(StorageLevel.MEMORY_AND_DISK)
        model = cv.fit(mdl.in_few_tasks(kept))
        kept.unpersist()
        best = int(max(range(len(grid)), key=lambda i: (model.avgMetrics[i], -i)))
        scored = mdl.FittedModel(space, model.bestModel).score(test)
        outer_auc = M.auc_from_scores(scored.select("label", F.col("y_prob").alias("score")))
        for i, rp in enumerate(reg_params):
            rows.append((int(k), float(rp), float(model.avgMetrics[i]), float(model.stdMetrics[i]), i == best,
                         outer_auc if i == best else None))
    return spark.createDataFrame(rows, "outer_fold int, reg_param double, inner_mean_auc_roc double, "
                                       "inner_std_auc_roc double, chosen boolean, outer_auc_roc double")


def _explained_predictor(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    _, fitted, train, test = refit(t)
    return fitted, train.persist(StorageLevel.MEMORY_AND_DISK), test.persist(StorageLevel.MEMORY_AND_DISK)


def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapley values (logit link) of the refitted predictor's held-out rows."""
    from ..operators import explain as E
    fitted, train, test = _explained_predictor(spark, base_dir)
    return E.shapley_values(fitted, test, train, n_coalitions=100)


def lime_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """LIME weights of the held-out rows, rolled up to mean absolute weight per feature."""
    from ..operators import explain as E
    fitted, train, test = _explained_predictor(spark, base_dir)
    return E.global_weights(E.lime(fitted, test, train), "lime")


def _global_explanation(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..operators import explain as E
    fitted, train, test = _explained_predictor(spark, base_dir)
    own = spark.createDataFrame(E.model_weights(fitted), "feature string, weight double") \
        .select(F.lit("model").alias("explainer"), "feature", "weight")
    return E.global_weights(E.shapley_values(fitted, test, train), "shap") \
        .unionByName(E.global_weights(E.lime(fitted, test, train), "lime")).unionByName(own)


def global_explanation(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHAP, LIME and the model's own weights of the refitted predictor, in one table."""
    return _global_explanation(spark, base_dir)


def top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..operators import explain as E
    return E.top_features(_global_explanation(spark, base_dir), 20)
