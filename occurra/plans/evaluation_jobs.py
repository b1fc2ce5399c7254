"""Named evaluation jobs over the prediction and sweep tables under ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import experiments as X
from ..operators import fairness
from ..operators import metrics as M
from ..session import work_path
from ..sources import store
from .context import Tables


def _pred(spark, base_dir) -> DataFrame:
    return Tables(spark, base_dir).raw("fold_predictions")


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.confusion_counts(_pred(spark, base_dir))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.classification_metrics(_pred(spark, base_dir))


def diagnostic_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.diagnostic_metrics(_pred(spark, base_dir))


def auc_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.auc_roc(_pred(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.pr_curve(_pred(spark, base_dir))


def auc_prc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.auc_prc(_pred(spark, base_dir))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.average_precision(_pred(spark, base_dir))


def fold_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.fold_statistics(_pred(spark, base_dir))


def cv_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per result, stored with the result table of its run."""
    t = Tables(spark, base_dir)
    summary = M.cv_summary(_pred(spark, base_dir))
    path = work_path(spark, "result-summaries")
    runs = t.raw("sweep_results").join(t.raw("sweep_configurations").select("config_id", "run_id"), "config_id")
    summary.join(runs, "result_id", "left").write.partitionBy("run_id").parquet(path)
    return spark.read.schema(summary.schema).parquet(path).select(*summary.columns)


def confidence_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.confidence_interval(_pred(spark, base_dir))


def decision_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.decision_curve(_pred(spark, base_dir))


def net_benefit_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.net_benefit_auc(_pred(spark, base_dir))


def calibration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.calibration_curve(_pred(spark, base_dir))


def _run_results(spark, base_dir, run_id: int) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.training_results(t.raw("sweep_configurations"), t.raw("sweep_results"), t.raw("fold_predictions"),
                              run_id, metrics=["average_precision", "f1", "precision", "recall", "accuracy",
                                               "auc_roc", "auc_prc"])


def training_results(spark: SparkSession, base_dir: str, run_id: int = 1) -> DataFrame:
    return _run_results(spark, base_dir, run_id).select(
        "result_id", *X.DEFAULT_COLUMNS, *[m + "_mean" for m in X.DEFAULT_METRICS])


def restrict_results(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _run_results(spark, base_dir, 1)
    kept = X.restrict(rows, [("algorithm", "eq", "random_forest"), ("threshold_numeric", "lt", 0.1),
                             ("auc_roc_mean", "gt", 0.6)])
    return kept.select("result_id", "target", "threshold_numeric", "window_start_numeric", "algorithm",
                       "sampler", "auc_roc_mean")


def lookup_configuration(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.lookup_configuration(t.raw("sweep_configurations"), t.raw("sweep_results"), 2,
                                  {"target": "adverse_event", "threshold_numeric": 0.05,
                                   "window_start_numeric": -180}, "gradient_boosting", "none")


def top_results(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    top = X.top_results(_run_results(spark, base_dir, 1), "auc_roc_mean", "desc", n)
    return top.select("rank", "result_id", "target", "algorithm", "sampler", "threshold_numeric",
                      "window_start_numeric", "auc_roc_mean")


def best_model_report(spark: SparkSession, base_dir: str,
                      metrics=("auc_roc", "specificity", "sensitivity", "ppv", "npv")) -> DataFrame:
    """The run's best result by AUROC, carried by its own result_id, with 95% intervals."""
    best = X.top_results(_run_results(spark, base_dir, 1), "auc_roc_mean", "desc", 1)
    pred = _pred(spark, base_dir).join(best.select("result_id"), "result_id", "left_semi")
    ci = M.confidence_interval(pred, list(metrics))
    info = best.select("result_id", "algorithm", "sampler",
                       F.expr("cast(-window_start_numeric / 30 as int)").alias("window_months"), "threshold_numeric")
    return ci.join(info, "result_id").select("metric", "result_id", "algorithm", "sampler", "window_months",
                                             "threshold_numeric", "mean", "half_width")


def median_by_parameter(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = X.restrict(_run_results(spark, base_dir, 1), [("target", "eq", "adverse_event")])
    return X.median_by_parameter(rows, "auc_roc_mean", "window_start_numeric")


def metric_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = X.restrict(_run_results(spark, base_dir, 1),
                      [("algorithm", "eq", "logistic_regression"), ("target", "eq", "adverse_event")])
    return X.metric_grid(rows, "auc_roc_mean")


def metric_grid_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = X.restrict(_run_results(spark, base_dir, 1), [("target", "eq", "adverse_event")])
    return X.metric_grid_panel(rows)


def metric_grid_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    a = X.restrict(_run_results(spark, base_dir, 1), [("target", "eq", "adverse_event")])
    b = X.restrict(_run_results(spark, base_dir, 2), [("target", "eq", "adverse_event")])
    return X.metric_grid_diff(a, b)


def quadrant_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = X.restrict(_run_results(spark, base_dir, 1),
                      [("algorithm", "eq", "logistic_regression"), ("target", "eq", "adverse_event")])
    return X.quadrant_stats(rows, "auc_roc_mean")


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.run_history(t.raw("sweep_runs"), t.raw("sweep_configurations"), t.raw("sweep_results"))


def run_comparison(spark: SparkSession, base_dir: str, runs=(1, 2), per_run: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    rr = X.run_results(t.raw("sweep_configurations"), t.raw("sweep_results"), list(runs))
    rows = rr.join(X.summaries_for(rr, t.raw("fold_predictions")), "result_id", "left")
    rows = X.restrict(rows, [("target", "eq", "adverse_event")])
    best = X.best_per_run(rows, "auc_roc_mean", per_run)
    best = best.withColumn("days_after", (F.col("window_end_numeric") + 1).cast("int"))
    return X.distribution(best, "auc_roc_mean", ["run_id", "days_after"])


def rfe_effect_comparison(spark: SparkSession, base_dir: str, runs=(1, 2), baseline_run: int = 1) -> DataFrame:
    t = Tables(spark, base_dir)
    rr = X.run_results(t.raw("sweep_configurations"), t.raw("sweep_results"), list(runs))
    rows = rr.join(X.summaries_for(rr, t.raw("fold_predictions")), "result_id", "left")
    rows = X.restrict(rows, [("target", "eq", "adverse_event")])
    tags = t.raw("sweep_runs").select("run_id", (F.col("run_id") == baseline_run).alias("baseline"), "uses_rfe")
    return X.distribution(rows.join(tags, "run_id"), "auc_roc_mean", ["baseline", "uses_rfe"])


def predictions_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the out-of-fold predictions partitioned by result and read them back."""
    path = work_path(spark, "predictions")
    store.write_predictions(_pred(spark, base_dir), path)
    return store.read_predictions(spark, path).select(
        "result_id", "fold", "medical_record_number", "age_in_days", "y_true", "y_pred", "y_prob")


RESULT_METRICS = ["auc_roc", "auc_prc", "f1", "accuracy", "precision", "recall", "average_precision"]


def results_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write runs, configurations and summarised results by run; rewrite run 1; read results back."""
    t = Tables(spark, base_dir)
    cfg, res = t.raw("sweep_configurations"), t.raw("sweep_results")
    summary = M.cv_summary(t.raw("fold_predictions"))
    cols = [c for m in RESULT_METRICS for c in (m + "_mean", m + "_std")]
    results = res.join(cfg.select("config_id", "run_id"), "config_id") \
        .join(summary.select("result_id", *cols), "result_id", "left") \
        .select("result_id", "config_id", "algorithm", "sampler", "created_at", *cols, "run_id")
    path = work_path(spark, "sweep-tables")
    store.write_run_tables(path, t.raw("sweep_runs"), cfg, results)
    store.write_run_tables(path, t.raw("sweep_runs").where("run_id = 1"), cfg.where("run_id = 1"),
                           results.where("run_id = 1"))
    back = store.read_run_table(spark, path, "results")
    return back.select("result_id", F.col("run_id").cast("long").alias("run_id"), "config_id", "algorithm",
                       "sampler", *cols)


def subgroup_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every sweep result predicts equally well for patients of each gender, race and age group."""
    return fairness.subgroup_performance(_pred(spark, base_dir), Tables(spark, base_dir).raw("demographics"))


def model_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which results of a sweep are worse than its best one by more than chance."""
    t = Tables(spark, base_dir)
    return fairness.model_significance(_pred(spark, base_dir), t.raw("sweep_results"), t.raw("sweep_configurations"))
