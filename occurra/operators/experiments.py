"""Reports over sweep results: listings, restrictions, leaderboards, grids and distributions.

Sweep tables are small (results per run), but the metrics behind them are computed from
the out-of-fold prediction table, which is large; every report therefore starts from
``cv_summary`` of only the predictions of the results it needs (a semi-join on result_id).
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import metrics as M

DEFAULT_COLUMNS = ["target", "threshold_numeric", "window_start_numeric", "threshold_occurring",
                   "window_start_occurring", "algorithm", "sampler"]
DEFAULT_METRICS = ["average_precision", "f1", "precision", "recall", "accuracy", "auc_roc"]


def run_results(configs: DataFrame, results: DataFrame, run_ids) -> DataFrame:
    """Results of the given runs joined to their configurations."""
    runs = [run_ids] if isinstance(run_ids, int) else list(run_ids)
    cfg = configs.where(F.col("run_id").isin(runs))
    return results.join(cfg, "config_id", "inner")


def summaries_for(results: DataFrame, predictions: DataFrame) -> DataFrame:
    """``cv_summary`` of the predictions that belong to ``results`` (other results are not read)."""
    preds = predictions.join(results.select("result_id").distinct(), "result_id", "left_semi")
    return M.cv_summary(preds)


def training_results(configs: DataFrame, results: DataFrame, predictions: DataFrame, run_id: int,
                     columns=DEFAULT_COLUMNS, metrics=DEFAULT_METRICS) -> DataFrame:
    """One row per result of a run: its configuration columns and default metric means."""
    rr = run_results(configs, results, run_id)
    s = summaries_for(rr, predictions)
    out = rr.join(s, "result_id", "left")
    return out.select("result_id", "run_id", "config_id", *columns, *[m + "_mean" for m in metrics])


_OPS = {"lt": operator.lt, "__lt__": operator.lt, "<": operator.lt,
        "gt": operator.gt, "__gt__": operator.gt, ">": operator.gt,
        "eq": operator.eq, "__eq__": operator.eq, "==": operator.eq}


def restrict(df: DataFrame, restrictions) -> DataFrame:
    """AND of ``(column, comparison, limit)``; a NULL value fails; unknown comparisons raise."""
    cond: Column = F.lit(True)
    for col, op, limit in restrictions:
        if op not in _OPS:
            raise ValueError(f"unknown comparison {op!r}")
        cond = cond & F.coalesce(_OPS[op](F.col(col), F.lit(limit)), F.lit(False))
    return df.where(cond)


def lookup_configuration(configs: DataFrame, results: DataFrame, run_id: int, fields: dict,
                         algorithm: str, sampler: str) -> DataFrame:
    """The run's first configuration matching ``fields``, and its result for algorithm and sampler."""
    cfg = configs.where(F.col("run_id") == run_id)
    for k, v in fields.items():
        cfg = cfg.where(F.col(k) == F.lit(v))
    first = cfg.orderBy("config_id").limit(1)
    res = results.where((F.col("algorithm") == algorithm) & (F.col("sampler") == sampler)) \
        .groupBy("config_id").agg(F.min("result_id").alias("result_id"))
    return first.join(res, "config_id", "left").select(
        "config_id", "result_id", "target", "threshold_numeric", "window_start_numeric", "window_end_numeric")


def top_results(df: DataFrame, sort_by: str | None = "auc_roc_mean", order: str = "desc", n: int = 10,
                tie: str = "result_id") -> DataFrame:
    """Optional sort (descending unless ``asc``, NULLs last), optional limit (0 = all), with rank."""
    if sort_by is None:
        keys = [F.col(tie).asc()]
    else:
        keys = [F.col(sort_by).asc_nulls_last() if order == "asc" else F.col(sort_by).desc_nulls_last(),
                F.col(tie).asc()]
    top = df.orderBy(*keys)
    if n:
        top = top.limit(n)
    # The window orders at most the kept rows of a small results table.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def median_by_parameter(df: DataFrame, metric: str, parameter: str) -> DataFrame:
    """Median of a metric per parameter value, rank 1 for the highest (ties: smaller value)."""
    g = df.groupBy(parameter).agg(F.count(F.lit(1)).alias("n"), F.median(metric).alias(metric))
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(parameter).asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def metric_grid(df: DataFrame, metric: str, dims=("threshold_numeric", "window_start_numeric")) -> DataFrame:
    """Mean of a metric per cell of two dimensions, in long form."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"), F.avg(metric).alias(metric))


def _long_metrics(df: DataFrame, metrics, keep) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m + "_mean").alias("v")) for m in metrics])
    return df.select(*keep, F.explode(arr).alias("_m")).select(*keep, "_m.metric", "_m.v")


def metric_grid_panel(df: DataFrame, metrics=("auc_roc", "auc_prc", "f1"),
                      dims=("threshold_numeric", "window_start_numeric")) -> DataFrame:
    """Cell means for every algorithm and metric, with a shared range per metric rounded to tenths."""
    long = _long_metrics(df, metrics, ["algorithm", *dims])
    cells = long.groupBy("algorithm", "metric", *dims).agg(F.avg("v").alias("value"))
    w = Window.partitionBy("metric")
    return cells.withColumn("range_low", F.floor(F.min("value").over(w) * 10) / 10) \
        .withColumn("range_high", F.ceil(F.max("value").over(w) * 10) / 10)


def metric_grid_diff(first: DataFrame, second: DataFrame, metrics=("auc_roc", "auc_prc", "f1"),
                     dims=("threshold_numeric", "window_start_numeric")) -> DataFrame:
    """Second run's cell minus the first's, cells present in both; largest absolute change per metric."""
    keys = ["algorithm", "metric", *dims]
    a = metric_grid_panel(first, metrics, dims).select(*keys, F.col("value").alias("a")).where(F.col("a").isNotNull())
    b = metric_grid_panel(second, metrics, dims).select(*keys, F.col("value").alias("b")).where(F.col("b").isNotNull())
    d = a.join(b, keys).withColumn("diff", F.col("b") - F.col("a"))
    return d.withColumn("max_abs_diff", F.max(F.abs("diff")).over(Window.partitionBy("metric"))).drop("a", "b")


def quadrant_stats(df: DataFrame, metric: str, t_col: str = "threshold_numeric",
                   w_col: str = "window_start_numeric") -> DataFrame:
    """Mean and sample std of a metric in four quadrants split at the medians of t and w.

    Q1: t <= T and w >= W; Q2: t < T and w < W; Q3: t > T and w < W; Q4: t >= T and w >= W.
    A row on the median line can be in two quadrants or none, so membership is an array.
    """
    med = df.agg(F.median(t_col).alias("T"), F.median(w_col).alias("W"))
    row = med.collect()[0]
    T, W = row["T"], row["W"]
    t, w = F.col(t_col), F.col(w_col)
    if T is None or W is None:
        member = F.array().cast("array<string>")
    else:
        member = F.filter(F.array(
            F.when((t <= T) & (w >= W), F.lit("Q1")), F.when((t < T) & (w < W), F.lit("Q2")),
            F.when((t > T) & (w < W), F.lit("Q3")), F.when((t >= T) & (w >= W), F.lit("Q4"))),
            lambda q: q.isNotNull())
    stats = df.select(F.explode(member).alias("quadrant"), F.col(metric).alias("v")) \
        .groupBy("quadrant").agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"))
    quads = df.sparkSession.range(1, 5).select(F.concat(F.lit("Q"), F.col("id").cast("string")).alias("quadrant"))
    return quads.join(stats, "quadrant", "left").select(
        "quadrant", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "std",
        F.lit(T).cast("double").alias("threshold_median"), F.lit(W).cast("double").alias("window_median"))


def distribution(df: DataFrame, metric: str, groups) -> DataFrame:
    """n, min, quartiles (linear interpolation) and max of a metric per group; NULLs skipped."""
    v = F.col(metric)
    return df.where(v.isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("min"), F.percentile(v, 0.25).alias("q1"),
        F.median(v).alias("median"), F.percentile(v, 0.75).alias("q3"), F.max(v).alias("max"))


def best_per_run(df: DataFrame, metric: str, n: int, run_col: str = "run_id") -> DataFrame:
    """The ``n`` best results of each run by metric (ties: smaller result_id; NULLs never kept)."""
    w = Window.partitionBy(run_col).orderBy(F.col(metric).desc(), F.col("result_id").asc())
    return df.where(F.col(metric).isNotNull()).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def run_history(runs: DataFrame, configs: DataFrame, results: DataFrame) -> DataFrame:
    """Runs newest first with configuration and result counts and runtime (NULL while running)."""
    nc = configs.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_configurations"))
    nr = results.join(configs.select("config_id", "run_id"), "config_id").groupBy("run_id") \
        .agg(F.count(F.lit(1)).alias("n_results"))
    out = runs.join(nc, "run_id", "left").join(nr, "run_id", "left").fillna(0, ["n_configurations", "n_results"])
    rt = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6
    w = Window.orderBy(F.col("start_time").desc(), F.col("run_id").asc())
    return out.select("run_id", "comment", "version", "uses_rfe", "start_time", "end_time",
                      rt.alias("runtime_seconds"), F.col("n_configurations").cast("long").alias("n_configurations"),
                      F.col("n_results").cast("long").alias("n_results")) \
        .withColumn("rank", F.row_number().over(w).cast("int"))
