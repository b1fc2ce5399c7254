"""Grouped model-evaluation metrics over flat prediction tables.

Input rows are ``(*groups, y_true, y_pred, y_prob)``; the default grouping is
``(result_id, fold)``, so one job scores every fold of every model.

Order-dependent metrics (ROC, PR) need cumulative counts by descending score inside a
group, and one fold of a large model is too big for one task. They therefore first
collapse rows to one per distinct score (a partial aggregate), then take prefix sums in
two levels: over score ranges that hold about equally many distinct scores of their group
(``SCORE_RANGES`` rows per group), then inside each range. No window ever spans a whole group
of raw rows, however unevenly a rare outcome spreads its scores.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ratio_or_zero, safe_ratio
from ..functions.stats import student_t_quantile

GROUPS = ["result_id", "fold"]
SCORE_RANGES = 64
METRICS = ["auc_roc", "auc_prc", "f1", "accuracy", "precision", "recall", "average_precision",
           "specificity", "sensitivity", "ppv", "npv"]
STATISTICS = ["num_test_rows", "num_train_rows", "incidence_rate_test", "incidence_rate_train"]
_UNB = Window.unboundedPreceding


def _cnt(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def confusion_counts(pred: DataFrame, groups=GROUPS, y="y_true", p="y_pred") -> DataFrame:
    """tn, fp, fn, tp per group in one aggregate; labels other than 0/1 count in none."""
    yt, yp = F.col(y), F.col(p)
    return pred.groupBy(*groups).agg(
        _cnt((yt == 0) & (yp == 0)).alias("tn"), _cnt((yt == 0) & (yp == 1)).alias("fp"),
        _cnt((yt == 1) & (yp == 0)).alias("fn"), _cnt((yt == 1) & (yp == 1)).alias("tp"))


def classification_from_counts(cc: DataFrame, groups=GROUPS) -> DataFrame:
    """Accuracy, precision, recall, F1; a zero denominator gives 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return cc.select(*groups, ratio_or_zero(tp + tn, tn + fp + fn + tp).alias("accuracy"),
                     ratio_or_zero(tp, tp + fp).alias("precision"), ratio_or_zero(tp, tp + fn).alias("recall"),
                     ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"))


def diagnostic_from_counts(cc: DataFrame, groups=GROUPS) -> DataFrame:
    """Specificity, sensitivity, PPV, NPV; a zero denominator gives NULL."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return cc.select(*groups, safe_ratio(tn, tn + fp).alias("specificity"), safe_ratio(tp, tp + fn).alias("sensitivity"),
                     safe_ratio(tp, tp + fp).alias("ppv"), safe_ratio(tn, tn + fn).alias("npv"))


def classification_metrics(pred: DataFrame, groups=GROUPS) -> DataFrame:
    return classification_from_counts(confusion_counts(pred, groups), groups)


def diagnostic_metrics(pred: DataFrame, groups=GROUPS) -> DataFrame:
    return diagnostic_from_counts(confusion_counts(pred, groups), groups)


def score_points(pred: DataFrame, groups=GROUPS, y="y_true", s="y_prob", ranges: int = SCORE_RANGES) -> DataFrame:
    """One row per group and distinct score, highest first, with cumulative counts.

    Columns: ``score, pos, cnt`` (rows at the score), ``tp`` and ``pp`` (positives and rows
    with score >= it), ``step`` (1 for the highest score), ``P`` and ``N`` (group totals).
    """
    dist = pred.groupBy(*groups, F.col(s).alias("score")).agg(
        F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(y) == 0, 1).otherwise(0)).cast("long").alias("neg"),
        F.count(F.lit(1)).alias("cnt"))
    cuts = dist.groupBy(*groups).agg(F.percentile_approx("score", [i / ranges for i in range(1, ranges)]).alias("_cuts"))
    dist = dist.join(cuts, list(groups)).withColumn("_b", F.size(F.filter("_cuts", lambda c: c < F.col("score")))).drop("_cuts")
    tot = dist.groupBy(*groups, "_b").agg(F.sum("pos").alias("_bp"), F.sum("cnt").alias("_bc"),
                                          F.count(F.lit(1)).alias("_bs"))
    wb = Window.partitionBy(*groups).orderBy(F.col("_b").desc()).rowsBetween(_UNB, -1)
    wg = Window.partitionBy(*groups)
    tot = tot.select(*groups, "_b",
                     F.coalesce(F.sum("_bp").over(wb), F.lit(0)).alias("_pa"),
                     F.coalesce(F.sum("_bc").over(wb), F.lit(0)).alias("_ca"),
                     F.coalesce(F.sum("_bs").over(wb), F.lit(0)).alias("_sa"),
                     F.sum("_bp").over(wg).alias("P"), F.sum("_bc").over(wg).alias("_n"))
    wi = Window.partitionBy(*groups, "_b").orderBy(F.col("score").desc())
    wic = wi.rowsBetween(_UNB, 0)
    pts = dist.join(tot, [*groups, "_b"])
    return pts.select(*groups, "score", "pos", "neg", "cnt",
                      (F.col("_pa") + F.sum("pos").over(wic)).alias("tp"),
                      (F.col("_ca") + F.sum("cnt").over(wic)).alias("pp"),
                      (F.col("_sa") + F.row_number().over(wi)).cast("int").alias("step"),
                      F.col("P").cast("long").alias("P"), (F.col("_n") - F.col("P")).cast("long").alias("N"))


def _with_previous(pts: DataFrame) -> DataFrame:
    """Recall and precision at each point and at the point before it (the anchor for step 1); null without positives."""
    positives = F.nullif("P", F.lit(0))
    tp_prev = F.col("tp") - F.col("pos")
    pp_prev = F.col("pp") - F.col("cnt")
    return pts.select(
        "*", (F.col("tp") / positives).alias("recall"), (F.col("tp") / F.col("pp")).alias("precision"),
        (tp_prev / positives).alias("recall_prev"),
        F.when(pp_prev == 0, F.lit(1.0)).otherwise(tp_prev / pp_prev).alias("precision_prev"),
        (tp_prev < F.col("P")).alias("_on_curve"))


def ranking_metrics(pred: DataFrame, groups=GROUPS, y="y_true", s="y_prob") -> DataFrame:
    """``auc_roc, auc_prc, average_precision`` of each group from one pass over its scores; null where undefined.

    AUROC is the share of (positive, negative) pairs ranked correctly, ties counting one half. The area under the
    precision-recall curve runs by trapezoids from the anchor (recall 0, precision 1); average precision by steps.
    """
    gain = F.col("recall") - F.col("recall_prev")
    g = _with_previous(score_points(pred, groups, y, s)).groupBy(*groups).agg(
        F.sum(F.col("neg") * ((F.col("tp") - F.col("pos")) + 0.5 * F.col("pos"))).alias("_ranked"),
        F.sum(F.when(F.col("_on_curve"), gain * (F.col("precision") + F.col("precision_prev")) / 2)).alias("auc_prc"),
        F.sum(F.when(F.col("_on_curve"), gain * F.col("precision"))).alias("average_precision"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return g.select(*groups, safe_ratio(F.col("_ranked"), F.col("P").cast("double") * F.col("N")).alias("auc_roc"),
                    "auc_prc", "average_precision")


def auc_roc(pred: DataFrame, groups=GROUPS, y="y_true", s="y_prob") -> DataFrame:
    return ranking_metrics(pred, groups, y, s).select(*groups, "auc_roc")


def auc_prc(pred: DataFrame, groups=GROUPS, y="y_true", s="y_prob") -> DataFrame:
    return ranking_metrics(pred, groups, y, s).select(*groups, "auc_prc")


def average_precision(pred: DataFrame, groups=GROUPS, y="y_true", s="y_prob") -> DataFrame:
    return ranking_metrics(pred, groups, y, s).select(*groups, "average_precision")


def pr_curve(pred: DataFrame, groups=GROUPS, y="y_true", s="y_prob") -> DataFrame:
    """Precision and recall at each distinct score down to the first of full recall, plus the anchor."""
    pts = _with_previous(score_points(pred, groups, y, s)).where("_on_curve")
    anchors = pts.select(*groups).distinct().select(
        *groups, F.lit(0).alias("step"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision"))
    return pts.select(*groups, "step", F.col("score").alias("threshold"), "recall", "precision").unionByName(anchors)


def fold_statistics(pred: DataFrame, result="result_id", fold="fold", y="y_true") -> DataFrame:
    """Test size and rate per fold; the training side is the result's other folds."""
    f = pred.groupBy(result, fold).agg(F.count(F.lit(1)).alias("num_test_rows"), F.sum(y).alias("_pos"))
    w = Window.partitionBy(result)
    f = f.withColumn("_tn", F.sum("num_test_rows").over(w)).withColumn("_tp", F.sum("_pos").over(w))
    train_n = F.col("_tn") - F.col("num_test_rows")
    return f.select(result, fold, "num_test_rows",
                    (F.col("_pos") / F.col("num_test_rows")).alias("incidence_rate_test"),
                    train_n.cast("long").alias("num_train_rows"),
                    safe_ratio(F.col("_tp") - F.col("_pos"), train_n).alias("incidence_rate_train"))


def fold_metrics(pred: DataFrame, groups=GROUPS) -> DataFrame:
    """All eleven per-fold metrics in one row per group."""
    cc = confusion_counts(pred, groups)
    return classification_from_counts(cc, groups).join(diagnostic_from_counts(cc, groups), list(groups)) \
        .join(ranking_metrics(pred, groups), list(groups), "left")


def cv_summary(pred: DataFrame, result="result_id", fold="fold") -> DataFrame:
    """Mean and sample standard deviation over folds of every metric and statistic."""
    per_fold = fold_metrics(pred, [result, fold]).join(fold_statistics(pred, result, fold), [result, fold])
    aggs = [F.count(F.lit(1)).alias("n_folds")]
    for m in METRICS + STATISTICS:
        aggs += [F.avg(m).alias(m + "_mean"), F.stddev_samp(m).alias(m + "_std")]
    return per_fold.groupBy(result).agg(*aggs)


def confidence_interval(pred: DataFrame, metrics=METRICS, result="result_id", fold="fold",
                        level: float = 0.95) -> DataFrame:
    """Mean and Student-t half-width of each metric's fold values per result."""
    per_fold = fold_metrics(pred, [result, fold])
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])
    long = per_fold.select(result, F.explode(arr).alias("_m")).select(result, "_m.metric", "_m.v")
    g = long.groupBy(result, "metric").agg(F.count("v").alias("k"), F.avg("v").alias("mean"),
                                           F.stddev_samp("v").alias("std"))
    ks = sorted({int(r[0]) for r in g.select("k").distinct().collect() if r[0] is not None and r[0] >= 2})
    spark = pred.sparkSession
    q = 1.0 - (1.0 - level) / 2.0
    tvals = spark.createDataFrame([(k, student_t_quantile(q, k - 1)) for k in ks] or [(0, None)], "k long, t double")
    # One row per distinct fold count: a table bounded by the number of fold layouts.
    g = g.join(F.broadcast(tvals), "k", "left")
    hw = F.when(F.col("k") >= 2, F.col("t") * F.col("std") / F.sqrt(F.col("k").cast("double")))
    g = g.withColumn("half_width", hw)
    return g.select(result, "metric", "k", "mean", "std", "half_width",
                    (F.col("mean") - F.col("half_width")).alias("lower"),
                    (F.col("mean") + F.col("half_width")).alias("upper"))


def _threshold_index(p: Column) -> Column:
    """Largest i in 0..99 with i / 100 <= p, exact on the double grid i / 100."""
    i0 = F.floor(p * 100).cast("int")
    i1 = F.when((i0 + 1) / 100.0 <= p, i0 + 1).when(i0 / 100.0 > p, i0 - 1).otherwise(i0)
    return F.least(F.greatest(i1, F.lit(0)), F.lit(99))


def decision_curve(pred: DataFrame, groups=GROUPS, y="y_true", s="y_prob") -> DataFrame:
    """Net benefit per group at t = i / 100, i = 1..99; a row is positive when score >= t."""
    counts = pred.groupBy(*groups, _threshold_index(F.col(s)).alias("i")).agg(
        F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(y) == 0, 1).otherwise(0)).alias("neg"),
        F.count(F.lit(1)).alias("cnt"))
    grid = counts.select(*groups).distinct().withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(99))))
    # Rows below 0.01 (i = 0) are never called positive but still count in n, P and N.
    tot = counts.groupBy(*groups).agg(F.sum("cnt").alias("_rows"), F.sum("pos").alias("_pos_all"),
                                      F.sum("neg").alias("_neg_all"))
    c = grid.join(counts.where(F.col("i") >= 1), [*groups, "i"], "left").fillna(0, ["pos", "neg", "cnt"])
    w = Window.partitionBy(*groups).orderBy(F.col("i").desc()).rowsBetween(_UNB, 0)
    c = c.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w)).join(tot, list(groups))
    t = F.col("i") / 100.0
    n = F.col("_rows").cast("double")
    pos_all, neg_all = F.col("_pos_all"), F.col("_neg_all")
    tn, fn = neg_all - F.col("fp"), pos_all - F.col("tp")
    return c.select(*groups, t.alias("threshold"),
                    (F.col("tp") / n - F.col("fp") / n * (t / (1 - t))).alias("net_benefit"),
                    (tn / n - fn / n * ((1 - t) / t)).alias("net_benefit_untreated"),
                    (pos_all / n - neg_all / n * (t / (1 - t))).alias("treat_all"))


def net_benefit_auc(pred: DataFrame, result="result_id", fold="fold") -> DataFrame:
    """Trapezoid area under each fold's decision curve; mean and population std per result."""
    dc = decision_curve(pred, [result, fold])
    w = Window.partitionBy(result, fold).orderBy("threshold")
    seg = 0.01 * (F.col("net_benefit") + F.lag("net_benefit").over(w)) / 2
    area = dc.withColumn("_seg", seg).groupBy(result, fold).agg(F.sum("_seg").alias("area"))
    return area.groupBy(result).agg(F.count(F.lit(1)).alias("n_folds"), F.avg("area").alias("nb_auc_mean"),
                                    F.stddev_pop("area").alias("nb_auc_std"))


def calibration_curve(pred: DataFrame, groups=("result_id",), y="y_true", s="y_prob", n_bins: int = 10) -> DataFrame:
    """Observed rate against mean score in equal-width bins; a score of 1.0 goes to the last bin."""
    b = F.least(F.floor(F.col(s) * n_bins), F.lit(n_bins - 1)).cast("int")
    return pred.groupBy(*groups, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(s).alias("mean_prob"), F.avg(F.col(y).cast("double")).alias("observed_rate"))


def auc_from_scores(pred: DataFrame, y="label", s="score") -> float | None:
    """AUROC of an ungrouped table as a scalar (for model selection loops)."""
    row = auc_roc(pred.withColumn("_g", F.lit(0)), ["_g"], y, s).collect()
    v = row[0]["auc_roc"] if row else None
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
