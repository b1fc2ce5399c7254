"""Model explanations as Spark jobs: Shapley values, LIME and the model's own weights.

Both sampling explainers follow the same plan. Explained rows are exploded into
synthetic rows (coalitions or perturbations) by equi-joins with small parameter tables
whose size is fixed by the caller (number of coalitions, background rows, samples), the
synthetic rows are scored by the fitted model with ``transform`` (a JVM model cannot run
inside a Python worker). LIME then solves one small regression per explained row in
``applyInPandas``; each group holds only that row's samples.

A logistic regression's logit is a sum over its inputs. There the same synthetic rows are scored
as running sums and matrix products over batches of explained rows, without being laid out.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY
from . import models as mdl


def _logit(p):
    q = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12))
    return F.log(q / (1 - q))


def _selected_inputs(fitted: mdl.FittedModel, df: DataFrame) -> DataFrame:
    """Rows with ``x``: the model's selected inputs as an array."""
    stages = fitted.model.stages
    inputs = mdl.PipelineModel(stages=stages[:-2])
    slicer: VectorSlicer = stages[-2]
    t = slicer.transform(inputs.transform(mdl.vectorize(df, fitted.space)))
    return t.withColumn("x", vector_to_array("selected_input"))


def _score_arrays(fitted: mdl.FittedModel, df: DataFrame, col: str) -> DataFrame:
    clf = fitted.model.stages[-1]
    scored = clf.transform(df.withColumn("selected_input", array_to_vector(F.col(col))))
    return scored.withColumn("_p1", vector_to_array("probability")[1])


def linear_logit(fitted: mdl.FittedModel) -> tuple[np.ndarray, float] | None:
    """Coefficients and intercept of a model whose logit is linear in its inputs; None for any other."""
    clf = fitted.model.stages[-1]
    if isinstance(clf, LogisticRegressionModel) and clf.numClasses == 2:
        return clf.coefficients.toArray(), clf.intercept
    return None


def _per_row(x: DataFrame, names: list[str], weigh: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """One row for each explained row and input, with the weights that ``weigh`` gives a batch of rows."""
    m = len(names)

    def run(rows: pa.Array) -> pa.Array:
        weights = weigh(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), m))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * m, pa.int32()), pa.array(weights.ravel()))

    made = x.select(*KEY, F.posexplode(F.arrow_udf(run, "array<double>")("x")).alias("i", "weight"))
    return made.select(*KEY, F.get(F.array(*map(F.lit, names)), F.col("i")).alias("feature"), "weight")


def selected_names(fitted: mdl.FittedModel) -> list[str]:
    names = mdl.input_names(fitted)
    return [names[i] for i in fitted.selected]


def background_summary(x: DataFrame, n_centres: int, seed: int) -> list[tuple[float, list[float]]]:
    """Mean rows of a few clusters with their shares of all rows, so that every row has its part in the background."""
    rows = x.select(array_to_vector("x").alias("features"))
    clusters = KMeans(k=n_centres, seed=seed, maxIter=10).fit(rows).transform(rows).groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"), Summarizer.mean(F.col("features")).alias("mean")).orderBy("prediction").collect()
    total = sum(r["n"] for r in clusters)
    return [(r["n"] / total, r["mean"].toArray().tolist()) for r in clusters]


def shapley_values(fitted: mdl.FittedModel, explained: DataFrame, background: DataFrame, n_coalitions: int = 100,
                   n_centres: int = 3, seed: int = 0) -> DataFrame:
    """Shapley value estimates of each explained row, logit link, summing to logit(p) minus the base.

    Inputs join a coalition one after the other, in random orders and their reverses; an input's value is the mean change when
    it joins. That weights coalitions as Shapley values do, and is exact for models that are linear in the logit. Absent inputs
    take the values of a summary of all background rows. The base value is the mean logit over these rows; what the
    summary's own base differs from it is spread over the inputs by their size.
    """
    spark = explained.sparkSession
    names = selected_names(fitted)
    m = len(names)
    held = _selected_inputs(fitted, background).select("x")
    base = float(_score_arrays(fitted, held, "x").agg(F.avg(_logit(F.col("_p1")))).first()[0])
    summary = background_summary(held, n_centres, seed)
    rng, orders = np.random.default_rng(seed), []
    for _ in range(-(-n_coalitions // (2 * m))):
        order = rng.permutation(m)
        orders += [order, order[::-1]]
    x = _selected_inputs(fitted, explained).select(*KEY, "x")
    if linear := linear_logit(fitted):
        coefficients, intercept = linear
        most = math.log((1 - 1e-12) / 1e-12)

        def weigh(rows: np.ndarray) -> np.ndarray:
            w = np.zeros_like(rows)
            for share, centre in summary:
                start, joining = intercept + coefficients @ centre, (rows - centre) * coefficients
                for order in orders:
                    logits = np.hstack([np.full((len(rows), 1), start), start + np.cumsum(joining[:, order], axis=1)])
                    w[:, order] += share / len(orders) * np.diff(np.clip(logits, -most, most), axis=1)
            size = np.abs(w).sum(axis=1, keepdims=True)
            rest = np.clip(rows @ coefficients + intercept, -most, most)[:, None] - base - w.sum(axis=1, keepdims=True)
            return w + rest * np.where(size > 0, np.abs(w) / np.where(size > 0, size, 1), 1 / m)

        return _per_row(x, names, weigh).withColumn("base_value", F.lit(base))

    centres = spark.createDataFrame([(b, *c) for b, c in enumerate(summary)], "b int, share double, bg array<double>")
    # One row for each order: the step at which each input joins, and who joins at each step.
    order_table = spark.createDataFrame([(p, np.argsort(o).tolist(), [names[i] for i in o]) for p, o in enumerate(orders)],
                                        "p int, joins array<int>, who array<string>")
    made = x.withColumn("p", F.explode(F.array(*map(F.lit, range(len(orders)))))).join(F.broadcast(order_table.drop("who")), "p") \
        .withColumn("b", F.explode(F.array(*map(F.lit, range(centres.count()))))).join(F.broadcast(centres), "b") \
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(m)))) \
        .withColumn("z", F.transform("joins", lambda at, i: F.when(at < F.col("step"), F.get("x", i)).otherwise(F.get("bg", i))))
    value = _score_arrays(fitted, made.select(*KEY, "p", "step", "share", "z"), "z").groupBy(*KEY, "p", "step").agg(
        F.sum(F.col("share") * _logit(F.col("_p1"))).alias("y"))
    change = F.col("y") - F.lag("y").over(Window.partitionBy(*KEY, "p").orderBy("step"))
    steps = value.withColumn("change", change).where("step > 0").join(F.broadcast(order_table.drop("joins")), "p")
    weights = steps.groupBy(*KEY, F.get("who", F.col("step") - 1).alias("feature")).agg(F.avg("change").alias("w"))
    logits = _score_arrays(fitted, x, "x").select(*KEY, _logit(F.col("_p1")).alias("fx"))
    own = Window.partitionBy(*KEY)
    size, rest = F.sum(F.abs("w")).over(own), F.col("fx") - base - F.sum("w").over(own)
    return weights.join(logits, KEY).select(
        *KEY, "feature", (F.col("w") + rest * F.when(size > 0, F.abs("w") / size).otherwise(1 / m)).alias("weight"), F.lit(base).alias("base_value"))


def lime(fitted: mdl.FittedModel, explained: DataFrame, training: DataFrame, n_samples: int = 200, seed: int = 0,
         ridge: float = 1.0) -> DataFrame:
    """Local linear surrogates: Gaussian perturbations at training scale, kernel-weighted ridge per row."""
    spark = explained.sparkSession
    names = selected_names(fitted)
    m = len(names)
    tr_x = _selected_inputs(fitted, training)
    stats = tr_x.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("mu"),
                                                                            F.stddev_pop("v").alias("sd")).collect()
    mu = np.zeros(m)
    sd = np.ones(m)
    for r in stats:
        mu[r["i"]] = r["mu"]
        sd[r["i"]] = r["sd"] if r["sd"] and r["sd"] > 0 else 1.0
    rng = np.random.default_rng(seed)
    noise = rng.standard_normal((n_samples, m))
    noise[0] = 0.0
    width = 0.75 * math.sqrt(m)
    ex = _selected_inputs(fitted, explained).select(*KEY, "x")

    def surrogate(e: np.ndarray) -> np.ndarray:
        """The matrix that takes the scores of samples to the weights of their ridge regression."""
        x = np.hstack([e, np.ones((len(e), 1))])
        xw = x * np.exp(-(e ** 2).sum(axis=1) / width ** 2)[:, None]
        reg = ridge * np.eye(m + 1)
        reg[-1, -1] = 0.0
        return np.linalg.solve(x.T @ xw + reg, xw.T)[:-1]

    if linear := linear_logit(fitted):
        coefficients, intercept = linear
        moves, solved = noise @ (sd * coefficients), surrogate(noise)
        return _per_row(ex, names, lambda rows: (1 / (1 + np.exp(-((rows @ coefficients + intercept)[:, None] + moves)))) @ solved.T)

    noise_tab = spark.createDataFrame([(s, [float(v) for v in row]) for s, row in enumerate(noise)], "s int, e array<double>")
    sd_l = F.array(*[F.lit(float(v)) for v in sd])
    syn = ex.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1)))).join(F.broadcast(noise_tab), "s") \
        .withColumn("z", F.transform("x", lambda v, i: v + F.col("e")[i] * sd_l[i]))
    scored = _score_arrays(fitted, syn.select(*KEY, "s", "z"), "z").select(*KEY, "s", F.col("_p1").alias("y"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("s")
        weights = surrogate(noise[pdf["s"].to_numpy()]) @ pdf["y"].to_numpy()
        return pd.DataFrame({"medical_record_number": pdf["medical_record_number"].iloc[0],
                             "age_in_days": pdf["age_in_days"].iloc[0], "feature": names, "weight": weights})

    return scored.groupBy(*KEY).applyInPandas(solve, "medical_record_number string, age_in_days int, "
                                                     "feature string, weight double")


def model_weights(fitted: mdl.FittedModel) -> list[tuple[str, float]]:
    clf = fitted.model.stages[-1]
    names = selected_names(fitted)
    vals = mdl.importances(clf, len(names))
    return list(zip(names, vals))


def global_weights(per_row: DataFrame, explainer: str) -> DataFrame:
    """Mean absolute per-row weight of each feature."""
    return per_row.groupBy("feature").agg(F.avg(F.abs("weight")).alias("weight")) \
        .select(F.lit(explainer).alias("explainer"), "feature", "weight")


def top_features(weights: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` leading features per explainer by absolute weight (ties by name), with rank."""
    w = Window.partitionBy("explainer").orderBy(F.abs("weight").desc(), F.col("feature").asc())
    return weights.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n) \
        .select("explainer", "rank", "feature", "weight")
