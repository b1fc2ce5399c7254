"""Risk analyses: outcome rate with and without a trait, and risk groups by quantile."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY
from ..functions.columns import MAX_PLAUSIBLE_AGE_DAYS, age_years, safe_ratio


def risk_change(feature_rows: DataFrame, kept_features: DataFrame, population: DataFrame) -> DataFrame:
    """Per trait: incidence where it is present (value > 0), where it is absent, and their ratio.

    ``feature_rows``: long rows ``KEY, feature, value`` of one window (absent rows mean 0).
    ``kept_features``: the traits to report (``feature``). ``population``: ``KEY, label``
    with a non-null label. Absent traits are never materialised: the "without" arm is the
    population total minus the "with" arm, so the job is one aggregate per trait.
    """
    totals = population.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).collect()[0]
    n_total, pos_total = int(totals["n"]), int(totals["pos"] or 0)
    with_arm = feature_rows.where(F.col("value") > 0).select(*KEY, "feature").distinct() \
        .join(population, KEY, "inner").groupBy("feature") \
        .agg(F.count(F.lit(1)).alias("n_with"), F.sum("label").alias("positives_with"))
    out = kept_features.select("feature").distinct().join(with_arm, "feature", "left") \
        .withColumn("n_with", F.coalesce("n_with", F.lit(0)).cast("long")) \
        .withColumn("positives_with", F.coalesce("positives_with", F.lit(0)).cast("long")) \
        .withColumn("n_without", (F.lit(n_total) - F.col("n_with")).cast("long")) \
        .withColumn("positives_without", (F.lit(pos_total) - F.col("positives_with")).cast("long"))
    out = out.withColumn("trait_incidence_rate", safe_ratio(F.col("positives_with"), F.col("n_with"))) \
        .withColumn("no_trait_incidence_rate", safe_ratio(F.col("positives_without"), F.col("n_without"))) \
        .withColumn("change", safe_ratio(F.col("trait_incidence_rate"), F.col("no_trait_incidence_rate")))
    return out.select(F.col("feature").alias("trait"), "n_with", "n_without", "positives_with",
                      "trait_incidence_rate", "no_trait_incidence_rate", "change")


def rank_risk_changes(changes: DataFrame, prefix: str, top_n: int) -> DataFrame:
    """Top ``top_n`` traits with the given name prefix by change (nulls last), n_with, code."""
    order = [F.col("change").desc_nulls_last(), F.col("n_with").desc(), F.col("code").asc()]
    cand = changes.where(F.col("trait").startswith(prefix)) \
        .withColumn("code", F.expr(f"substr(trait, {len(prefix) + 1})"))
    top = cand.orderBy(*order).limit(top_n)
    # The window runs over at most top_n rows left by the distributed top-k above.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("rank", "code", "n_with", "positives_with", "trait_incidence_rate", "change")


def exact_quantiles(scores: DataFrame, col: str, probs, ranges: int = 1000) -> list[float]:
    """Quantiles at positions ``p * (n - 1)`` by linear interpolation, without one task reading all scores.

    Rows are counted by distinct score, and these counts by score range; only ranges that hold a wanted position are
    sorted, each by itself. Nulls are left out; without any score the list is empty.
    """
    counts = scores.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    cuts = counts.agg(F.percentile_approx("value", [i / ranges for i in range(1, ranges)])).first()[0]
    if not cuts:
        return []
    splits = [-math.inf, *sorted({c for c in cuts if math.isfinite(c)} or {0.0}), math.inf]
    ranged = Bucketizer(splits=splits, inputCol="value", outputCol="range", handleInvalid="keep").transform(counts)
    sizes = {r["range"]: r["n"] for r in ranged.groupBy("range").agg(F.sum("n").alias("n")).collect()}
    places = [p * (sum(sizes.values()) - 1) for p in probs]
    wanted, before = [], 0
    for r in sorted(sizes):
        wanted += [(r, k - before, k) for k in {f(x) for x in places for f in (math.floor, math.ceil)} if before <= k < before + sizes[r]]
        before += sizes[r]
    # At most two positions for each quantile.
    positions = F.broadcast(scores.sparkSession.createDataFrame(wanted, "range double, place long, position long"))
    end = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    found = ranged.join(positions.select("range").distinct(), "range", "left_semi").withColumn("end", end).join(positions, "range") \
        .where((F.col("place") < F.col("end")) & (F.col("place") >= F.col("end") - F.col("n")))
    at = {r["position"]: r["value"] for r in found.select("position", "value").collect()}
    low_high = [(x, at[math.floor(x)], at[math.ceil(x)]) for x in places]
    return [a if a == b else (math.ceil(x) - x) * a + (x - math.floor(x)) * b for x, a, b in low_high]


def quantile_limits(scores: DataFrame, col: str = "risk", probs=(0.2, 0.4, 0.6, 0.8),
                    approximate: bool = False, accuracy: int = 10000) -> list[float]:
    """Quantile limits: exact and interpolated, or from the ``percentile_approx`` sketch."""
    if approximate:
        row = scores.agg(F.percentile_approx(col, list(probs), accuracy).alias("q")).collect()[0]
        return [float(x) for x in row["q"]]
    return exact_quantiles(scores, col, probs)


def assign_risk_groups(scores: DataFrame, limits: list[float], col: str = "risk") -> DataFrame:
    """Q1..Q5 by inclusive upper limits (ties stay together, unlike ``ntile``)."""
    r = F.col(col)
    g = F.when(r <= limits[0], "Q1").when(r <= limits[1], "Q2").when(r <= limits[2], "Q3") \
        .when(r <= limits[3], "Q4").otherwise("Q5")
    return scores.withColumn("risk_group", g)


def risk_groups(scores: DataFrame, approximate: bool = False) -> tuple[DataFrame, list[float]]:
    """Risk groups of ``KEY, risk, ...`` rows; limits taken before implausible ages are dropped."""
    limits = quantile_limits(scores, approximate=approximate)
    out = assign_risk_groups(scores, limits).where(F.col("age_in_days") < MAX_PLAUSIBLE_AGE_DAYS) \
        .withColumn("age_years", age_years())
    return out, limits


def group_profile(rows: DataFrame, features: list[str], group_col: str = "risk_group") -> DataFrame:
    """Distribution of each chosen feature per group; binary when min is 0 and max is 1."""
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])
    long = rows.select(group_col, F.explode(arr).alias("_f")).select(group_col, "_f.feature", "_f.v")
    g = long.groupBy(group_col, "feature").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min"),
        F.median("v").alias("median"), F.max("v").alias("max"))
    return g.withColumn("binary", (F.col("min") == 0) & (F.col("max") == 1))
