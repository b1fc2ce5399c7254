"""How diagnoses follow an index event, and one another, over patients' histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import MRN
from ..functions.columns import safe_ratio

HORIZONS = (30, 90, 365)


def complication_curves(occurrences: DataFrame, events: DataFrame, condition_class: str = "Diagnosis",
                        horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Kaplan-Meier estimate of a first diagnosis within each horizon after the index event, per context and code.

    An occurrence is followed until its patient's last event of any class, and is at risk of a diagnosis that the
    patient did not have on or before the index day. Those at risk are never listed per diagnosis: their number on a
    day is that of all followed occurrences, less those that left because they had the diagnosis. So rows grow with
    the diagnoses that patients have, and all sums run over at most one row per diagnosis and day.
    """
    last_day = max(horizons)
    ends = events.groupBy(MRN).agg(F.max("age_in_days").alias("_last"))
    followed = occurrences.join(ends, MRN).where("_last > age_in_days") \
        .select(MRN, "age_in_days", F.least(F.col("_last") - F.col("age_in_days"), F.lit(last_day)).alias("_end"))
    coded = events.where((F.col("condition_class") == condition_class) & F.col("code").isNotNull())
    first = coded.groupBy(MRN, "context", "code").agg(F.min("age_in_days").alias("_first"))
    onset = F.col("_first") - F.col("age_in_days")

    def change(day, left, onsets):
        return F.struct(day.cast("int").alias("day"), F.lit(left).alias("left"), onsets.cast("int").alias("onsets"))

    # One who has the diagnosis is missing from the day after its onset (from day 1 if it came before) to the end of follow-up.
    changes = F.array(change(F.greatest(onset, F.lit(0)) + 1, 1, F.lit(0)), change(F.col("_end") + 1, -1, F.lit(0)),
                      change(onset, 0, F.lit(1)))
    pairs = followed.join(first, MRN).where(onset <= last_day)
    days = pairs.select("context", "code", F.explode(changes).alias("c")).select("context", "code", "c.*").where("day > 0") \
        .groupBy("context", "code", "day").agg(F.sum("left").alias("left"), F.sum("onsets").alias("onsets"))
    days = days.withColumn("gone", F.sum("left").over(Window.partitionBy("context", "code").orderBy("day")))
    # Both tables have at most one row per day up to the longest horizon.
    ending = followed.groupBy("_end").agg(F.count(F.lit(1)).alias("n"))
    present = ending.select("n", F.explode(F.sequence(F.lit(1), "_end")).alias("day")).groupBy("day").agg(F.sum("n").alias("present"))
    days = days.join(F.broadcast(present), "day")
    staying = 1 - F.when(F.col("onsets") > 0, F.col("onsets") / (F.col("present") - F.col("gone"))).otherwise(0.0)
    sums = [F.sum(F.when(F.col("day") == 1, F.col("gone"))).alias("_had")]
    for h in horizons:
        within = F.col("day") <= h
        sums += [F.sum(F.when(within, F.col("onsets")).otherwise(0)).alias(f"_onsets{h}"),
                 F.product(F.when(within, staying).otherwise(1.0)).alias(f"_free{h}")]
    curves = first.select("context", "code").distinct().join(days.groupBy("context", "code").agg(*sums), ["context", "code"], "left")
    at_risk = followed.agg(F.count(F.lit(1))).scalar() - F.coalesce("_had", F.lit(0))
    rows = F.array(*[F.struct(F.lit(h).alias("horizon_days"), F.coalesce(f"_onsets{h}", F.lit(0)).alias("n_onsets"),
                              (1 - F.coalesce(f"_free{h}", F.lit(1.0))).alias("p")) for h in horizons])
    return curves.select("context", "code", at_risk.alias("n_at_risk"), F.explode(rows).alias("r")).select(
        "context", "code", "r.horizon_days", "n_at_risk", "r.n_onsets", F.when(F.col("n_at_risk") > 0, F.col("r.p")).alias("probability"))


def diagnosis_trajectories(events: DataFrame, condition_class: str = "Diagnosis", min_share: float = 0.01) -> DataFrame:
    """Ordered pairs of diagnoses that at least ``min_share`` of all patients first had in that order, on different days.

    A pair can only be that common if both of its diagnoses are, so rarer ones are dropped before patients' diagnoses
    are paired. ``lift`` compares the patients having both with what independent diagnoses would give.
    """
    n = events.agg(F.count_distinct(MRN)).scalar()
    name = F.concat_ws("__", "context", "code")
    first = events.where((F.col("condition_class") == condition_class) & F.col("code").isNotNull()) \
        .groupBy(MRN, name.alias("diagnosis")).agg(F.min("age_in_days").alias("day"))
    holders = first.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_share * n)
    common = first.join(holders.select("diagnosis"), "diagnosis", "left_semi")
    a = common.select(MRN, F.col("diagnosis").alias("a"), F.col("day").alias("day_a"))
    b = common.select(MRN, F.col("diagnosis").alias("b"), F.col("day").alias("day_b"))
    gap = F.col("day_b") - F.col("day_a")
    pairs = a.join(b, MRN).where("a < b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("both"), F.count_if(gap > 0).alias("ab"), F.count_if(gap < 0).alias("ba"),
        F.median(F.when(gap > 0, gap)).alias("days_ab"), F.median(F.when(gap < 0, -gap)).alias("days_ba"))

    def ordered(x, y):
        return F.struct(F.col(x).alias("first_diagnosis"), F.col(y).alias("second_diagnosis"), F.col(x + y).alias("n_forward"),
                        F.col(y + x).alias("n_backward"), F.col(f"days_{x}{y}").alias("median_days"))

    rows = pairs.select("both", F.explode(F.array(ordered("a", "b"), ordered("b", "a"))).alias("r")).select("both", "r.*") \
        .where((F.col("n_forward") > 0) & (F.col("n_forward") >= min_share * n))
    for side in ("first", "second"):
        rows = rows.join(holders.select(F.col("diagnosis").alias(f"{side}_diagnosis"), F.col("n").alias(f"n_{side}")), f"{side}_diagnosis")
    return rows.select("first_diagnosis", "second_diagnosis", "n_forward", "n_backward",
                       (F.col("both") - F.col("n_forward") - F.col("n_backward")).alias("n_same_day"), "median_days",
                       safe_ratio(n * F.col("both").cast("double"), F.col("n_first").cast("double") * F.col("n_second")).alias("lift"))
