"""Which model inputs look different for later index events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..functions.columns import MAX_PLAUSIBLE_AGE_DAYS, safe_ratio
from .history import prediction_times
from .metrics import score_points

FEATURE = ["feature_type", "feature"]


def split_by_date(occurrences: DataFrame, demographics: DataFrame, date: str) -> DataFrame:
    """Occurrences with a known index date and a plausible age; ``later`` is 1 from ``date`` on and else 0."""
    return prediction_times(occurrences.where(F.col("age_in_days") < MAX_PLAUSIBLE_AGE_DAYS), demographics) \
        .select(*KEY, (F.col("due") >= F.lit(date).cast("timestamp")).cast("int").alias("later"))


def feature_drift(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """How often each feature is present, and how its values are spread, before and after a date.

    ``rows``: ``KEY, feature_type, feature, value``. ``periods``: ``KEY, later``. ``distance`` is the greatest difference
    between the two periods' cumulative shares of values. An occurrence without an occurring feature has the value 0, so
    those shares are of all occurrences of a period; these zeros are never written out.
    """
    sizes = periods.agg(F.count_if(F.col("later") == 0).alias("before"), F.count_if(F.col("later") == 1).alias("after")).first()
    dated = rows.join(periods, KEY).select(*FEATURE, "later", F.round("value", 6).alias("value"))
    counts = F.col("feature_type") == "occurring"

    def share(reached: Column, having: Column, size: int) -> Column:
        return safe_ratio(reached, F.when(counts, F.lit(size)).otherwise(having))

    # Shares of values from each distinct value upwards; between two values they don't change.
    gap = F.abs(share(F.col("tp"), F.col("P"), sizes["after"]) - share(F.col("pp") - F.col("tp"), F.col("N"), sizes["before"]))
    found = score_points(dated, FEATURE, "later", "value").groupBy(*FEATURE).agg(
        F.first("N").alias("n_before"), F.first("P").alias("n_after"), F.max(gap).alias("distance"))
    # A feature that neither period has is 0 throughout both.
    nowhere = F.when(counts & F.lit(min(sizes["before"], sizes["after"]) > 0) & F.col("n_before").isNull(), F.lit(0.0))
    n_before, n_after = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n_before", "n_after"))
    return rows.select(*FEATURE).distinct().join(found, FEATURE, "left").select(
        *FEATURE, n_before.alias("n_before"), n_after.alias("n_after"),
        safe_ratio(n_before, F.lit(sizes["before"])).alias("share_before"), safe_ratio(n_after, F.lit(sizes["after"])).alias("share_after"),
        F.coalesce("distance", nowhere).alias("distance"))
