"""Feature extraction in long form: ``(KEY, window_start, window_end, feature, value)``.

Five block types share one plan: filter the clean events (pushed into the scan), join
them once to the occurrences over the widest window, assign each pair to every window or
bin that contains its offset, and aggregate per occurrence, window and feature identity.
Rare identities are removed by coverage: occurrences having the identity in a window or
bin, divided by the number of distinct cohort occurrences.

The number of identities a threshold keeps is bounded: each occurrence contributes its
own identities, so at most ``(average identities per occurrence) / threshold`` survive,
whatever the cohort size. That bound is what lets a kept catalog reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..functions.columns import coded_identity, measurement_identity
from .window_join import assign_bins, assign_windows, window_join, window_span

MEASURED_CLASSES = ["LabValue", "VitalSign"]
CODED_CLASSES = ["Diagnosis", "Drug", "Procedure"]
WIN = ["window_start", "window_end"]
FEATURE_COLUMNS = [*KEY, "window_start", "window_end", "feature", "value"]


def builtin_aggregates(names=("min", "max", "mean", "median", "sum", "count", "std")) -> dict[str, Column]:
    """Named aggregates over the ``value`` of the events in a window (``offset`` is also visible)."""
    v = F.col("value")
    table = {"min": F.min(v), "max": F.max(v), "mean": F.avg(v), "median": F.median(v),
             "sum": F.sum(v), "count": F.count(v), "std": F.stddev_samp(v)}
    return {n: table[n] for n in names}


def measured_events(events: DataFrame, classes=MEASURED_CLASSES) -> DataFrame:
    """Lab and vital events with a value, with their series identity."""
    return events.where(F.col("condition_class").isin(classes) & F.col("numeric_value").isNotNull()) \
        .select("event_id", "medical_record_number", "age_in_days",
                measurement_identity().alias("identity"), F.col("numeric_value").alias("value"))


def coded_events(events: DataFrame, classes=CODED_CLASSES) -> DataFrame:
    """Coded diagnoses, drugs and procedures with their identity; events without a code are skipped."""
    return events.where(F.col("condition_class").isin(classes)) \
        .select("event_id", "medical_record_number", "age_in_days", coded_identity().alias("identity")) \
        .where(F.col("identity").isNotNull())


def _pairs_in_windows(occ, ev, windows):
    lo, hi = window_span(windows)
    return assign_windows(window_join(occ, ev, lo, hi), windows)


def _pairs_in_bins(occ, ev, start, end, bin_size):
    return assign_bins(window_join(occ, ev, start, end), start, end, bin_size)


def _aggregate(pairs: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    return pairs.groupBy(*KEY, *WIN, "identity").agg(*[c.alias(n) for n, c in aggregates.items()])


def unpivot(grouped: DataFrame, names) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(n).alias("agg"), F.col(n).cast("double").alias("value")) for n in names])
    return grouped.select(*KEY, *WIN, "identity", F.explode(arr).alias("_a")) \
        .select(*KEY, *WIN, "identity", F.concat(F.col("_a.agg"), F.lit("__"), F.col("identity")).alias("feature"),
                F.col("_a.value").alias("value"))


def identity_coverage(grouped: DataFrame, n_cohort: int) -> DataFrame:
    """Per window and identity: occurrences having it, one row each in ``grouped``, and their share of the cohort."""
    return grouped.groupBy(*WIN, "identity").agg(F.count(F.lit(1)).alias("n_occurrences")) \
        .withColumn("coverage", F.col("n_occurrences") / F.lit(float(n_cohort)))


def keep_covered(grouped: DataFrame, n_cohort: int, min_coverage: float | None) -> DataFrame:
    """Rows of identities that reach the coverage; their catalog is bounded, so it is sent to the rows."""
    if min_coverage is None:
        return grouped
    kept = identity_coverage(grouped, n_cohort).where(F.col("coverage") >= F.lit(float(min_coverage)))
    return grouped.join(F.broadcast(kept.select(*WIN, "identity")), [*WIN, "identity"], "left_semi")


def numeric_groups(occ, events, windows, aggregates=None, bins=None) -> DataFrame:
    aggregates = aggregates or builtin_aggregates()
    ev = measured_events(events)
    pairs = _pairs_in_bins(occ, ev, *bins) if bins else _pairs_in_windows(occ, ev, windows)
    return _aggregate(pairs, aggregates)


def numeric_features(occ: DataFrame, events: DataFrame, windows: list[tuple[int, int]],
                     aggregates: Mapping[str, Column] | None = None, min_coverage: float | None = None,
                     n_cohort: int | None = None, with_identity: bool = False) -> DataFrame:
    """Aggregates of each lab or vital series per occurrence, window and identity.

    ``aggregates`` maps a name to an aggregate ``Column`` over ``value`` (and ``offset``);
    callers add their own this way. Output ``feature`` is ``<aggregate>__<identity>``.
    """
    aggregates = aggregates or builtin_aggregates()
    g = numeric_groups(occ, events, windows, aggregates)
    g = keep_covered(g, n_cohort if n_cohort is not None else occ.count(), min_coverage) if min_coverage else g
    out = unpivot(g, list(aggregates))
    return out if with_identity else out.select(*FEATURE_COLUMNS)


def numeric_binned_features(occ, events, start: int, end: int, bin_size: int = 30,
                            aggregates: Mapping[str, Column] | None = None, min_coverage: float | None = None,
                            n_cohort: int | None = None, with_identity: bool = False) -> DataFrame:
    """``numeric_features`` per consecutive bin of ``bin_size`` days inside ``[start, end]``."""
    aggregates = aggregates or builtin_aggregates(("mean", "count"))
    g = numeric_groups(occ, events, None, aggregates, bins=(start, end, bin_size))
    g = keep_covered(g, n_cohort if n_cohort is not None else occ.count(), min_coverage) if min_coverage else g
    out = unpivot(g, list(aggregates))
    return out if with_identity else out.select(*FEATURE_COLUMNS)


def _coded_groups(occ, events, windows=None, bins=None) -> DataFrame:
    ev = coded_events(events)
    pairs = _pairs_in_bins(occ, ev, *bins) if bins else _pairs_in_windows(occ, ev, windows)
    # Clean events are one row per event_id, so a row count is the number of distinct events.
    return pairs.groupBy(*KEY, *WIN, "identity").agg(F.count(F.lit(1)).alias("count"))


def occurring_features(occ: DataFrame, events: DataFrame, windows: list[tuple[int, int]],
                       min_coverage: float | None = None, n_cohort: int | None = None,
                       with_identity: bool = False) -> DataFrame:
    """How many distinct coded events of each identity fall in each window: ``count__<identity>``."""
    g = _coded_groups(occ, events, windows=windows)
    g = keep_covered(g, n_cohort if n_cohort is not None else occ.count(), min_coverage) if min_coverage else g
    out = unpivot(g, ["count"])
    return out if with_identity else out.select(*FEATURE_COLUMNS)


def occurring_binned_features(occ, events, start: int, end: int, bin_size: int = 30,
                              min_coverage: float | None = None, n_cohort: int | None = None,
                              with_identity: bool = False) -> DataFrame:
    g = _coded_groups(occ, events, bins=(start, end, bin_size))
    g = keep_covered(g, n_cohort if n_cohort is not None else occ.count(), min_coverage) if min_coverage else g
    out = unpivot(g, ["count"])
    return out if with_identity else out.select(*FEATURE_COLUMNS)


def block_groups(occ: DataFrame, events: DataFrame, blocks: list[tuple[str, int, int]], bin_size: int,
                 aggregates: Mapping[str, Column]) -> DataFrame:
    """Groups of several blocks from one pass over the events: ``KEY, block, WIN, identity`` and the aggregates.

    ``block`` is the place in ``blocks``, each a feature type with its first and last day. Events are joined once, over the
    widest span, and each pair goes to every window or bin of its kind that holds it. A coded event has the value 1.
    """
    coded = F.col("condition_class").isin(CODED_CLASSES)
    ev = events.where(coded | F.col("condition_class").isin(MEASURED_CLASSES) & F.col("numeric_value").isNotNull()).select(
        "event_id", "medical_record_number", "age_in_days", coded.alias("coded"),
        F.when(coded, coded_identity()).otherwise(measurement_identity()).alias("identity"),
        F.when(coded, 1.0).otherwise(F.col("numeric_value")).alias("value")) \
        .where("not coded or identity is not null")
    places = []
    for i, (kind, start, end) in enumerate(blocks):
        first, last = F.lit(start), F.lit(end)
        if kind.endswith("_binned"):
            first = (start + F.floor((F.col("offset") - start) / bin_size) * bin_size).cast("int")
            last = F.least(first + (bin_size - 1), last)
        holds = (F.col("coded") == F.lit(kind.startswith("occurring"))) & F.col("offset").between(start, end)
        places.append(F.when(holds, F.struct(F.lit(i).alias("block"), first.alias("window_start"), last.alias("window_end"))))
    pairs = window_join(occ, ev, *window_span([(start, end) for _, start, end in blocks]))
    return pairs.withColumn("_p", F.explode(F.array_compact(F.array(*places)))).select("*", "_p.*") \
        .groupBy(*KEY, "block", *WIN, "identity").agg(*[c.alias(n) for n, c in aggregates.items()])


def feature_coverage(rows: DataFrame, n_cohort: int, min_coverage: float) -> DataFrame:
    """Features of long rows present in at least ``min_coverage`` of the cohort, per window."""
    cov = rows.select(*KEY, *WIN, "feature").distinct().groupBy(*WIN, "feature") \
        .agg(F.count(F.lit(1)).alias("n_occurrences")) \
        .withColumn("coverage", F.col("n_occurrences") / F.lit(float(n_cohort)))
    return cov.where(F.col("coverage") >= F.lit(float(min_coverage)))


def clip_by_identity(rows: DataFrame, n_cohort: int, min_coverage: float, group_cols=("feature_type", *WIN)) -> DataFrame:
    """Drop rows whose identity covers less than ``min_coverage`` of the cohort in its group."""
    g = list(c for c in group_cols if c in rows.columns)
    r = rows.withColumn("_identity", F.expr("substr(feature, instr(feature, '__') + 2)"))
    cov = r.select(*KEY, *g, "_identity").distinct().groupBy(*g, "_identity").agg(F.count(F.lit(1)).alias("_n"))
    kept = cov.where(F.col("_n") / F.lit(float(n_cohort)) >= F.lit(float(min_coverage))).select(*g, "_identity")
    return r.join(kept, [*g, "_identity"], "left_semi").drop("_identity")


def time_series_extract(occ, events, start: int, end: int, min_coverage: float | None = None,
                        n_cohort: int | None = None) -> DataFrame:
    """Every measured value of each series in the window per occurrence, rare series dropped."""
    ev = measured_events(events)
    pairs = window_join(occ, ev, start, end)
    if min_coverage:
        n = n_cohort if n_cohort is not None else occ.count()
        cov = pairs.select(*KEY, "identity").distinct().groupBy("identity").agg(F.count(F.lit(1)).alias("_n"))
        kept = cov.where(F.col("_n") / F.lit(float(n)) >= F.lit(float(min_coverage))).select("identity")
        pairs = pairs.join(kept, "identity", "left_semi")
    return pairs.select(*KEY, F.col("identity").alias("series"), "event_id", "offset", "value")


def series_coverage(occ, events, start: int, end: int, n_cohort: int, min_coverage: float) -> DataFrame:
    """Series measured for at least ``min_coverage`` of the cohort, an occurrence counted once."""
    pairs = window_join(occ, measured_events(events), start, end)
    per_occ = pairs.groupBy(*KEY, "identity").agg(F.count(F.lit(1)).alias("_v"))
    cov = per_occ.groupBy(F.col("identity").alias("series")).agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.sum("_v").alias("n_values")) \
        .withColumn("coverage", F.col("n_occurrences") / F.lit(float(n_cohort)))
    return cov.where(F.col("coverage") >= F.lit(float(min_coverage)))


def time_series_features(series_rows: DataFrame) -> DataFrame:
    """Reduce each series of an occurrence: slope per day, first, last, mean and count.

    Two partial aggregates: per offset (sum, count), then per series. The slope is the
    least-squares slope from the moment sums; NULL under two distinct offsets.
    """
    per_offset = series_rows.groupBy(*KEY, "series", "offset").agg(
        F.count("value").alias("c"), F.sum("value").alias("s"))
    x = F.col("offset").cast("double")
    g = per_offset.groupBy(*KEY, "series").agg(
        F.sum("c").alias("n"), F.sum("s").alias("sy"), F.sum(x * F.col("c")).alias("sx"),
        F.sum(x * F.col("s")).alias("sxy"), F.sum(x * x * F.col("c")).alias("sxx"),
        F.count(F.lit(1)).alias("n_offsets"),
        F.min_by(F.col("s") / F.col("c"), F.col("offset")).alias("first"),
        F.max_by(F.col("s") / F.col("c"), F.col("offset")).alias("last"))
    n = F.col("n").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("n_offsets") >= 2) & (den != 0), (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    return g.select(*KEY, "series", slope.alias("slope"), "first", "last",
                    (F.col("sy") / n).alias("mean"), F.col("n").cast("long").alias("count"))
