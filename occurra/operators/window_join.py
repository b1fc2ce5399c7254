"""Interval join of occurrences with their patient's events in a window of day offsets.

``offset = event age - index age``; a window ``[lo, hi]`` includes both ends.

Plan: an equi-join on ``(patient, age bucket)`` plus a residual range test. Events carry
one bucket, ``floor(age / bucket_days)``; each occurrence is exploded to the few buckets
its window touches. The bucket keeps every event-occurrence pair exactly once, and it
splits a heavily monitored patient's events over many join keys (a patient followed for
years with a 90-day bucket spreads over dozens of partitions), so one patient holding a
large share of all events does not become one task. Adaptive skew-join splitting covers
what remains. Occurrences are the small side; the planner broadcasts them only when
their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import MRN

DEFAULT_BUCKET_DAYS = 90


def window_join(occurrences: DataFrame, events: DataFrame, lo: int, hi: int,
                bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Pairs ``(occurrence, event)`` of one patient with ``lo <= offset <= hi``.

    ``occurrences``: ``KEY``. ``events``: clean events (any columns, with ``event_id``,
    ``medical_record_number`` and ``age_in_days``). Output: ``KEY``, ``event_id``,
    ``offset`` and the remaining event columns.
    """
    if lo > hi:
        raise ValueError(f"empty window [{lo}, {hi}]")
    b = F.lit(bucket_days)
    ev_cols = [c for c in events.columns if c not in (MRN, "age_in_days")]
    ev = events.select(MRN, F.col("age_in_days").alias("_event_age"), *ev_cols) \
        .withColumn("_bucket", F.floor(F.col("_event_age") / b).cast("int"))
    occ = occurrences.select(MRN, F.col("age_in_days").alias("_index_age")).withColumn(
        "_bucket", F.explode(F.sequence(F.floor((F.col("_index_age") + lo) / b).cast("int"),
                                        F.floor((F.col("_index_age") + hi) / b).cast("int"))))
    joined = ev.join(occ.hint("shuffle_hash"), [MRN, "_bucket"], "inner") \
        .withColumn("offset", (F.col("_event_age") - F.col("_index_age")).cast("int")) \
        .where(F.col("offset").between(lo, hi))
    rest = [c for c in ev_cols if c != "event_id"]
    return joined.select(MRN, F.col("_index_age").alias("age_in_days"), "event_id", "offset", *rest)


def assign_windows(pairs: DataFrame, windows: list[tuple[int, int]]) -> DataFrame:
    """One row per pair and window containing its offset, with ``window_start, window_end``."""
    arr = F.array(*[F.struct(F.lit(int(s)).alias("window_start"), F.lit(int(e)).alias("window_end"))
                    for s, e in windows])
    inside = F.filter(arr, lambda w: (F.col("offset") >= w["window_start"]) & (F.col("offset") <= w["window_end"]))
    return pairs.withColumn("_w", F.explode(inside)) \
        .withColumn("window_start", F.col("_w.window_start")).withColumn("window_end", F.col("_w.window_end")) \
        .drop("_w")


def assign_bins(pairs: DataFrame, start: int, end: int, bin_size: int) -> DataFrame:
    """Half-open bins of ``bin_size`` days from ``start``; the last is clipped at ``end``.

    A bin starting at ``w`` covers days ``w .. min(w + size - 1, end)``. ``floor`` (not
    integer division) keeps negative offsets in the right bin.
    """
    inside = pairs.where(F.col("offset").between(start, end))
    bstart = F.lit(start) + F.floor((F.col("offset") - F.lit(start)) / F.lit(bin_size)).cast("int") * F.lit(bin_size)
    return inside.withColumn("window_start", bstart.cast("int")) \
        .withColumn("window_end", F.least(F.col("window_start") + F.lit(bin_size - 1), F.lit(end)).cast("int"))


def window_span(windows: list[tuple[int, int]]) -> tuple[int, int]:
    return min(s for s, _ in windows), max(e for _, e in windows)
