"""The cohort of index events and the outcome label table, with their stores.

An occurrence is one patient at one index event, keyed by ``(medical_record_number,
age_in_days)``. Patient ids stay strings everywhere: ``"0000000123"`` is not ``"123"``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import KEY
from ..functions.columns import trim_id
from .tables import LABEL_TARGETS

COHORT_SCHEMA = T.StructType([
    T.StructField("medical_record_number", T.StringType()), T.StructField("age_in_days", T.IntegerType()),
    T.StructField("added_at", T.TimestampType())])


def occurrences(index_events: DataFrame) -> DataFrame:
    """Distinct occurrences of the raw cohort, ids trimmed, with the earliest load time."""
    return index_events.groupBy(trim_id("medical_record_number").alias("medical_record_number"),
                                "age_in_days").agg(F.min("added_at").alias("added_at"))


def occurrence_keys(index_events: DataFrame) -> DataFrame:
    return occurrences(index_events).select(*KEY)


def cohort_patients(index_events: DataFrame) -> DataFrame:
    return index_events.select(trim_id("medical_record_number").alias("medical_record_number")).distinct()


def label_table(outcome_labels: DataFrame, targets: list[str] | None = None) -> DataFrame:
    """One row per label key; keys whose rows disagree on any target are left out.

    Identical repeated rows count once. Agreement is tested with a min and a max of the
    target struct per key, a partial aggregate, so no key's rows are collected.
    """
    targets = targets or [c for c in outcome_labels.columns if c not in KEY]
    t = F.struct(*targets)
    g = outcome_labels.groupBy(trim_id("medical_record_number").alias("medical_record_number"), "age_in_days") \
        .agg(F.min(t).alias("lo"), F.max(t).alias("hi"))
    return g.where(F.col("lo").eqNullSafe(F.col("hi"))).select(*KEY, *[F.col("lo." + c).alias(c) for c in targets])


def conflicting_label_keys(outcome_labels: DataFrame) -> DataFrame:
    targets = [c for c in outcome_labels.columns if c not in KEY]
    t = F.struct(*targets)
    g = outcome_labels.groupBy(trim_id("medical_record_number").alias("medical_record_number"), "age_in_days") \
        .agg(F.min(t).alias("lo"), F.max(t).alias("hi"))
    return g.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(*KEY)


def target_labels(outcome_labels: DataFrame, target: str) -> DataFrame:
    """``KEY, label``: the target of each agreeing key, NULL labels included."""
    return label_table(outcome_labels).select(*KEY, F.col(target).cast("int").alias("label"))


def select_target(outcome_labels: DataFrame, target: str | None = None) -> DataFrame:
    """Distinct ``(trimmed id, age, target)`` rows; all targets when none is named."""
    cols = [target] if target else [c for c in outcome_labels.columns if c not in KEY]
    return outcome_labels.select(trim_id("medical_record_number").alias("medical_record_number"),
                                 "age_in_days", *cols).distinct()


def _meta_row(spark: SparkSession, kind: str, comment: str, version: str) -> DataFrame:
    return spark.createDataFrame(
        [(kind, comment, version, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
        "kind string, comment string, version string, created_at timestamp")


def write_cohort(index_events: DataFrame, path: str, comment: str, version: str) -> None:
    """Store the cohort (one row per occurrence) with its comment, version and creation time."""
    occurrences(index_events).write.mode("overwrite").parquet(f"{path}/occurrences")
    _meta_row(index_events.sparkSession, "cohort", comment, version).write.mode("overwrite").parquet(f"{path}/meta")


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COHORT_SCHEMA).parquet(f"{path}/occurrences")


def read_meta(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("kind string, comment string, version string, created_at timestamp").parquet(f"{path}/meta")


LABEL_SCHEMA = T.StructType([T.StructField("medical_record_number", T.StringType()),
                             T.StructField("age_in_days", T.IntegerType())]
                            + [T.StructField(t, T.IntegerType()) for t in LABEL_TARGETS])


def write_labels(outcome_labels: DataFrame, path: str, comment: str, version: str) -> None:
    """Store the label table: agreeing keys in ``labels``, conflicting keys in ``quarantine``."""
    label_table(outcome_labels).write.mode("overwrite").parquet(f"{path}/labels")
    conflicting_label_keys(outcome_labels).write.mode("overwrite").parquet(f"{path}/quarantine")
    _meta_row(outcome_labels.sparkSession, "onset", comment, version).write.mode("overwrite").parquet(f"{path}/meta")


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{path}/labels")
