"""Keep occurring-feature counts of a static cohort current while events stream in.

Per micro-batch: merge the deliveries into the clean event table, then recompute the
counts of the patients that the batch names, or from whom a correction takes an event,
and replace their rows. The feature table is partitioned by a hash bucket of the patient,
so the replacement is a dynamic partition overwrite of the touched buckets. Recomputing
from the clean table (rather than adding batch counts) makes repeats and corrections count
once. The buckets to refresh are written down before the merge, as a batch that is replayed
after a crash can no longer see whom its events belonged to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import KEY, MRN
from ..functions.columns import trim_id
from ..operators import features as feat
from ..sources import observations as obs_src
from ..sources import store
from ..session import work_path
from .ingest import feed_stream, merge_into_clean_table, table_exists

N_PATIENT_BUCKETS = 64
FEATURE_TABLE = ("medical_record_number string, age_in_days int, window_start int, window_end int, "
                 "feature string, value double, patient_bucket int")


def patient_bucket(c="medical_record_number") -> F.Column:
    return F.pmod(F.xxhash64(F.col(c)), F.lit(N_PATIENT_BUCKETS)).cast("int")


def refresh_features(spark: SparkSession, occurrences: DataFrame, clean_path: str, feature_path: str,
                     buckets: list[int], windows) -> None:
    """Recompute the occurring features of the patients in ``buckets`` and replace their partitions."""
    occ = occurrences.withColumn("patient_bucket", patient_bucket()).where(F.col("patient_bucket").isin(buckets)) \
        .select(*KEY)
    events = obs_src.read_clean(spark, clean_path).where(patient_bucket().isin(buckets))
    rows = feat.occurring_features(occ, events, windows).withColumn("patient_bucket", patient_bucket())
    # A row without a patient stands in every bucket, so that a bucket left without features is replaced as well.
    marks = spark.createDataFrame([(b,) for b in buckets], "patient_bucket int")
    # Dealt by bucket, so that a task writes a few files and not one for every bucket.
    rows = rows.unionByName(marks, allowMissingColumns=True).hint("rebalance", "patient_bucket")
    staging = work_path(spark, "feature-staging")
    rows.write.mode("overwrite").partitionBy("patient_bucket").parquet(staging)
    staged = spark.read.schema(FEATURE_TABLE).parquet(staging)
    with store.dynamic_overwrite(spark):
        staged.write.mode("overwrite").partitionBy("patient_bucket").parquet(feature_path)


def touched_buckets(spark: SparkSession, batch: DataFrame, clean_path: str, path: str) -> list[int]:
    """Buckets of the patients that a batch names or that hold its events so far, as first written down for this batch."""
    if not table_exists(spark, f"{path}/_SUCCESS"):
        patients = batch.select(trim_id(MRN).alias(MRN))
        if table_exists(spark, clean_path):
            holders = obs_src.read_clean(spark, clean_path).join(batch.select("event_id"), "event_id", "left_semi")
            patients = patients.unionByName(holders.select(MRN))
        patients.select(patient_bucket().alias("bucket")).distinct().write.mode("overwrite").parquet(path)
    return [r[0] for r in spark.read.schema("bucket int").parquet(path).collect()]


def start_feature_stream(spark: SparkSession, occurrences: DataFrame, source: str, clean_path: str,
                         feature_path: str, checkpoint: str, windows, max_files_per_trigger: int = 1) -> StreamingQuery:
    occurrences = occurrences.select(*KEY).cache()

    def on_batch(df: DataFrame, epoch_id: int) -> None:
        buckets = touched_buckets(spark, df, clean_path, f"{feature_path.rstrip('/')}_touched/batch={epoch_id}")
        merge_into_clean_table(spark, clean_path, clean_path.rstrip("/") + "_quarantine", df)
        if buckets:
            refresh_features(spark, occurrences, clean_path, feature_path, buckets, windows)

    return feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(on_batch) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_feature_table(spark: SparkSession, feature_path: str) -> DataFrame:
    return spark.read.schema(FEATURE_TABLE).parquet(feature_path).where(F.col(MRN).isNotNull()).drop("patient_bucket")
