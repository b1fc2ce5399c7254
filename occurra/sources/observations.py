"""The clean event table: one valid row per event, built from the raw delivery feed.

The feed repeats rows, delivers corrections of a measurement as a later delivery of the
same ``event_id`` and sometimes lacks the event age. Per event the latest delivery wins
(ties on ``recorded_at``: the greater cleaned value, NULL lowest). Winners without an
age go to quarantine. The reduction is a ``max(struct)`` for each ``event_id``. Its strings
need sorted rows, and event ids are close to unique, so rows are dealt by ``event_id`` first,
into partitions that are small enough to be sorted in memory, however large the feed is.

The stored table is bucketed by a hash of ``event_id`` into ``event_bucket`` folders, so
a later batch can be merged by rewriting only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean_value, trim_id
from ..session import work_path

EVENT_COLUMNS = ["event_id", "medical_record_number", "age_in_days", "condition_class", "context",
                 "code", "description", "numeric_value", "recorded_at"]
# Order of a delivery: later recorded_at first, then the greater value; the remaining
# fields only make the choice among identical-looking deliveries deterministic.
_ORDER = ["recorded_at", "numeric_value", "medical_record_number", "age_in_days", "condition_class",
          "context", "code", "description"]
N_EVENT_BUCKETS = 64
#: So many deliveries are sorted in memory, with room for other tasks.
ROWS_PER_SORT = 100_000
ROWS_PER_BUCKET_FILE = 400_000


def _cleaned(raw: DataFrame) -> DataFrame:
    return raw.select(
        "event_id", trim_id("medical_record_number").alias("medical_record_number"), "age_in_days",
        "condition_class", "context", "code", "description",
        clean_value("numeric_value").alias("numeric_value"), "recorded_at")


def latest_deliveries(raw: DataFrame, described: bool = True) -> DataFrame:
    """One row per event_id: its winning delivery, cleaned; the age may still be NULL.

    Unless ``described``, only events without a code keep their description. It is the longest column and the last in the
    order of deliveries, after the code, so the others are the same without it and fewer bytes are shuffled.
    """
    rows = _cleaned(raw)
    if not described:
        rows = rows.withColumn("description", F.when(F.col("code").isNull(), F.col("description")))
    return _latest(rows.repartition(1 + raw.count() // ROWS_PER_SORT, "event_id"), ["event_id"])


def _latest(dealt: DataFrame, by: list[str]) -> DataFrame:
    best = dealt.groupBy(*by).agg(F.max(F.struct(*_ORDER)).alias("d"))
    return best.select(*by, "d.*").select(*EVENT_COLUMNS, *(c for c in by if c != "event_id"))


def _latest_by_bucket(raw: DataFrame) -> DataFrame:
    """The winning deliveries with their ``event_bucket``, each bucket dealt to as few tasks, and so files, as its size asks for."""
    parts = 1 + raw.count() // (N_EVENT_BUCKETS * ROWS_PER_BUCKET_FILE)
    rows = _bucketed(_cleaned(raw)).withColumn("part", F.pmod(F.hash("event_id"), F.lit(parts)))
    return _latest(rows.repartition(N_EVENT_BUCKETS * parts, "event_bucket", "part"), ["event_bucket", "part", "event_id"]).drop("part")


def clean_events(raw: DataFrame, described: bool = True) -> DataFrame:
    """The clean event table: winners that carry an age."""
    return latest_deliveries(raw, described).where(F.col("age_in_days").isNotNull())


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Events whose winning delivery lacks ``age_in_days``."""
    return latest_deliveries(raw).where(F.col("age_in_days").isNull())


def _bucketed(df: DataFrame) -> DataFrame:
    return df.withColumn("event_bucket", F.pmod(F.xxhash64("event_id"), F.lit(N_EVENT_BUCKETS)).cast("int"))


def ingest(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Reduce the feed, write the winning deliveries by event bucket and the quarantine."""
    _latest_by_bucket(raw).write.mode("overwrite").partitionBy("event_bucket").parquet(table_path)
    read_state(raw.sparkSession, table_path).where(F.col("age_in_days").isNull()) \
        .write.mode("overwrite").parquet(quarantine_path)


def read_state(spark: SparkSession, table_path: str) -> DataFrame:
    from .tables import SCHEMAS
    from pyspark.sql import types as T
    schema = T.StructType(SCHEMAS["observations"].fields + [T.StructField("event_bucket", T.IntegerType())])
    return spark.read.schema(schema).parquet(table_path)


def read_clean(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean event table as stored: winners with an age, one row per event_id."""
    return read_state(spark, table_path).where(F.col("age_in_days").isNotNull()).select(*EVENT_COLUMNS)


def merge_batch(spark: SparkSession, table_path: str, batch_raw: DataFrame) -> None:
    """Merge later deliveries into the stored table by event_id.

    Only the event buckets the batch touches are read, reduced together with the batch and
    rewritten (dynamic partition overwrite). The merged buckets are first written to a
    staging location, which cuts the lineage so the table is never read and overwritten by
    the same job. Merging the same batch twice leaves the table unchanged.
    """
    touched = [r[0] for r in _bucketed(batch_raw.select("event_id")).select("event_bucket").distinct().collect()]
    if not touched:
        return
    current = read_state(spark, table_path).where(F.col("event_bucket").isin(touched))
    staging = work_path(spark, "merge-staging")
    _latest_by_bucket(current.select(*EVENT_COLUMNS).unionByName(batch_raw.select(*EVENT_COLUMNS))).write.mode("overwrite").partitionBy("event_bucket").parquet(staging)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        read_state(spark, staging).write.mode("overwrite").partitionBy("event_bucket").parquet(table_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
