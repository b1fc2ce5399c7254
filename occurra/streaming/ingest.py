"""Stream the delivery feed into the clean event table.

Each micro-batch is merged by ``event_id`` into the stored table (only the event buckets
it touches are rewritten). The merge keeps, per event, the latest delivery, so it is
idempotent: a batch replayed after a failure or restart changes nothing, and the
checkpoint's offsets make a restarted query resume after the last committed batch.
Late deliveries and corrections are simply later deliveries of an event_id; no
watermark is needed because the state lives in the table, not in operator state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources import observations as obs_src
from ..sources.tables import SCHEMAS


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def merge_into_clean_table(spark: SparkSession, table_path: str, quarantine_path: str, batch: DataFrame) -> None:
    """Merge one batch of raw deliveries; the first batch creates the table."""
    if not table_exists(spark, table_path):
        obs_src.ingest(batch, table_path, quarantine_path)
    else:
        obs_src.merge_batch(spark, table_path, batch)


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The raw feed as a stream of Parquet files, read with the declared schema, oldest files first."""
    return spark.readStream.schema(SCHEMAS["observations"]).option("maxFilesPerTrigger", max_files_per_trigger) \
        .parquet(source)


def start_clean_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume, from ``checkpoint``) the stream that keeps the clean table current."""
    quarantine = table_path.rstrip("/") + "_quarantine"

    def on_batch(df: DataFrame, epoch_id: int) -> None:
        merge_into_clean_table(spark, table_path, quarantine, df)

    w = feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(on_batch) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
