"""Shared access to corpus tables and the word rule that the text operators use."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import work_path

WORD = re.compile(r"[^ \t-\r]+")
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared folder and read it back, so that lost executors cost no recomputation.

    Nothing needs the shuffle files of the write once the table stands, so Spark is told to remove them then.
    """
    spark = df.sparkSession
    path, before = work_path(spark, name), spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 25) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts take about `most` bytes together, so that memory is bounded by the longest text."""
    sizes = np.array([len(t.as_buffer()) for t in batch.column(column)], np.int64)
    part = (np.cumsum(sizes) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
