"""Nearest vectors by inner product, with cross-polytope hashing and exact reranking.

Vectors are scaled to unit length and turned by pseudo-random rotations, which are sign flips and fast Hadamard
transforms. The largest coordinate and its sign name a vector's bucket. Each query probes the buckets of its largest signed
coordinates, and inner products on the original vectors rank what it finds. Its first buckets set the score that a vector in
a later one must reach, so that few vectors leave those. A query that finds too few vectors visits all other buckets too.
Large buckets are cut into blocks of bounded size.
Null and zero vectors, those with null or non-finite components and those of another length than most take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .corpus import read_table, stored

BLOCK_ROWS = 20_000
#: So many buckets set a query's least score.
FIRST_PROBES = 8


def rotate(x: np.ndarray, seed: int = 7) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, on rows padded to a power of two."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for row in signs:
        x, step = x * row, 1
        while step < size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.concatenate((pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]), axis=2).reshape(len(x), size)
            step *= 2
        x = x / np.sqrt(size)
    return x


def bucketed(vectors: DataFrame, probes: int) -> DataFrame:
    """Rows with `buckets`: the `probes` signed axes nearest to each vector."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["v"].to_list()).astype(float)
                turned = rotate(x / np.abs(x).max(axis=1, keepdims=True))
                order = np.argsort(-np.concatenate((turned, -turned), axis=1), axis=1, kind="stable")[:, :probes]
                yield batch.assign(buckets=list(order.astype(np.int32)))

    return vectors.mapInPandas(run, T.StructType([*vectors.schema, T.StructField("buckets", T.ArrayType(T.IntegerType()))]))


def best_of(scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k largest finite scores of each row that reach its least one; of equals, the first columns."""
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def search(vectors: DataFrame, queries: DataFrame, k: int, probes: int, skip: int = 0) -> DataFrame:
    """(query_id, vec_id, score): the k best of each visited block of each query's nearest buckets but the first `skip`.

    Queries are (id, v, least); what scores below `least` is left out, unless that is null.
    """
    parts = 1 + queries.count() // BLOCK_ROWS
    own = bucketed(vectors, 1).select(F.col("buckets")[0].alias("bucket"), "id", "v")
    # There are two buckets for each dimension.
    blocks = F.broadcast(own.groupBy("bucket").agg((1 + F.floor(F.count("*") / BLOCK_ROWS)).alias("blocks")))
    base = own.join(blocks, "bucket").select(
        "bucket", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), "id", "v",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = bucketed(queries, probes).select(
        F.explode(F.slice("buckets", skip + 1, probes)).alias("bucket"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
        "id", "v", "least").join(blocks, "bucket").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")

    def rank(wanted: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(wanted):
            found = found.sort_values("id")
            ids, x = found["id"].to_numpy(), np.stack(found["v"].to_list())
            for at in range(0, len(wanted), 256):
                part = wanted.iloc[at:at + 256]
                own = part["id"].to_numpy()
                scores = np.stack(part["v"].to_list()) @ x.T
                scores[own[:, None] == ids[None, :]] = -np.inf
                row, column = best_of(scores, part["least"].fillna(-np.inf).to_numpy(float), k)
                out.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": scores[row, column]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["bucket", "block", "part"]
    return asked.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInPandas(rank, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int = 88) -> DataFrame:
    """For each query (id, v) its k nearest other vectors (id, v), or all if there are fewer: query_id, rank from 1, vec_id, score.

    `probes` is the number of buckets that a query visits, of two for each dimension; all of them make the search exact.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    def with_least(found: DataFrame) -> DataFrame:
        # Sums of equal products may differ in their last digits.
        least = F.col("score") - F.abs("score") * 1e-12
        return queries.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), least.alias("least")), "id", "left")

    first = min(FIRST_PROBES, probes)
    found = stored(best(search(vectors, queries.withColumn("least", F.lit(None).cast("double")), k, first)), "neighbours")
    if first < probes:
        found = stored(best(found.drop("rank").union(search(vectors, with_least(found), k, probes, first))), "neighbours")
    short = stored(with_least(found).where("least is null"), "queries")
    if short.isEmpty():
        return found
    return best(found.drop("rank").union(search(vectors, short, k, 1 << 30, probes)))


def usable(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, v) of the vectors that take part."""
    v = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("id"), v.alias("v")).where(
        "id is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(v, x -> x <> 0)")
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (sizes["n"] if sizes else 0))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = usable(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, vectors.where("id % 20 = 0"))
