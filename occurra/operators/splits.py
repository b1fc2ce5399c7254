"""Seeded, order-independent splits and samples: stratified folds, holdouts, under-sampling.

Membership comes from a seeded hash of the occurrence key (or the patient), never from
row order, so the same seed gives the same split whatever the partitioning. Exact ranks
(needed for balanced folds and exact sample sizes) are taken in two levels: rows are
spread over hash buckets, bucket sizes are prefix-summed in a small table, and rows are
numbered inside their bucket. No step orders a whole label class in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY, MRN

_UNB = Window.unboundedPreceding


def key_hash(seed: int, cols=KEY) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def unit_hash(seed: int, cols=KEY) -> Column:
    """A seeded pseudo-uniform number in [0, 1) from the given columns."""
    return F.pmod(key_hash(seed, cols), F.lit(1_000_000_007)).cast("double") / 1_000_000_007.0


def _n_buckets(n_rows: int, rows_per_bucket: int = 50_000) -> int:
    return n_rows // rows_per_bucket + 1


def seeded_rank(df: DataFrame, by: list[str], seed: int, n_rows: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based) inside each ``by`` group, in seeded hash order.

    Buckets are ranges of the hash, so their number has no effect on the order.
    """
    n_rows = df.count() if n_rows is None else n_rows
    nb = _n_buckets(n_rows)
    h = key_hash(seed)
    x = df.withColumn("_h", h).withColumn("_b", F.floor((F.col("_h") / F.lit(2.0 ** 64) + 0.5) * nb))
    sizes = x.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wp = Window.partitionBy(*by).orderBy("_b").rowsBetween(_UNB, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_bn").over(wp), F.lit(0))).drop("_bn")
    wi = Window.partitionBy(*by, "_b").orderBy("_h", *KEY)
    return x.join(sizes, [*by, "_b"]).withColumn("_rank", F.col("_before") + F.row_number().over(wi) - 1) \
        .drop("_h", "_b", "_before")


def stratified_folds(matrix: DataFrame, k: int = 5, seed: int = 0, label: str = "label") -> DataFrame:
    """Assign every row a fold in 0..k-1; per label the fold sizes differ by at most one."""
    r = seeded_rank(matrix, [label], seed)
    return r.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def holdout_split(matrix: DataFrame, test_fraction: float = 0.2, seed: int = 0, by_patient: bool = True) -> DataFrame:
    """Add ``is_test``; with ``by_patient`` all occurrences of a patient fall on the same side."""
    u = unit_hash(seed, [MRN] if by_patient else KEY)
    return matrix.withColumn("is_test", u < F.lit(float(test_fraction)))


def random_under_sample(train: DataFrame, seed: int = 0, label: str = "label") -> DataFrame:
    """Keep all minority rows and exactly as many seeded-random majority rows."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return train
    minority = min(counts, key=lambda v: (counts[v], v))
    m = counts[minority]
    majority = train.where(F.col(label) != minority)
    ranked = seeded_rank(majority, [label], seed, sum(counts.values()) - m)
    kept = ranked.where(F.col("_rank") < m).drop("_rank")
    return train.where(F.col(label) == minority).unionByName(kept)


def random_over_sample(train: DataFrame, seed: int = 0, label: str = "label") -> DataFrame:
    """Repeat minority rows (each whole copies plus a seeded remainder) up to the majority size."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return train
    minority = min(counts, key=lambda v: (counts[v], v))
    m, big = counts[minority], max(counts.values())
    whole, rest = divmod(big, m)
    mino = seeded_rank(train.where(F.col(label) == minority), [label], seed, m)
    copies = F.when(F.col("_rank") < rest, whole + 1).otherwise(whole)
    rep = mino.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy", "_rank")
    return train.where(F.col(label) != minority).unionByName(rep)


SAMPLERS = {"none": lambda df, seed=0: df, "random_under": random_under_sample, "random_over": random_over_sample}
