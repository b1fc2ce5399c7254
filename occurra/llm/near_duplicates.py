"""Near-duplicate groups from an inverted join of MinHash signature coordinates.

Every distinct shingle set is posted under each of its coordinate-value pairs. Members of a posting list first meet
only the list's leader, which joins most copies at linear cost. Then sets outside a list's main group meet the rest of
it; pairs that collide often enough are candidates. A parity sketch of each set bounds from below how much two sets differ,
which drops unlike candidates inside the joins without losing a link. The rest is confirmed on the full shingle sets.
Texts without words, null ones too, are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .corpus import WORD, read_table, stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COORDINATES, ROWS, MATCHES = 20, 3, 2
SKETCH_LONGS = 16
CACHED_WORDS = 500_000
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=CACHED_WORDS)
def word_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `width` words; a shorter text is one run."""
    words = np.fromiter(map(word_hash, WORD.findall(text.translate(LOWER))), np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = mixed(out * MIX[0] + words[k:len(words) - width + 1 + k] + np.uint64(1))
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Coordinates of the signature; each combines a few minimum hashes, so unlike texts seldom agree on one."""
    seeds = mixed(np.arange(1, COORDINATES * ROWS + 1, dtype=np.uint64) * MIX[0])
    low = np.full(len(seeds), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 8192):
        part = shingles[at:at + 8192]
        low = np.minimum(low, ((part[None, :] ^ seeds[:, None]) * MIX[1]).min(axis=1))
    rows = low.reshape(COORDINATES, ROWS)
    out = np.zeros(COORDINATES, np.uint64)
    for k in range(ROWS):
        out = mixed(out * MIX[0] + rows[:, k])
    return out.view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each remainder of the hashes: whether an odd number of them has it."""
    bits = 64 * SKETCH_LONGS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def alike(percent: int) -> Column:
    """False only for sets x and y that share less than `percent` of their union.

    Each hash that only one set holds flips one bit, so the sketches differ in at most as many bits as the sets in hashes.
    """
    flipped = sum(F.bit_count(F.col("sketch_x")[i].bitwiseXOR(F.col("sketch_y")[i])) for i in range(SKETCH_LONGS))
    return (100 + percent) * flipped <= (100 - percent) * (F.col("n_x") + F.col("n_y"))


def sketches(sets: DataFrame, node: str, side: str) -> DataFrame:
    return sets.select(F.col("doc_id").alias(node), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))


def sign_documents(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set, its signature and its sketch (null without shingles)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"].fillna("")):
                s = shingle_set(text, width)
                rows.append((doc, len(s), xxhash.xxh3_128_digest(s.tobytes()), signature(s), sketch(s)) if len(s)
                            else (doc, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "signature", "sketch"])

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, digest binary, signature array<long>, sketch array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least `percent` of their union."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, known = None, None
        for batch in batches:
            keep = []
            for b, x, y in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if b != last:
                    last, known = b, shingle_set(y, width)
                own = shingle_set(x, width)
                both = len(np.intersect1d(own, known, assume_unique=True))
                keep.append(100 * both >= percent * (len(own) + len(known) - both))
            yield batch.loc[keep, ["a", "b"]]

    text = docs.select("doc_id", "text")
    first = pairs.join(text.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return first.join(text.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").select(
        "a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long")


def grouped(posts: DataFrame, links: DataFrame) -> DataFrame:
    """Postings with the component that their documents have reached so far."""
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    return posts.drop("component").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def cross_pairs(posts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that collide in enough coordinates and whose sketches don't rule them out.

    A list's main component isn't compared with itself: each pair has at least one member outside of it.
    """
    sizes = posts.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"))
    mixed_lists = main.where("parts > 1").select("key", F.col("top.component").alias("main"))
    open_posts = stored(posts.select("key", "doc_id", "component").join(mixed_lists, "key").join(
        sketches(sets, "doc_id", "y"), "doc_id"), "postings")
    minor = open_posts.where("component <> main").select(
        "key", F.col("doc_id").alias("x"), F.col("component").alias("cx"), F.col("n_y").alias("n_x"), F.col("sketch_y").alias("sketch_x"))
    met = minor.join(open_posts, "key").where("cx <> component and (component = main or x < doc_id)").where(alike(percent))
    pairs = met.select(F.greatest("x", "doc_id").alias("a"), F.least("x", "doc_id").alias("b"))
    return pairs.groupBy("a", "b").count().where(F.col("count") >= MATCHES).select("a", "b")


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest linked doc_id) and whether the document is the one kept.

    `percent` is the least similarity of a link and must be 80 or more, for which the signature is sized.
    """
    signed = stored(sign_documents(docs, width), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "signature", "sketch")).alias("s"))
    sets = stored(sets.select("digest", "s.*"), "sets")
    posts = sets.select("doc_id", "n_shingles", F.posexplode("signature").alias("at", "value")).select(
        "doc_id", "n_shingles", F.xxhash64("at", "value").alias("key"))
    # Stored tables let Spark split the postings of very frequent keys in the joins below.
    leaders = stored(posts.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1"), "leaders")
    stars = posts.join(leaders, "key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    near = stars.join(sketches(sets, "a", "x"), "a").join(sketches(sets, "b", "y"), "b").where(alike(percent)).select("a", "b")
    links = stored(confirmed(stored(near, "pairs"), docs, width, percent), "links")
    shared = posts.join(leaders.select("key"), "key")
    near = cross_pairs(stored(grouped(shared, links), "postings"), sets, percent)
    rest = stored(confirmed(stored(near, "pairs"), docs, width, percent), "links")
    found = connected_components(stored(links.union(rest), "links"))
    classes = sets.select("digest", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_documents(read_table(spark, base_dir, "documents"), width=4)
