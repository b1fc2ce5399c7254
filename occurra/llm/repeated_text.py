"""Removal of long byte strings that already occur earlier in the corpus.

Every window of 100 bytes is represented by the smallest hash of the shorter strings inside it, so equal windows share it
wherever they stand. Neighbouring windows with one such anchor form a region. A region that occurs earlier as a whole is
removed as a whole; only where regions with one anchor differ, at the borders of repeated passages, single windows are
compared. Null, empty and shorter texts have no window and stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table, stored
from .near_duplicates import mixed

LENGTH, GRAM = 100, 40
PLACE = np.uint64(0xFFFFFFFF)
BASE = 0x9E3779B97F4A7C15
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Hasher:
    """Polynomial hashes of the substrings of one text, modulo 2**64."""

    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        if len(data) >= len(Hasher.powers):
            size = 2 * len(data) + 1
            for name, factor in (("powers", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(Hasher, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[np.frombuffer(data, np.uint8)] * Hasher.powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * Hasher.inverse[start] + (end - start).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * Hasher.inverse[:n] + np.uint64(size))


def anchors(grams: np.ndarray) -> np.ndarray:
    """For each window the place of the smallest of its grams, the first one of equals.

    Grams are compared by half of their hash, with the place in the other half. Equal windows have their smallest gram
    at the same distance from their start, so two windows that share one place always differ.
    """
    low, width, wanted = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low & PLACE


def regions(docs: DataFrame) -> DataFrame:
    """Runs of windows with one anchor in one place: anchor, region hash, doc_id, and `at`, the first and last window in one number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, text in zip(batch["doc_id"], batch["text"].fillna("")):
                data = text.encode()
                if len(data) < LENGTH:
                    continue
                hasher = Hasher(data)
                grams = hasher.every(GRAM)
                places = anchors(grams)
                first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
                last = np.append(first[1:], len(places)) - 1
                parts.append((grams[places[first]].view(np.int64), hasher.of(first, last + LENGTH).view(np.int64),
                              np.full(len(first), doc), first << 32 | last))
                if len(parts) == 500:
                    yield pd.DataFrame(dict(zip(("anchor", "region", "doc_id", "at"), map(np.concatenate, zip(*parts)))))
                    parts = []
            if parts:
                yield pd.DataFrame(dict(zip(("anchor", "region", "doc_id", "at"), map(np.concatenate, zip(*parts)))))

    return docs.select("doc_id", "text").mapInPandas(run, "anchor long, region long, doc_id long, at long")


def windows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(window hash, doc_id, at) for each window of the wanted regions."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                at = np.concatenate([np.arange(s >> 32, (s & 0xFFFFFFFF) + 1) for s in spans])
                hashes = Hasher(text.encode()).of(at, at + LENGTH).view(np.int64)
                yield pd.DataFrame({"window": hashes, "doc_id": doc, "at": at << 32 | at})

    spans = wanted.groupBy("doc_id").agg(F.collect_list("at").alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id").mapInPandas(run, "window long, doc_id long, at long")


def first_places(rows: DataFrame, *keys: str, least: int = 1) -> DataFrame:
    """Per key with at least so many rows the first one in the order of documents and places, and the number of rows.

    It is stored so that joins with it shuffle both sides by themselves, which lets Spark split very frequent keys.
    """
    return stored(rows.groupBy(*keys).agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where(
        F.col("n") >= least), "firsts")


def later(rows: DataFrame, firsts: DataFrame, *keys: str) -> DataFrame:
    """Rows that aren't the first of their key."""
    return rows.join(firsts.where("n > 1").drop("n"), [*keys]).where(F.struct("doc_id", "at") != F.col("first")).select("doc_id", "at")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document the repeated windows, as a list of first and last window starts in one number each."""
    found = regions(docs)
    shared = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    found = stored(found.join(shared, "anchor"), "regions")
    firsts = first_places(found, "anchor", "region")
    unlike = stored(firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    single = stored(windows(docs, firsts.join(unlike, "anchor").select("first.*")), "windows")
    repeats = later(found, firsts, "anchor", "region").union(later(single, first_places(single, "window", least=2), "window"))
    return stored(repeats.groupBy("doc_id").agg(F.collect_list("at").alias("spans")), "repeats")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text, in which a cut character is left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch["doc_id"], batch["text"].fillna(""), batch["spans"]):
                data, cut = text.encode(), 0
                kept, count = data, 0
                if spans is not None:
                    spans = np.sort(np.asarray(spans, np.int64))
                    start, end = spans >> 32, np.maximum.accumulate((spans & 0xFFFFFFFF) + LENGTH)
                    new = np.concatenate(([True], start[1:] > end[:-1]))
                    start, end = start[new], end[np.append(new[1:], True)]
                    count, cut = len(start), int((end - start).sum())
                    kept = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)]))
                rows.append((doc, len(data), cut, count, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return docs.select("doc_id", "text").join(repeated_spans(docs), "doc_id", "left").mapInPandas(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_repeats(read_table(spark, base_dir, "documents")).drop("kept_text")
