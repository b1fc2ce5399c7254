"""Best-fit packing of token sequences by bin completion.

Lengths are whole numbers up to the capacity, so a histogram of at most `capacity` entries describes any corpus. Around
the largest length left, a branch-and-bound search looks for the filling that wastes least; the filling is then used as
often as the counts allow. Spark numbers the pieces of each length and looks up their places in that plan.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import read_table, stored
from .trie_encoding import encode_words
from .word_bpe import WordCache, automaton, tokenizer_file

PIECE_TYPE = "doc_id long, piece int, start long, length long, ids_crc32 long"
RANK_BUCKETS = 512
SEPARATOR = array("I", [0])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordCache:
    """Per word its ids as unsigned 32-bit numbers, kept between the tasks of a worker."""
    bpe = automaton(path)
    return WordCache(lambda words: (array("I", ids).tobytes() for ids in encode_words(bpe, words)))


def cut_documents(docs: DataFrame, path: str, capacity: int) -> DataFrame:
    """Encode texts, end each with id 0, and cut those longer than the capacity. A null text is an empty one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(path)
        for batch in batches:
            rows = []
            for doc, parts in zip(batch["doc_id"], encoder.of(batch["text"].fillna("").tolist())):
                ids = b"".join(parts) + SEPARATOR.tobytes()
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(run, PIECE_TYPE)


def best_filling(room: int, sizes: list[int], count: dict[int, int]) -> list[tuple[int, int]]:
    """(length, copies) pairs that fill the room with the least waste possible, larger lengths first.

    The waste is at least what the common divisor of all lengths leaves, and a branch ends when everything that still fits
    can't beat the best filling so far. A room that was searched with the same lengths before isn't searched again.
    """
    total = list(accumulate(size * count[size] for size in sizes))
    least, seen = room % gcd(*sizes) if sizes else room, set()
    best: list = [room + 1, []]

    def branch(room: int, below: int, chosen: list[tuple[int, int]]) -> None:
        if room < best[0]:
            best[:] = [room, chosen]
        k = bisect_right(sizes, room, 0, below) - 1
        if (room, k) in seen:
            return
        seen.add((room, k))
        while k >= 0 and best[0] > least and room - total[k] < best[0]:
            size = sizes[k]
            for copies in range(min(count[size], room // size), 0, -1):
                branch(room - copies * size, k, [*chosen, (size, copies)])
                if best[0] == least:
                    return
            k -= 1

    branch(room, len(sizes), [])
    return best[1]


def plan_bins(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for every rank of every length: (length, first rank, first sequence, copies per sequence, offset)."""
    count, used = dict(histogram), dict.fromkeys(histogram, 0)
    sizes, rows, sequence = sorted(count), [], 0
    while sizes:
        largest = sizes[-1]
        count[largest] -= 1
        filling = dict(best_filling(capacity - largest, sizes if count[largest] else sizes[:-1], count))
        count[largest] += 1
        filling[largest] = filling.get(largest, 0) + 1
        times = min(count[s] // n for s, n in filling.items())
        offset = 0
        for size, n in filling.items():
            rows.append((size, used[size], sequence, n, offset))
            offset += size * n
            used[size] += n * times
            count[size] -= n * times
            if not count[size]:
                del sizes[bisect_left(sizes, size)]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "copies", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to stored pieces with `doc_id`, `piece` and a `length` from 1 to the capacity."""
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)))
    sums = bucketed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = plan_bins(histogram, capacity)
    length, first, sequence, copies, offset = (plan[c].to_numpy(np.int64) for c in plan.columns)
    keys = (length << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank = size.to_numpy(np.int64), rank.to_numpy(np.int64)
        k = np.searchsorted(keys, (size << 48) + rank, "right") - 1
        nth = rank - first[k]
        return pd.DataFrame({"sequence_id": sequence[k] + nth // copies[k], "offset": offset[k] + nth % copies[k] * size})

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = bucketed.withColumn("_rank", F.row_number().over(inside) - 1).join(starts, ["length", "_bucket"])
    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, path: str, capacity: int = 2048) -> DataFrame:
    return pack(stored(cut_documents(docs, path, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
