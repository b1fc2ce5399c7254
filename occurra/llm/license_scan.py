"""Licence texts and notices in texts, from MinHash bands over overlapping word windows, with DataFrame functions alone.

Notices are cut into five-word shingles. Windows of about a notice's size slide over a text; one that shares a minimum hash
with the notice is a candidate, and the exact share of the notice's shingles that stand there decides. A text without any of
a few words that stand in too many shingles to be missed is skipped at once. A notice of fewer than five words must stand
there word for word. Null and empty texts hold no notice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table

#: Usual short notices by the name of their licence. Where versions differ in a number only, the notice is cut close to it.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "Distributed under the MIT License",
            "The MIT License (MIT)", "SPDX-License-Identifier: MIT"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"),
    "GPL-2.0": ("Free Software Foundation; either version 2 of the License", "SPDX-License-Identifier: GPL-2.0"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",
                "Free Software Foundation, either version 3 of the License", "SPDX-License-Identifier: GPL-3.0"),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "all-rights-reserved": ("All rights reserved.",),
}
WIDTH, BANDS, SHARE = 5, 12, 0.8
MOST_NOTICES = 2000


def known_notices() -> dict[str, tuple[str, ...]]:
    """The short notices and the full licence texts."""
    texts = {path.stem: path.read_text() for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    return {name: (*NOTICES.get(name, ()), *([texts[name]] if name in texts else [])) for name in NOTICES | texts}


def telling_words(runs: list[set[tuple[str, ...]]], share: float) -> set[str]:
    """Words of which every text that holds `share` of a notice's word runs has at least one."""
    chosen: set[str] = set()
    for run in runs:
        left = {r for r in run if not chosen.intersection(r)}
        while left and len(run) - len(left) <= (1 - share) * len(run) + 1e-9:
            counts = Counter(w for r in left for w in set(r))
            chosen.add(word := max(counts, key=lambda w: (len(w) > 6, counts[w], w)))
            left = {r for r in left if word not in r}
    return chosen


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body with a value that is worked out once for each row, not again for each element that uses it."""
    return F.transform(F.array(value), body)[0]


def shingles(text: Column) -> Column:
    """Hashes of the runs of five lower-case words; none for a text with fewer."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return bound(words, lambda w: F.when(F.size(w) >= WIDTH, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - WIDTH + 1, F.lit(1))),
        lambda i: F.xxhash64(F.array_join(F.slice(w, i, WIDTH), " ")))).otherwise(F.array().cast("array<bigint>")))


def permuted(hashes: Column) -> Column:
    """The hashes in the order of each band."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda s: F.transform(hashes, lambda x: F.xxhash64(x, s)))


def find_notices(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, share: float = SHARE) -> DataFrame:
    """doc_id, license and containment, for each licence with a notice of which a text holds at least `share` in one place."""
    split = [(name, text, re.findall(r"[^\W_]+", text.lower())) for name, texts in (notices or known_notices()).items() for text in texts]
    if len(split) > MOST_NOTICES:
        raise ValueError(f"at most {MOST_NOTICES} notices fit into one scan")
    if not all(words for _, _, words in split):
        raise ValueError("a notice has no words")
    short = [(name, words) for name, _, words in split if len(words) < WIDTH]
    long = [(name, text, words) for name, text, words in split if len(words) >= WIDTH]
    parts = [find_exact(docs, short)] * bool(short) + [find_long(docs, long, share)] * bool(long)
    return reduce(DataFrame.unionByName, parts).groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))


def find_exact(docs: DataFrame, notices: list[tuple[str, list[str]]]) -> DataFrame:
    """Notices that stand in a text word for word."""
    gap, edge = r"[^\p{L}\p{N}]+", r"[\p{L}\p{N}]"
    text = F.lower("text")
    names = F.array_compact(F.array(*(
        F.when(text.contains(max(words, key=len)) & text.rlike(f"(?<!{edge}){gap.join(words)}(?!{edge})"), name) for name, words in notices)))
    return docs.select("doc_id", F.explode(names).alias("license"), F.lit(1.0).alias("containment"))


def find_long(docs: DataFrame, notices: list[tuple[str, str, list[str]]], share: float) -> DataFrame:
    """Notices of at least five words, by the share of their shingles."""
    known = docs.sparkSession.createDataFrame([n[:2] for n in notices], "license string, notice string").select(
        "license", shingles(F.col("notice")).alias("own"))
    known = known.withColumn("key", F.explode(F.array_distinct(F.transform(permuted(F.col("own")), F.array_min))))
    keys: dict[int, set[int]] = {}
    least: dict[int, int] = {}
    for r in known.select("key", F.size("own").alias("n"), F.size(F.array_distinct("own")).alias("distinct")).collect():
        size = 1 << (r["n"] - 1).bit_length()
        keys.setdefault(size, set()).add(r["key"])
        least[size] = min(least.get(size, r["distinct"]), r["distinct"])
    needed = telling_words([{tuple(w[k:k + WIDTH]) for k in range(len(w) - WIDTH + 1)} for _, _, w in notices], share)
    texts = docs.select("doc_id", "text").where(F.lower("text").rlike("|".join(map(re.escape, sorted(needed)))))
    texts = texts.select("doc_id", shingles(F.col("text")).alias("all"))

    def hits(bands: Column, size: int, wanted: set[int]) -> Column:
        # One shingle is its own minimum in every order, so one band finds it.
        found = F.flatten(F.transform(F.slice(bands, 1, BANDS if size > 1 else 1), lambda p: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(p), F.lit(1)), F.lit(max(1, size // 4))), lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"), F.array_min(F.slice(p, i, size)).alias("key")))))
        # A text with too few shingles can't hold the wanted share of any notice of this size.
        return F.when(F.size(bands[0]) >= share * least[size], F.filter(found, lambda h: h["key"].isin(sorted(wanted)))).otherwise(
            F.array().cast("array<struct<at:int,size:int,key:bigint>>"))

    found = texts.withColumn("hit", F.explode(bound(
        permuted(F.col("all")), lambda bands: F.concat(*(hits(bands, s, w) for s, w in sorted(keys.items()))))))
    near = F.slice("all", F.greatest(F.col("hit.at") - F.col("hit.size"), F.lit(1)), 3 * F.col("hit.size"))
    found = found.select("doc_id", F.col("hit.key").alias("key"), near.alias("near")).join(F.broadcast(known), "key")
    contained = F.size(F.array_intersect("own", "near")) / F.size(F.array_distinct("own"))
    return found.select("doc_id", "license", contained.alias("containment")).where(F.col("containment") >= share)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_notices(read_table(spark, base_dir, "documents"))
