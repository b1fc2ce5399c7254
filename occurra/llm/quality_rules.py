"""Rules that reject documents by their words, lines and tokeniser fertility.

A public vocabulary cuts junk such as tables, codes and markup into shorter and fewer different tokens than prose. What
is usual depends on the language and on a text's length, so each band follows from the token statistics of all distinct
documents of one language (or script, where none is given) and of like length. Fixed limits also reject texts that are
spelled out in bytes or that no language explains. A null text has no words and fails the base rules.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .corpus import WORD, read_table, stored
from .word_bpe import tokenizer_file

#: Lowest and highest characters per token, highest share of byte tokens, lowest token entropy in bits.
BANDS = {"latin": (1.45, 8.0, 0.10, 3.5), "other": (0.3, 8.0, 0.90, 3.0)}
SYMBOLS = re.compile(r"[#*$%&|<>]")
LATIN = re.compile("[A-Za-zÀ-ɏ]")
MOST_SYMBOLS = 0.1
#: How far below its group's median a measure may lie, in distances from the lower quartile to the median, and the least such distance.
ENTROPY_BAND, CHARS_BAND = (5.0, 0.05), (8.0, 0.02)
CACHED_WORDS = 300_000
COLUMNS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "chars_per_token double, byte_share double, token_entropy double, base_failed boolean, kept boolean")
GROUP = ["language", "octave"]
SHARES = 256


@lru_cache(maxsize=1)
def vocabulary(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for k, window in enumerate(windows):
        if counts[window] > 1:
            covered += k + 3 - max(k, end)
            end = k + 3
    return covered


def repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


class Fertility:
    """Characters per token, share of byte tokens and token entropy, from encodings of words kept in a bounded cache."""

    def __init__(self, path: str):
        self.model, self.known = vocabulary(path), {}
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])

    def measure(self, words: list[str], chars: int) -> tuple[float, float, float]:
        new = list(set(words).difference(self.known))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            new = list(set(words))
        if new:
            self.known.update(zip(new, (np.array(x, np.int32).tobytes() for x in self.model.encode(new, num_threads=1))))
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        if not len(ids):
            return 0.0, 0.0, 0.0
        counts = np.unique(ids, return_counts=True)[1]
        entropy = math.log2(len(ids)) - float((counts * np.log2(counts)).sum()) / len(ids)
        return chars / len(ids), float(self.is_byte[ids].mean()), entropy


def measure_documents(docs: DataFrame, path: str, bands: dict[str, tuple] = BANDS) -> DataFrame:
    """The base counts and fertility measures of every document, the verdict of all fixed limits, and the group it is compared with."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fertility = Fertility(path)
        for batch in batches:
            rows = []
            for doc, text, language in zip(batch["doc_id"], batch["text"].fillna(""), batch["language"]):
                words = WORD.findall(text)
                n, chars, symbols = len(words), sum(map(len, words)), len(SYMBOLS.findall(text))
                repeats = repeated_words(words)
                per_token, in_bytes, entropy = fertility.measure(words, chars)
                script = "latin" if 2 * len(LATIN.findall(text)) >= chars else "other"
                low, high, most_bytes, least = bands[script]
                failed = n < 50 or 100 * repeats > 50 * n
                fine = low <= per_token <= high and in_bytes <= most_bytes and entropy >= least
                octave = int(math.log2(chars / per_token)) if per_token else 0
                rows.append((doc, n, chars, symbols, repeated_lines(text), repeats, per_token, in_bytes, entropy, failed,
                             not failed and fine and symbols <= MOST_SYMBOLS * chars, language or script, octave))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")] + GROUP)

    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.select("doc_id", "text", language.cast("string").alias("language")).mapInPandas(run, f"{COLUMNS}, language string, octave int")


def usual_fertility(measured: DataFrame) -> DataFrame:
    """Lowest usual entropy and characters per token of each group, from all its documents that pass the base rules.

    Copies count once. Values are rounded to hundredths, so that exact quartiles need one counter per value. Bands are wider
    where few documents set them.
    """
    texts = measured.where("not base_failed").select(*GROUP, "n_words", "word_chars", "token_entropy", "chars_per_token").distinct()
    groups = texts.groupBy(*GROUP).agg(F.count("*").alias("n"), *(
        F.percentile(F.round(c, 2), [0.25, 0.5]).alias(c) for c in ("token_entropy", "chars_per_token")))

    def lowest(column: str, width: float, least: float) -> Column:
        quartile, median = F.col(column)[0], F.col(column)[1]
        return median - width * F.greatest(median - quartile, F.lit(least)) * (1 + 10 / F.col("n"))

    return groups.select(*GROUP, lowest("token_entropy", *ENTROPY_BAND).alias("least_entropy"),
                         lowest("chars_per_token", *CHARS_BAND).alias("least_chars"))


def score_documents(docs: DataFrame, path: str, bands: dict[str, tuple] = BANDS) -> DataFrame:
    """The base counts, the fertility measures and the verdict for every document; `lang` is used where there is such a column."""
    measured = stored(measure_documents(docs, path, bands), "fertility")
    usual = (F.col("token_entropy") >= F.col("least_entropy")) & (F.col("chars_per_token") >= F.col("least_chars"))
    columns = [c.split()[0] for c in COLUMNS.split(", ")]
    # Most documents may be of one group, so each group's band is repeated for a number of shares of its documents.
    bands_by_share = usual_fertility(measured).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    shared = measured.withColumn("share", F.pmod(F.xxhash64("doc_id", "n_words", "token_entropy"), F.lit(SHARES)).cast("int"))
    return shared.join(bands_by_share, [*GROUP, "share"], "left") \
        .withColumn("kept", F.col("kept") & F.coalesce(usual, F.lit(False))).select(*columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_documents(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
