"""Token counts from a compiled finite-state tokenizer, without building the tokens.

The transducer reads a word's symbols and each transition adds a number of tokens. At white space every state map
leads to the start state, so the maps of chunks cut there compose by adding their counts; a word is such a chunk.
A null text counts like an empty one: no bytes and no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table
from .word_bpe import WordAutomaton, automaton, split_words, tokenizer_file

CACHED_WORDS = 1_000_000
MOST_STATES = 300_000


def count_piece(bpe: WordAutomaton, piece: str) -> int:
    state = total = 0
    for symbol in piece:
        state, more = bpe.step(state, symbol)
        total += more
    return total


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and whether these exceed the limit."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, known = automaton(path), {}
        for batch in batches:
            counts = []
            for text in batch["text"].fillna(""):
                words = split_words(text)
                new = list(set(words).difference(known))
                if new:
                    if len(known) > CACHED_WORDS:
                        known.clear()
                        new = list(set(words))
                    if len(bpe.states) > MOST_STATES:
                        bpe.forget_states()
                    for word, parts in zip(new, bpe.pieces(new)):
                        known[word] = sum(count_piece(bpe, p) if isinstance(p, str) else 1 for p in parts)
                counts.append(sum(map(known.__getitem__, words)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
