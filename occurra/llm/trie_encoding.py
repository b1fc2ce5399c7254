"""BPE encoding and decoding by a depth-first walk over the prefixes that distinct words share.

Sorted words visit the trie of their prefixes in depth-first order. Each prefix keeps one state, the last token of its
encoding; a word only works out the states below the prefix that it shares with the word before it.
A null text encodes like an empty one, to no tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from .corpus import read_table
from .word_bpe import WordAutomaton, WordCache, automaton, tokenizer_file


def encode_pieces(bpe: WordAutomaton, pieces: Iterable[str]) -> dict[str, list[int]]:
    """Vocabulary ids of each distinct symbol string."""
    out: dict[str, list[int]] = {}
    last: list[int] = []
    opened = [""]
    before, endings, clean = "", bpe.endings, bpe.clean
    for piece in sorted(set(pieces)):
        shared = 0
        for a, b in zip(before, piece):
            if a != b:
                break
            shared += 1
        del last[shared:], opened[shared + 1:]
        grows = opened[-1]
        for end in range(shared, len(piece)):
            read = grows + piece[end]
            grows, tokens = endings.get(read) or bpe.ending(read)
            for token, length in tokens:
                start = end - length
                if start < 0 or clean.get(pair := (last[start], token)) or pair not in clean and bpe.fits(*pair):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends at {piece[:end + 1]!r}")
            opened.append(grows)
        ids, end = [], len(piece)
        while end:
            ids.append(bpe.ids[last[end - 1]])
            end -= bpe.length[last[end - 1]]
        out[piece] = ids[::-1]
        before = piece
    return out


def encode_words(bpe: WordAutomaton, words: list[str]) -> Iterator[list[int]]:
    """Vocabulary ids of each word."""
    cut = bpe.pieces(words)
    known = encode_pieces(bpe, (p for parts in cut for p in parts if isinstance(p, str)))
    for parts in cut:
        if len(parts) == 1 and isinstance(parts[0], str):
            yield known[parts[0]]
        else:
            yield [i for p in parts for i in (known[p] if isinstance(p, str) else [p])]


@lru_cache(maxsize=1)
def word_encodings(path: str) -> WordCache:
    """Per word its ids and their strings, with a space before each; kept between tasks of a worker."""
    bpe = automaton(path)
    number, shown = {i: f" {i}" for i in bpe.shown}, {i: f" {s}" for i, s in bpe.shown.items()}

    def make(words: list[str]) -> Iterator[tuple[str, str]]:
        for ids in encode_words(bpe, words):
            yield "".join(map(number.__getitem__, ids)), "".join(map(shown.__getitem__, ids))

    return WordCache(make)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text: doc_id, n_tokens, ids_sha256, decoded_sha256."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encodings(path)
        for batch in batches:
            rows = []
            for parts in encoder.of(batch["text"].fillna("").tolist()):
                ids, tokens = map("".join, zip(*parts)) if parts else ("", "")
                rows.append((ids.count(" "), *(hashlib.sha256(x[1:].encode()).hexdigest() for x in (ids, tokens))))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
