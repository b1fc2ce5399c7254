"""Alignment of the tokens of two tokenizers over the same texts, and how often their tokens stand for one another.

Texts are cut where a space follows a visible character. No token of either tokenizer crosses such a place, so each
distinct chunk is encoded and aligned once. Places where tokens of both sides end cut a text into groups. A group of two
tokens with the same bytes is found in a fixed map from one vocabulary to the other, and a task counts these in one vector of
the vocabulary's length; only pairs of the other groups are counted by a shuffle.

Null and empty texts, and texts that a tokenizer can't give back byte for byte, have no tokens. Repeated rows count as
documents of their own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .corpus import read_table, slices, stored
from .word_bpe import tokenizer_file

SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f" [^ ]*(?:(?<=[{SPACES}]) [^ ]*)*")
CUT = re.compile(f"(?<=[^{SPACES}]) ")
PART_CHARACTERS = 1 << 20
SLICE_BYTES = 1 << 22
MOST_CHUNKS = 500_000
#: Below this number of distinct pairs their counts go to every task (24 bytes each); more are joined by a shuffle.
SMALL_PAIRS = 2_000_000
MADE = ("row long, doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "same array<int>, same_links array<int>, a array<int>, b array<int>, links array<int>")


def byte_of_character() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else the next free one from U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Two tokenizers, the bytes of their tokens, and what became of the chunks met so far."""

    def __init__(self, a_path: str, b_path: str):
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=b_path)
        with open(a_path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        byte = byte_of_character()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(byte[c] for c in token)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        written = {t: i for i, t in reversed(list(enumerate(self.b_bytes))) if not self.b.is_control(i) and not self.b.is_unknown(i)}
        self.same = np.array([written.get(t, -1) for t in self.a_bytes], np.int64)
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        # Ids as text with what may follow them: the next id, the other side, the next group, the next chunk.
        self.written = [f"{i}{end}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for end in ",|;\n"]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.shown: list[str] = []
        self.sizes = np.empty((0, 4), np.int64)
        self.pairs = np.empty(0, np.int64)

    def encode(self, chunks: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """The ids on both sides, and which chunks both give back byte for byte; others get no ids."""
        a = [e.ids for e in self.a.encode_batch_fast(chunks, add_special_tokens=False)]
        # The second tokenizer adds the first space by itself, but not to an empty text.
        lone = [self.b.piece_to_id("▁")]
        b = [ids or lone for ids in self.b.encode([c[1:] for c in chunks], num_threads=1)]
        exact = np.ones(len(chunks), bool)
        for ids, made in ((a, self.a_bytes), (b, self.b_bytes)):
            if b"".join(map(made.__getitem__, chain.from_iterable(ids))) != "".join(chunks).encode():
                exact &= [b"".join(map(made.__getitem__, i)) == c.encode() for i, c in zip(ids, chunks)]
        if not exact.all():
            a, b = ([i if ok else [] for i, ok in zip(ids, exact)] for ids in (a, b))
        return a, b, exact

    def learn(self, chunks: list[str]) -> None:
        """Encode and align new chunks, all at once."""
        left, right, exact = self.encode(chunks)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(chunks)) for ids in (left, right))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((left, n_a), (right, n_b)))
        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_last, b_last = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last

        # Two tokens with the same bytes are a whole group; only tokens of other groups are compared by place.
        alone = np.flatnonzero(a_last)[np.bincount(a_group) == 1] if len(a) else np.empty(0, np.int64)
        partner = np.searchsorted(b_end, a_end[alone])
        alone, partner = (x[self.same[a[alone]] == b[partner]] for x in (alone, partner))
        first = np.searchsorted(b_end, a_end - self.a_sizes[a], "right")
        links = np.searchsorted(b_end - self.b_sizes[b], a_end) - first
        links[alone] = 1
        starts = np.cumsum(links) - links
        linked = np.repeat(first - starts, links) + np.arange(links.sum())
        linked[starts[alone]] = partner
        self.pairs = np.concatenate([self.pairs, np.repeat(a, links) << 32 | b[linked]])

        def per_chunk(values: np.ndarray, n: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(n)])])

        self.sizes = np.concatenate([self.sizes, np.stack([np.where(exact, n_a, -1), n_b, per_chunk(a_last, n_a), per_chunk(links, n_a)], 1)])
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + np.concatenate([[0], np.flatnonzero(b_last) + 1])[a_group]] = 4 * a + a_last
        ends = 2 * b_last
        ends[np.cumsum(n_b)[exact] - 1] = 3
        text[np.arange(len(b)) + (np.flatnonzero(a_last) + 1)[b_group]] = 4 * b + ends
        made = iter("".join(map(self.written.__getitem__, text.tolist())).split("\n"))
        self.shown += [next(made) if ok else "" for ok in exact.tolist()]
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))

    def chunks(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of the chunks of each text; empty texts have none."""
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in texts]
        waiting, size = [], 0
        pieces = ((k, part) for k, text in enumerate(texts) if text for part in parts(" " + text))
        for k, part in chain(pieces, [(-1, "")]):
            if k >= 0:
                waiting.append((k, CHUNK.findall(part)))
                size += len(part)
            if size > PART_CHARACTERS or k < 0:
                new = set(chain.from_iterable(c for _, c in waiting)).difference(self.known)
                if new:
                    self.learn(list(new))
                for owner, chunks in waiting:
                    found[owner].append(np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks)))
                waiting, size = [], 0
        return list(map(np.concatenate, found))

    def pairs_of(self, documents: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct linked pairs of each document as document, a, b and their number of links."""
        keys, times = np.unique(documents << 32 | chunks, return_counts=True)
        documents, chunks = keys >> 32, keys & 0xFFFFFFFF
        n = self.sizes[chunks, 3]
        starts = np.cumsum(self.sizes[:, 3])[chunks] - n
        pairs = self.pairs[np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())]
        a, b = pairs >> 32, pairs & 0xFFFFFFFF
        keys = (np.repeat(documents, n) * len(self.a_bytes) + a) * len(self.b_bytes) + b
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        links = np.add.reduceat(np.repeat(times, n)[order], first) if len(first) else first
        rest, b = np.divmod(keys[first], len(self.b_bytes))
        return *np.divmod(rest, len(self.a_bytes)), b, links


def parts(text: str, size: int = PART_CHARACTERS) -> Iterator[str]:
    """A long text in parts, cut where no token can cross."""
    at = 0
    while at < len(text):
        cut = CUT.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner for each Python worker, kept between tasks."""
    return Aligner(a_path, b_path)


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row per document: its groups as text (`a1,a2|b1;a3|b2`), their sizes, and its distinct linked pairs.

    `same` holds first ids whose partner has the same bytes; `a` and `b` hold all other pairs. The numbers of links stand
    beside them. Each task ends with a row without a `row` number, whose `same` and `same_links` hold the vector of how many
    documents have each pair of the first kind.
    """

    def lists(owner: np.ndarray, n: int, *columns: np.ndarray) -> list[pa.Array]:
        borders = pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32())
        return [pa.ListArray.from_arrays(borders, pa.array(c, pa.int32())) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a_path, b_path)
        holders = np.zeros(len(both.same), np.int64)
        kind = None
        for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            if len(both.known) > MOST_CHUNKS:
                both.forget()
            found = both.chunks(part.column("text").to_pylist())
            found = [c if len(c) and both.sizes[c, 0].min() >= 0 else c[:0] for c in found]
            owner = np.repeat(np.arange(len(found)), list(map(len, found)))
            document, a, b, links = both.pairs_of(owner, np.concatenate(found))
            same = both.same[a] == b
            holders += np.bincount(a[same], minlength=len(holders))
            sizes = np.array([both.sizes[c].sum(0) for c in found])
            shown = [";".join(map(both.shown.__getitem__, c.tolist())) for c in found]
            kind = part.schema.field("doc_id").type
            yield pa.RecordBatch.from_arrays([
                part.column("row"), part.column("doc_id"), *map(pa.array, sizes.T), pa.array(shown, pa.string()),
                *lists(document[same], len(found), a[same], links[same]), *lists(document[~same], len(found), a[~same], b[~same], links[~same])], names)
        if kind is not None:
            used = np.flatnonzero(holders)
            none = np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.nulls(1, pa.int64()), pa.nulls(1, kind), *[pa.array([0], pa.int64())] * 4, pa.array([""]),
                *lists(np.zeros(len(used)), 1, used, holders[used]), *lists(none, 1, none, none, none)], names)

    schema = MADE.format(docs.schema["doc_id"].dataType.simpleString())
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """a, b, count and best: how many documents link a pair, and the most that any pair of the same `a` has.

    A pair with the same bytes has no `b`, as its `a` tells it.
    """
    vector = F.explode(F.arrays_zip("same", "same_links"))
    same = aligned.where("row is null").select(vector.alias("p")).groupBy(F.col("p.same").alias("a"), F.lit(-1).alias("b")).agg(
        F.sum("p.same_links").alias("count"))
    other = aligned.where("row is not null").select(F.explode(F.arrays_zip("a", "b")).alias("p")).groupBy("p.a", "p.b").agg(
        F.count(F.lit(1)).alias("count"))
    counts = stored(same.unionByName(other), "pair-counts")
    # One row for each id of the first vocabulary at most.
    return counts.join(F.broadcast(counts.groupBy("a").agg(F.max("count").alias("best"))), "a")


def link_strength(aligned: DataFrame, small: int = SMALL_PAIRS) -> DataFrame:
    """row, n_best (links of the pairs most documents have for their first token) and count_sum (documents, summed over links)."""
    counts = stored(pair_counts(aligned), "pair-strength")
    own = aligned.where("row is not null")
    same = own.select("row", F.explode(F.arrays_zip("same", "same_links")).alias("p")).select(
        "row", F.col("p.same").alias("a"), F.lit(-1).alias("b"), F.col("p.same_links").alias("links"))
    other = own.select("row", F.explode(F.arrays_zip("a", "b", "links")).alias("p")).select("row", "p.a", "p.b", "p.links")
    rest = counts.where("b >= 0")
    if rest.count() <= small:
        found = same.unionByName(other).join(F.broadcast(counts), ["a", "b"])
    else:
        found = same.join(F.broadcast(counts.where("b < 0")), ["a", "b"]).unionByName(other.join(rest, ["a", "b"]))
    return found.groupBy("row").agg(F.sum(F.when(F.col("count") == F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("links") * F.col("count")).alias("count_sum"))


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    aligned = align_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return aligned.where("row is not null").join(link_strength(aligned), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")
