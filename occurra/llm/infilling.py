"""Fill-in-the-middle training texts: a text is cut twice and its parts are put in an order that asks for the middle.

Cuts fall between units, which are runs of ASCII letters or single other characters. Units are never listed: the UTF-8
bytes of many texts are read as 64-bit words, arithmetic on whole words marks each byte that ends a unit, running counts
of the marks find the word with the wanted unit, and one multiplication finds the byte in that word.

A null text counts as an empty one. Empty texts and those that hold a mark stay as they are. Where texts are cut depends
on doc_id alone, so repeated rows give equal results; rows without a doc_id share one draw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
EACH = np.uint64(0x0101010101010101)
HIGH = EACH << np.uint64(7)


def above(words: np.ndarray, least: int) -> np.ndarray:
    """The high bit of every byte, all below 128, that is at least `least`."""
    return words + EACH * np.uint64(128 - least)


class ByteRanks:
    """Marked bytes of a buffer, with one running count for every eight bytes."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.until = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each byte position."""
        inside = (np.uint64(1) << (np.uint64(8) * (at & 7).astype(np.uint64))) - np.uint64(1)
        return self.until[at >> 3] + np.bitwise_count(self.marks[at >> 3] & inside)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The position that follows the marked byte with each number, counted from 1."""
        word = np.searchsorted(self.until, number) - 1
        left = (number - self.until[word]).astype(np.uint64)
        counts = (self.marks[word] >> np.uint64(7)) * EACH
        reached = ((counts | HIGH) - left * EACH) & HIGH
        return 8 * word + 9 - np.bitwise_count(reached)


def unit_and_character_ranks(data: np.ndarray, ends: np.ndarray) -> tuple[ByteRanks, ByteRanks]:
    """Bytes that end a unit, and bytes that begin a character; `ends` are the places where texts end."""
    padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
    padded[:len(data)] = data
    words = padded.view("<u8")
    folded = (words | EACH * np.uint64(0x20)) & ~HIGH
    letters = above(folded, ord("a")) & ~above(folded, ord("z") + 1) & ~words & HIGH
    inner = words & ~(words << np.uint64(1)) & HIGH

    def of_next_byte(marks: np.ndarray) -> np.ndarray:
        return marks >> np.uint64(8) | np.append(marks[1:], np.uint64(0)) << np.uint64(56)

    units = HIGH & ~of_next_byte(inner) & ~(letters & of_next_byte(letters))
    last = ends[ends > 0] - 1
    np.bitwise_or.at(units, last >> 3, np.uint64(128) << (np.uint64(8) * (last & 7).astype(np.uint64)))
    return ByteRanks(units), ByteRanks(HIGH & ~inner)


def rearrange(texts: pa.StringArray, first: np.ndarray, second: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray) -> dict[str, list]:
    """The new text of each row, its number of units, its form, and the characters of its prefix and middle."""
    held = [t.as_buffer() for t in texts]
    borders = np.concatenate([[0], np.cumsum([len(b) for b in held], dtype=np.int64)])
    data = b"".join(held)
    start, end = borders[:-1], borders[1:]
    units, characters = unit_and_character_ranks(np.frombuffer(data, np.uint8), end)
    before = units.before(start)
    n = units.before(end) - before
    a, b = first % (n + 1), second % (n + 1)
    low, high = (np.where(cut > 0, units.after(before + np.maximum(cut, 1)), start) for cut in (np.minimum(a, b), np.maximum(a, b)))
    ranks = [characters.before(x) for x in (start, low, high)]
    out: dict[str, list] = {"n": n.tolist(), "form": [], "prefix_chars": [], "middle_chars": [], "output": []}
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    for k, (s, x, y, e) in enumerate(zip(start.tolist(), low.tolist(), high.tolist(), end.tolist())):
        whole = plain[k] or s == e
        parts = [marks[0], data[s:x], marks[1], data[y:e], marks[2], data[x:y]]
        if suffix_first[k]:
            parts = parts[2:4] + parts[:2] + parts[4:]
        out["form"].append("plain" if whole else "spm" if suffix_first[k] else "psm")
        out["prefix_chars"].append(None if whole else int(ranks[1][k] - ranks[0][k]))
        out["middle_chars"].append(None if whole else int(ranks[2][k] - ranks[1][k]))
        out["output"].append(data[s:e] if whole else b"".join(parts))
    return out


def ask_for_middles(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """doc_id, n (units), form (plain, psm or spm), prefix_chars, middle_chars and output, the rearranged text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text = F.coalesce("text", F.lit(""))
    drawn = docs.select("doc_id", text.alias("text"), digest.alias("digest")).select(
        "doc_id", "text", *(F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    drawn = drawn.select("doc_id", "text", "h1", "h2", (marked | (F.col("h3") % 100 >= 100 - plain_percent)).alias("plain"),
                         (F.col("h4") % 100 < suffix_first_percent).alias("suffix_first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                columns = [part.column(c).to_numpy(zero_copy_only=False) for c in ("h1", "h2", "plain", "suffix_first")]
                made = rearrange(part.column("text"), *columns)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(made[c], t) for c, t in (
                        ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                        ("output", pa.string())))], ["doc_id", *made])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(
        F.concat(part[2], part[3], part[1]))


def document_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged, with digests of the new text and of the text that is rebuilt from it."""
    made = ask_for_middles(read_table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
