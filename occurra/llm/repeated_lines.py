"""Lines that many documents share, such as menus and disclaimers, removed from all but one of them with SQL functions alone.

Lines are compared without white space at their ends and without regard to ASCII case. Hashes of the keys (128 bits) are
range-partitioned and sorted by document and position, so that each run of one key streams past once. A few keys can hold
much of all lines and would overload a range; these are counted by partial sums and looked up in a small table instead.
What comes back for each document are bitmaps of the lines to drop, one 64-bit word for each 64 lines that has any, never text.

A null text counts as an empty one, which is one empty line. Rows that repeat a doc_id count as one document, and each
keeps its own text. A null doc_id counts as the smallest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import read_table, stored

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Keys with more than this share of all lines are counted apart from the others; at most 1 / FREQUENT of them exist.
FREQUENT = 0.001


def line_key(line: Column) -> Column:
    """What makes two lines equal."""
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def with_version(docs: DataFrame) -> DataFrame:
    """doc_id, text without nulls, and a hash of it that tells rows with one doc_id apart."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"))


def shared_lines(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """doc_id, version, word and bits: the lines to drop among lines 64 * word to 64 * word + 63 of a text.

    A key of at least `shortest` characters that stands in at least `documents` documents stays in the last one only.
    """
    lines = with_version(docs).select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    key = line_key(F.col("line"))
    lines = stored(lines.select("doc_id", "version", "at", key.alias("key")).where(F.char_length("key") >= shortest).select(
        F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("g"), "doc_id", "version", "at"), "line-keys")

    # The list may hold rarer keys too, never more than a fixed number, and no frequent one is left out.
    frequent = lines.select("h").freqItems(["h"], FREQUENT).first()[0] or []
    often = lines.where(F.col("h").isin(frequent))
    last = often.groupBy("h", "g").agg(F.count_distinct(F.struct("doc_id")).alias("n"), F.max(F.struct("doc_id")).alias("last")).where(F.col("n") >= documents)
    dropped_often = often.join(F.broadcast(last), ["h", "g"]).where(~F.col("doc_id").eqNullSafe(F.col("last.doc_id")))

    order = [F.col("doc_id").desc_nulls_last(), F.col("at")]
    ranged = lines.where(~F.col("h").isin(frequent)).repartitionByRange("h", "g").sortWithinPartitions("h", "g", *order)
    run = Window.partitionBy("h", "g")
    ranked = ranged.withColumn("place", F.dense_rank().over(run.orderBy(F.col("doc_id").desc_nulls_last())))
    dropped = ranked.withColumn("n", F.max("place").over(run)).where((F.col("n") >= documents) & (F.col("place") > 1))

    places = ["doc_id", "version", "at"]
    word = F.floor(F.col("at") / 64).cast("int")
    return dropped.select(*places).unionByName(dropped_often.select(*places)).groupBy("doc_id", "version", word.alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))


def kept_lines(text: Column, words: Column) -> Column:
    """The lines of a text that its bitmaps don't drop."""
    lines = F.split(text, "\n")
    gone = F.flatten(F.transform(words, lambda w: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit(w["bits"], b) == 1), lambda b: 64 * w["word"] + b)))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return F.transform(kept, lambda i: F.get(lines, i))


def drop_shared_lines(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept_text."""
    bitmaps = shared_lines(docs, shortest, documents).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("word", "bits")).alias("words"), F.sum(F.bit_count("bits")).alias("n_dropped"))
    texts, bitmaps = with_version(docs).alias("t"), bitmaps.alias("b")
    same = F.col("t.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("t.version") == F.col("b.version"))
    return texts.join(bitmaps, same, "left").select(
        "t.doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("words").isNull(), F.col("text")).otherwise(F.array_join(kept_lines(F.col("text"), F.col("words")), "\n")).alias("kept_text"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = drop_shared_lines(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
