"""From raw documents to packed training sequences, one stored table after each stage.

Rows are told apart even where documents share an id or have none: each is judged by itself, of repeated rows one stays after
near-duplicate removal, and pieces carry the ids as given. Null texts count as empty, which the quality rules reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurra.llm.corpus import read_table, stored
from occurra.llm.near_duplicates import link_documents
from occurra.llm.packing import pack_documents
from occurra.llm.personal_data import redact_documents
from occurra.llm.quality_rules import score_documents
from occurra.llm.repeated_text import remove_repeats
from occurra.llm.word_bpe import tokenizer_file


def new_name(docs: DataFrame, name: str) -> str:
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents and the column that numbers their rows: doc_id, or a stored new one if ids are missing or repeated.

    New numbers follow the order of the ids. Rows of one id are spread by their place, so no task gets all of them.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs, "doc_id"
    number = new_name(docs, "row_number")
    placed = docs.withColumn(number, F.monotonically_increasing_id()).orderBy("doc_id", number)
    return stored(placed.withColumn(number, F.monotonically_increasing_id()), "numbered"), number


def texts(rows: DataFrame, number: str) -> DataFrame:
    return rows.select(F.col(number).alias("doc_id"), "text")


def only(docs: DataFrame, rows: DataFrame, number: str, verdicts: DataFrame) -> DataFrame:
    """The documents whose verdict is to keep them."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)


def with_text(docs: DataFrame, rows: DataFrame, number: str, results: DataFrame, column: str) -> DataFrame:
    """The documents with another text, their other columns unchanged but for the length."""
    text = new_name(rows, "new_text")
    out = rows.join(results.select(F.col("doc_id").alias(number), F.col(column).alias(text)), number)
    return out.withColumns({"text": F.col(text), "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, number = numbered(docs)
    judged = rows.select(F.col(number).alias("doc_id"), "text", "lang")
    return only(docs, rows, number, score_documents(judged, tokenizer_file("piece_bpe_32k.model")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, number = numbered(docs)
    return only(docs, rows, number, link_documents(texts(rows, number)))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, number = numbered(docs)
    return with_text(docs, rows, number, remove_repeats(texts(rows, number)), "kept_text")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, number = numbered(docs)
    return with_text(docs, rows, number, redact_documents(texts(rows, number)), "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, number = numbered(docs)
    pieces = pack_documents(texts(rows, number), tokenizer_file("word_bpe_49k.json"))
    if number == "doc_id":
        return pieces
    given = rows.select(F.col(number).alias("row"), F.col("doc_id").alias("given_id"))
    return pieces.withColumnRenamed("doc_id", "row").join(given, "row").select(
        F.col("given_id").alias("doc_id"), *(c for c in pieces.columns if c != "doc_id"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_text", cut_repeats),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
