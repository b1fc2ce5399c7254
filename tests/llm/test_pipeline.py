"""The corpus stages on documents with repeated rows, missing ids, null and empty texts and clashing column names."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def odd_docs(spark, data_dir, tmp_path_factory):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).withColumns(
        {"new_text": F.lit("x"), "row_number": F.lit(1)})
    first = docs.orderBy("doc_id").limit(40)
    nameless = docs.orderBy(F.desc("doc_id")).limit(40)
    no_id, no_text = F.lit(None).cast("long"), F.lit(None).cast("string")
    odd = docs.join(nameless, "doc_id", "left_anti").union(first).union(first).union(nameless.withColumn("doc_id", no_id)).union(
        first.limit(1).withColumn("text", no_text)).union(first.limit(1).withColumn("text", F.lit("")))
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    odd.write.parquet(path)
    return docs, spark.read.parquet(path)


def texts(df):
    return sorted(r["text"] for r in df.select("text").collect())


def test_stages_tell_rows_apart(spark, odd_docs):
    plain, odd = odd_docs
    good, odd_good = (corpus_pipeline.keep_good(spark, d, "").cache() for d in (plain, odd))
    assert odd_good.columns == odd.columns
    assert set(texts(odd_good)) == set(texts(good)) and odd_good.count() > good.count()
    assert odd_good.where("doc_id is null").count() > 0

    unique, odd_unique = (corpus_pipeline.keep_one_of_each_group(spark, d, "").cache() for d in (good, odd_good))
    assert odd_unique.count() == unique.count()

    for stage in (corpus_pipeline.cut_repeats, corpus_pipeline.hide_personal_data):
        out = stage(spark, odd_good, "")
        assert out.columns == odd.columns and out.count() == odd_good.count()
        assert out.where("n_chars <> length(text)").count() == 0

    pieces = corpus_pipeline.pack_sequences(spark, odd_good, "")
    assert pieces.where("piece = 0").groupBy("doc_id").count().exceptAll(odd_good.groupBy("doc_id").count()).count() == 0
    assert pieces.where("piece = 0").count() == odd_good.count()


def test_stages_on_an_empty_table(spark, odd_docs):
    docs = odd_docs[0].where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
