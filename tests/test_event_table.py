"""The event table is dealt evenly: by the number of deliveries while it is made, and by bucket where it is stored."""

import pathlib
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from occurra.sources import observations
from occurra.sources.tables import SCHEMAS


def _made_up(spark, events, corrected=0):
    """Made-up deliveries of so many events; the first ones come again later with another value."""
    day = datetime(2024, 1, 1)
    rows = [(i, f" {i % 7}", 1000 + i, "LabValue", "LAB", "x", "made up", float(i), day) for i in range(events)]
    rows += [(i, f"{i % 7} ", 1000 + i, "LabValue", "LAB", "x", "made up", -1.0, day + timedelta(days=1)) for i in range(corrected)]
    return spark.createDataFrame(rows, SCHEMAS["observations"])


def test_no_task_sorts_a_large_share_of_the_feed(spark, monkeypatch):
    monkeypatch.setattr(observations, "ROWS_PER_SORT", 100, raising=False)
    events = observations.clean_events(_made_up(spark, 2000))
    sizes = [r[0] for r in events.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 2000 and max(sizes) < 300


def test_only_events_without_a_code_keep_their_description_for_features(spark):
    """Made-up deliveries, some of them alike but for their description."""
    day = datetime(2024, 1, 1)
    rows = [(i, "1", 1000, "LabValue", "LAB", "x" if i % 2 else None, text, 1.0, day) for i in range(20) for text in ("made up", "made up too")]
    raw = spark.createDataFrame(rows, SCHEMAS["observations"])
    whole, short = (observations.clean_events(raw, described) for described in (True, False))
    assert {(r.code, r.description) for r in short.collect()} == {("x", None), (None, "made up too")}
    assert sorted(whole.drop("description").collect(), key=str) == sorted(short.drop("description").collect(), key=str)


def test_merged_buckets_hold_one_file_each_and_the_latest_values(spark, tmp_path):
    table, merging = str(tmp_path / "events"), "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        observations.ingest(_made_up(spark, 2000), table, str(tmp_path / "quarantine"))
        folders = [len(list(folder.glob("*.parquet"))) for folder in pathlib.Path(table).glob("event_bucket=*")]
        assert len(folders) == observations.N_EVENT_BUCKETS and set(folders) == {1}
        observations.merge_batch(spark, table, _made_up(spark, 2100, corrected=50))
    finally:
        spark.conf.set(merging, before)
    stored = observations.read_clean(spark, table)
    assert stored.count() == 2100 and stored.where("numeric_value = -1").count() == 50
    assert {r[0] for r in stored.select("medical_record_number").distinct().collect()} == {str(i) for i in range(7)}
