"""The streamed feature table equals a batch run over the same made-up deliveries, corrections included."""

from datetime import datetime

from occurra.operators.features import occurring_features
from occurra.sources.observations import clean_events
from occurra.sources.tables import SCHEMAS
from occurra.streaming.features import read_feature_table, start_feature_stream

WINDOWS = [(-360, -1), (-90, -1)]


def _delivery(event, patient, age, code, day):
    return (event, patient, age, "Diagnosis", "ICD", code, "made up", None, datetime(2024, 1, day))


def test_corrections_leave_no_stale_counts(spark, tmp_path):
    cohort = spark.createDataFrame([("a", 1000), ("b", 1000), ("c", 1000)], "medical_record_number string, age_in_days int")
    batches = [
        [_delivery(1, "a", 990, "x", 1), _delivery(2, "b", 800, "y", 1), _delivery(3, "c", 950, "x", 1)],
        # Event 1 moves to another patient and leaves the first without any; event 3 loses its age; event 2 comes again.
        [_delivery(1, " b ", 990, "x", 2), _delivery(3, "c", None, "x", 2), _delivery(2, "b", 800, "y", 1)],
        [_delivery(4, "c", 999, "z", 3)],
    ]
    feed = tmp_path / "feed"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["observations"]).coalesce(1).write.parquet(f"{feed}/batch_{i}")
        start_feature_stream(spark, cohort, f"{feed}/batch_*", f"{tmp_path}/events", f"{tmp_path}/features",
                             f"{tmp_path}/checkpoint", WINDOWS).awaitTermination()
        seen = spark.createDataFrame([r for b in batches[:i + 1] for r in b], SCHEMAS["observations"])
        want = occurring_features(cohort, clean_events(seen), WINDOWS)
        got = read_feature_table(spark, f"{tmp_path}/features").select(*want.columns)
        assert sorted(got.collect()) == sorted(want.collect())
