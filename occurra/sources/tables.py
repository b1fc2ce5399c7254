"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema avoids schema inference on every scan and makes a
missing or retyped column fail at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS, B = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.TimestampType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "demographics": _schema(("medical_record_number", S), ("birth_date", T.DateType()),
                            ("gender", S), ("race", S), ("religion", S)),
    "index_events": _schema(("medical_record_number", S), ("age_in_days", I), ("added_at", TS)),
    "outcome_labels": _schema(("medical_record_number", S), ("age_in_days", I),
                              ("adverse_event", I), ("readmit_30d", I), ("mortality_1y", I)),
    "observations": _schema(("event_id", L), ("medical_record_number", S), ("age_in_days", I),
                            ("condition_class", S), ("context", S), ("code", S),
                            ("description", S), ("numeric_value", D), ("recorded_at", TS)),
    "sweep_runs": _schema(("run_id", L), ("comment", S), ("version", S), ("uses_rfe", B),
                          ("start_time", TS), ("end_time", TS)),
    "sweep_configurations": _schema(("config_id", L), ("run_id", L), ("target", S),
                                    ("threshold_numeric", D), ("window_start_numeric", I),
                                    ("window_end_numeric", I), ("feature_type_numeric", S),
                                    ("threshold_occurring", D), ("window_start_occurring", I),
                                    ("window_end_occurring", I), ("feature_type_occurring", S)),
    "sweep_results": _schema(("result_id", L), ("config_id", L), ("algorithm", S), ("sampler", S),
                             ("created_at", TS)),
    "fold_predictions": _schema(("result_id", L), ("fold", I), ("medical_record_number", S),
                                ("age_in_days", I), ("y_true", I), ("y_pred", I), ("y_prob", D)),
}

LABEL_TARGETS = ["adverse_event", "readmit_30d", "mortality_1y"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)
