"""Named feature jobs: each reads the tables under ``base_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..functions.columns import MAX_PLAUSIBLE_AGE_DAYS, age_years, interval_name, trim_id
from ..operators import features as feat
from ..operators.risk import rank_risk_changes, risk_change
from ..operators.window_join import window_join as _window_join
from ..session import work_path
from ..sources import observations as obs_src
from .context import Tables

STANDARD_WINDOWS = [(-360, -1), (-180, -1), (-90, -1)]
YEAR_WINDOW = (-360, -1)


def ingest_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reduce the raw feed to the clean event table, write it with its quarantine, read it back."""
    t = Tables(spark, base_dir)
    root = work_path(spark, "clean-events")
    obs_src.ingest(t.raw("observations"), f"{root}/events", f"{root}/quarantine")
    return obs_src.read_clean(spark, f"{root}/events")


def scan_condition_events(spark: SparkSession, base_dir: str, condition_class: str = "Drug") -> DataFrame:
    """Clean events of one condition class for the cohort's patients, whatever their age."""
    t = Tables(spark, base_dir)
    from ..sources.cohort import cohort_patients
    ev = t.events.where(F.col("condition_class") == condition_class)
    return ev.join(cohort_patients(t.raw("index_events")), "medical_record_number", "left_semi") \
        .select("event_id", "medical_record_number", "age_in_days", "context", "code", "description", "numeric_value")


def window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return _window_join(t.occurrences, t.events, *YEAR_WINDOW).select(
        *KEY, "event_id", "offset", "condition_class", "context", "code", "description", "numeric_value")


def numeric_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return feat.numeric_features(t.occurrences, t.events, STANDARD_WINDOWS)


def occurring_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return feat.occurring_features(t.occurrences, t.events, STANDARD_WINDOWS)


def numeric_binned_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return feat.numeric_binned_features(t.occurrences, t.events, *YEAR_WINDOW, 30)


def occurring_binned_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return feat.occurring_binned_features(t.occurrences, t.events, *YEAR_WINDOW, 30)


def custom_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric extraction with caller-supplied aggregates: value range and days measured."""
    t = Tables(spark, base_dir)
    aggs = {"range": F.max("value") - F.min("value"), "days": F.count_distinct("offset")}
    return feat.numeric_features(t.occurrences, t.events, [YEAR_WINDOW], aggregates=aggs)


def coverage_clip(spark: SparkSession, base_dir: str, threshold: float = 0.03) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = feat.occurring_features(t.occurrences, t.events, STANDARD_WINDOWS)
    return feat.feature_coverage(rows, t.n_cohort, threshold)


def series_coverage_clip(spark: SparkSession, base_dir: str, threshold: float = 0.05) -> DataFrame:
    t = Tables(spark, base_dir)
    return feat.series_coverage(t.occurrences, t.events, *YEAR_WINDOW, t.n_cohort, threshold)


def time_series_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return feat.time_series_extract(t.occurrences, t.events, *YEAR_WINDOW, 0.01, t.n_cohort)


def time_series_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return feat.time_series_features(feat.time_series_extract(t.occurrences, t.events, *YEAR_WINDOW, 0.01, t.n_cohort))


def _risk_changes(t: Tables, coverage: float, classes=feat.CODED_CLASSES) -> DataFrame:
    ev = t.events.where(F.col("condition_class").isin(list(classes)))
    rows = feat.occurring_features(t.occurrences, ev, [YEAR_WINDOW])
    kept = feat.feature_coverage(rows, t.n_cohort, coverage)
    return risk_change(rows, kept, t.population("adverse_event"))


def risk_change_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome rate with and without each coded feature of the year before the index event."""
    return _risk_changes(Tables(spark, base_dir), 0.01).drop("positives_with")


def drug_risk_screen(spark: SparkSession, base_dir: str, top_n: int = 10) -> DataFrame:
    """Drugs of the 360 days before the index event with the largest rise in adverse-event risk."""
    changes = _risk_changes(Tables(spark, base_dir), 0.03, classes=["Drug"])
    return rank_risk_changes(changes, "count__Drug__RX__", top_n)


def age_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return t.occurrences.where(F.col("age_in_days") < MAX_PLAUSIBLE_AGE_DAYS) \
        .select(*KEY, age_years().alias("age_years"))


def cohort_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort size, patients, label rows, labelled occurrences and target names, in one row."""
    t = Tables(spark, base_dir)
    ie = t.raw("index_events")
    ol = t.raw("outcome_labels")
    targets = sorted(c for c in ol.columns if c not in KEY)
    a = ie.agg(F.count(F.lit(1)).alias("n_index_rows"),
               F.count_distinct(trim_id("medical_record_number"), "age_in_days").alias("n_occurrences"),
               F.count_distinct(trim_id("medical_record_number")).alias("n_patients"))
    b = ol.agg(F.count(F.lit(1)).alias("n_label_rows"))
    lab_keys = ol.select(trim_id("medical_record_number").alias("medical_record_number"), "age_in_days").distinct()
    c = t.occurrences.join(lab_keys, KEY, "left_semi").agg(F.count(F.lit(1)).alias("n_labelled_occurrences"))
    # Three one-row aggregates side by side; each input is reduced to a single row first.
    one = a.withColumn("_j", F.lit(1)).join(b.withColumn("_j", F.lit(1)), "_j").join(c.withColumn("_j", F.lit(1)), "_j")
    return one.select("n_index_rows", "n_occurrences", "n_patients", "n_label_rows", "n_labelled_occurrences",
                      F.array(*[F.lit(x) for x in targets]).alias("targets"))


def select_target(spark: SparkSession, base_dir: str, target: str = "adverse_event") -> DataFrame:
    from ..sources.cohort import select_target as _select
    return _select(Tables(spark, base_dir).raw("outcome_labels"), target)


def normalize_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw patient id form of the event, cohort and label tables, trimmed and checked."""
    t = Tables(spark, base_dir)
    raw = t.raw("observations").select(F.col("medical_record_number").alias("raw_id")) \
        .unionByName(t.raw("index_events").select(F.col("medical_record_number").alias("raw_id"))) \
        .unionByName(t.raw("outcome_labels").select(F.col("medical_record_number").alias("raw_id")))
    counted = raw.groupBy("raw_id").agg(F.count(F.lit(1)).alias("n_rows")) \
        .withColumn("medical_record_number", trim_id("raw_id"))
    reg = t.raw("demographics").select("medical_record_number").distinct().withColumn("registered", F.lit(True))
    return counted.join(reg, "medical_record_number", "left") \
        .select("raw_id", "medical_record_number", F.coalesce("registered", F.lit(False)).alias("registered"), "n_rows")


def code_descriptions(events: DataFrame) -> DataFrame:
    """One description per coded concept: the spelling used for the most patients, then the smallest."""
    coded = events.where(F.col("code").isNotNull())
    code = ["condition_class", "context", "code"]
    per_spelling = coded.select(*code, "description", "medical_record_number").distinct() \
        .groupBy(*code, "description").agg(F.count(F.lit(1)).alias("n"))
    best = per_spelling.groupBy(*code).agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("description").alias("d"))).alias("b"),
        F.count(F.lit(1)).alias("n_spellings"))
    patients = coded.select(*code, "medical_record_number").distinct().groupBy(*code) \
        .agg(F.count(F.lit(1)).alias("n_patients"))
    return best.join(patients, code).select(*code, F.col("b.d").alias("description"), "n_patients", "n_spellings")


def code_description(spark: SparkSession, base_dir: str) -> DataFrame:
    return code_descriptions(Tables(spark, base_dir).events)


def code_prevalence_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct patients per code by HyperLogLog++ (1% relative standard error), events exactly."""
    ev = Tables(spark, base_dir).events.where(F.col("code").isNotNull())
    return ev.groupBy("condition_class", "context", "code").agg(
        F.approx_count_distinct("medical_record_number", 0.01).cast("double").alias("n_patients_approx"),
        F.count(F.lit(1)).alias("n_events"))


def window_bins_of(configs: DataFrame, bin_size: int = 30) -> DataFrame:
    """Distinct bins covering the windows of binned configurations; bins clip at the window end."""
    w = configs.where(F.col("feature_type_numeric") == "numeric_binned") \
        .select(F.col("window_start_numeric").alias("s"), F.col("window_end_numeric").alias("e")).distinct() \
        .where(F.col("s") < F.col("e"))
    b = w.withColumn("bin_start", F.explode(F.sequence("s", F.col("e") - 1, F.lit(bin_size))))
    b = b.withColumn("bin_end", F.least(F.col("bin_start") + bin_size - 1, F.col("e")))
    return b.groupBy("bin_start", "bin_end").agg(F.count(F.lit(1)).alias("n_windows"))


def window_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_bins_of(Tables(spark, base_dir).raw("sweep_configurations"))


def interval_feature_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = feat.numeric_binned_features(t.occurrences, t.events, *YEAR_WINDOW, 30)
    return rows.select(*KEY, interval_name("feature", "window_start", "window_end").alias("feature"), "value")


def select_features(rows: DataFrame, pattern: str) -> DataFrame:
    """The features whose name matches ``pattern`` anywhere (Java regex, case-sensitive).

    A matrix keeps all of its occurrences, without features where none matches; of long rows, those that match remain.
    """
    if "features" in rows.columns:
        return rows.withColumn("features", F.map_filter("features", lambda name, _: F.rlike(name, F.lit(pattern))))
    return rows.where(F.col("feature").rlike(pattern))


def select_features_regex(spark: SparkSession, base_dir: str, pattern: str = "Drug__RX__400[0-2]") -> DataFrame:
    t = Tables(spark, base_dir)
    rows = feat.occurring_features(t.occurrences, t.events, [YEAR_WINDOW])
    return select_features(rows, pattern).select(*KEY, "feature", "value")
