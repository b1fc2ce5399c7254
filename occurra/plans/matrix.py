"""Training matrices: feature blocks of one configuration merged onto the cohort.

A matrix row is one occurrence: its key, patient attributes, the label and a
``map<string, double>`` of features. Occurring (count) features are dense: every kept
one is present, 0 where the occurrence has no event. Numeric features are present only
where a value exists (absent means unknown, imputed later on training rows only).

The dense fill uses the catalog of kept occurring features as a literal array. Its size
is bounded by (identities per occurrence) / threshold, independent of the cohort size,
so it is safe to carry in the plan; the per-occurrence map is built with JVM-side
higher-order functions, not Python.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY, MRN
from ..functions.columns import age_years, interval_name
from ..operators import features as feat
from .context import Tables

MAP_TYPE = "map<string,double>"
EXTRACTION_THRESHOLD = 0.01
NUMERIC_AGGREGATES = ("min", "max", "mean", "count")
#: What each block type tells about an identity.
AGGREGATES = {"numeric": NUMERIC_AGGREGATES, "numeric_binned": ("mean",), "occurring": ("count",), "occurring_binned": ("count",),
              "numeric_time_series": ("slope", "first", "last", "mean", "count")}


def extract(t: Tables, blocks: list[tuple[str, int, int]], bin_size: int = 30) -> None:
    """Group the events of all these blocks, each a type with its first and last day, in one pass and keep them for the session.

    Rare identities are still there, so every coverage threshold is served by the same groups.
    """
    groups = t.__dict__.setdefault("_groups", {})
    new = [b for b in dict.fromkeys((kind, int(start), int(end)) for kind, start, end in blocks) if (*b, bin_size) not in groups]
    series = [b for b in new if b[0] == "numeric_time_series"]
    for kind, start, end in series:
        rows = feat.time_series_features(feat.time_series_extract(t.occurrences, t.coded_events, start, end))
        groups[kind, start, end, bin_size] = rows.withColumnRenamed("series", "identity").withColumns(
            {"window_start": F.lit(start), "window_end": F.lit(end)}).persist(StorageLevel.MEMORY_AND_DISK)
    new = [b for b in new if b not in series]
    if unknown := {kind for kind, *_ in new} - AGGREGATES.keys():
        raise ValueError(f"unknown feature types {sorted(unknown)}")
    if new:
        made = feat.block_groups(t.occurrences, t.coded_events, new, bin_size, feat.builtin_aggregates(NUMERIC_AGGREGATES)).persist(StorageLevel.MEMORY_AND_DISK)
        for i, b in enumerate(new):
            groups[*b, bin_size] = made.where(F.col("block") == i).drop("block")


def block_rows(t: Tables, feature_type: str, start: int, end: int, min_coverage: float,
               bin_aggregates=("mean",), bin_size: int = 30, name_bins: bool = True) -> DataFrame:
    """Long rows ``KEY, feature, value`` of one block type and window, clipped by identity coverage.

    With ``name_bins``, each bin of a feature gets a name of its own, as a matrix needs. ``extract`` several blocks
    beforehand to share one pass over the events.
    """
    extract(t, [(feature_type, start, end)], bin_size)
    groups = feat.keep_covered(t.__dict__["_groups"][feature_type, int(start), int(end), bin_size], t.n_cohort, min_coverage)
    names = bin_aggregates if feature_type == "numeric_binned" else AGGREGATES[feature_type]
    rows = feat.unpivot(groups, names)
    if feature_type == "numeric_time_series":
        rows = rows.where("value is not null")
    if name_bins and feature_type.endswith("_binned"):
        rows = rows.withColumn("feature", interval_name("feature", "window_start", "window_end"))
    return rows.select(*KEY, "window_start", "window_end", "feature", "value")


def is_dense(feature_type: str) -> bool:
    return feature_type.startswith("occurring")


def assemble_features(occurrences: DataFrame, rows: DataFrame, dense_names: list[str]) -> DataFrame:
    """One row per occurrence with a features map; ``dense_names`` are filled with 0 when absent."""
    present = rows.groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("_m"))
    base = occurrences.select(*KEY).join(present, KEY, "left")
    m = F.coalesce(F.col("_m"), F.create_map().cast(MAP_TYPE))
    names = F.array(*[F.lit(x) for x in dense_names]).cast("array<string>")
    absent = F.array_except(names, F.map_keys(m))
    return base.select(*KEY, F.map_concat(m, F.map_from_arrays(absent, F.transform(absent, lambda _: F.lit(0.0)))).alias("features"))


def dense_catalog(rows: DataFrame) -> list[str]:
    """Distinct names of kept count features (a bounded catalog, see the module note)."""
    return sorted(r[0] for r in rows.select("feature").distinct().collect())


def with_attributes(base: DataFrame, demographics: DataFrame, labels: DataFrame) -> DataFrame:
    """Add gender, race, religion (NULL if unregistered), age in years and the label."""
    demo = demographics.select(MRN, "gender", "race", "religion").dropDuplicates([MRN])
    out = base.join(demo, MRN, "left").join(labels.select(*KEY, "label"), KEY, "left")
    return out.select(*KEY, F.col("label").cast("int").alias("label"), "gender", "race", "religion",
                      age_years().alias("age_years"), "features")


def config_blocks(cfg: dict) -> list[tuple[str, int, int, float]]:
    """The (type, start, end, threshold) of a configuration's numeric and occurring blocks."""
    out = []
    for side in ("numeric", "occurring"):
        thr = max(EXTRACTION_THRESHOLD, float(cfg[f"threshold_{side}"]))
        out.append((cfg[f"feature_type_{side}"], int(cfg[f"window_start_{side}"]), int(cfg[f"window_end_{side}"]), thr))
    return out


def config_row(t: Tables, config_id: int) -> dict:
    rows = t.raw("sweep_configurations").where(F.col("config_id") == config_id).collect()
    if not rows:
        raise ValueError(f"no configuration {config_id}")
    return rows[0].asDict()


def matrix_for_config(t: Tables, cfg: dict, labelled_only: bool = True, bin_aggregates=("mean",)) -> DataFrame:
    """The training matrix of one configuration (unlabelled occurrences left out by default)."""
    extract(t, [block[:3] for block in config_blocks(cfg)])
    blocks = [(ft, block_rows(t, ft, s, e, thr, bin_aggregates=bin_aggregates)) for ft, s, e, thr in config_blocks(cfg)]
    rows = blocks[0][1].unionByName(blocks[1][1]).select(*KEY, "feature", "value")
    dense = [n for ft, r in blocks if is_dense(ft) for n in dense_catalog(r)]
    base = assemble_features(t.occurrences, rows, dense)
    from ..sources.cohort import target_labels
    m = with_attributes(base, t.raw("demographics"), target_labels(t.raw("outcome_labels"), cfg["target"]))
    return m.where(F.col("label").isNotNull()) if labelled_only else m


def training_matrix(t: Tables, config_id: int, labelled_only: bool = True) -> DataFrame:
    return matrix_for_config(t, config_row(t, config_id), labelled_only)
