"""Lazy access to the input tables of one folder and the frames most jobs derive from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..sources import cohort as cohort_src
from ..sources import observations as obs_src
from ..sources.tables import read_table


class Tables:
    """The tables under ``base_dir`` and the clean frames built from them (all lazy)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def events(self) -> DataFrame:
        """The clean event table (one row per event_id, ids trimmed, bad values NULL)."""
        return obs_src.clean_events(self.raw("observations"))

    @cached_property
    def coded_events(self) -> DataFrame:
        """The clean events as features need them: described only where they have no code."""
        return obs_src.clean_events(self.raw("observations"), described=False)

    @cached_property
    def occurrences(self) -> DataFrame:
        return cohort_src.occurrence_keys(self.raw("index_events"))

    @cached_property
    def n_cohort(self) -> int:
        return self.occurrences.count()

    @cached_property
    def labels(self) -> DataFrame:
        """Agreeing label rows per key (conflicting keys left out)."""
        return cohort_src.label_table(self.raw("outcome_labels"))

    def population(self, target: str) -> DataFrame:
        """Cohort occurrences with a non-null ``target`` label: ``KEY, label``."""
        lab = cohort_src.target_labels(self.raw("outcome_labels"), target)
        return self.occurrences.join(lab.where(lab.label.isNotNull()), ["medical_record_number", "age_in_days"], "inner")
