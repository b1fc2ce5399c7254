"""Readable feature names: ``Class | Description (aggregate)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The condition classes of the clinical event feed.
CONDITION_CLASSES = ["Diagnosis", "Drug", "LabValue", "Procedure", "VitalSign"]
# Patient attribute prefixes, shown with '_' as a space and '.' as '|'.
ATTRIBUTE_PREFIXES = ["age", "gender", "religion", "race"]


def friendly_names(catalog: DataFrame, descriptions: DataFrame) -> DataFrame:
    """``feature, friendly`` for every catalog name; unknown shapes pass unchanged.

    ``descriptions``: ``condition_class, context, code, description`` (one per code).
    A name whose second ``__`` part is a condition class carries an aggregate prefix;
    otherwise it is a time series. The rest is class, context and code (the description
    is looked up) or class and description.
    """
    parts = F.split(F.col("feature"), "__")
    has_agg = F.try_element_at(parts, F.lit(2)).isin(CONDITION_CLASSES)
    rest = F.when(has_agg, F.slice(parts, 2, F.size(parts))).otherwise(parts)
    x = catalog.select("feature").distinct().select(
        "feature", rest.alias("_rest"), F.when(has_agg, F.try_element_at(parts, F.lit(1))).otherwise(F.lit("time series")).alias("_agg"))
    x = x.withColumn("_cls", F.try_element_at("_rest", F.lit(1))).withColumn("_n", F.size("_rest"))
    x = x.withColumn("condition_class", F.when(F.col("_n") == 3, F.col("_cls"))) \
        .withColumn("context", F.when(F.col("_n") == 3, F.try_element_at("_rest", F.lit(2)))) \
        .withColumn("code", F.when(F.col("_n") == 3, F.try_element_at("_rest", F.lit(3))))
    d = descriptions.select("condition_class", "context", "code", F.col("description").alias("_looked_up"))
    x = x.join(d, ["condition_class", "context", "code"], "left")
    desc = F.when(F.col("_n") == 3, F.col("_looked_up")).when(F.col("_n") == 2, F.try_element_at("_rest", F.lit(2)))
    x = x.withColumn("_d", desc)
    cap = F.concat(F.upper(F.substring("_d", 1, 1)), F.lower(F.substring("_d", 2, 1 << 30)))
    known = F.col("_cls").isin(CONDITION_CLASSES) & F.col("_d").isNotNull()
    friendly = F.concat(F.col("_cls"), F.lit(" | "), cap, F.lit(" ("), F.col("_agg"), F.lit(")"))
    attr = F.col("feature").rlike("^(" + "|".join(ATTRIBUTE_PREFIXES) + ")")
    attr_name = F.translate(F.col("feature"), "_.", " |")
    return x.select("feature", F.when(attr, attr_name).when(known, friendly).otherwise(F.col("feature")).alias("friendly"))
