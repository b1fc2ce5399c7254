"""Scalar column expressions: id normalisation, value cleaning, feature naming, ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel the feed uses for "no measurement".
MISSING_SENTINEL = 999999.0
# Ages at or above this many days are load placeholders, not real ages.
MAX_PLAUSIBLE_AGE_DAYS = 50000
DAYS_PER_YEAR = 365


def trim_id(c: Column | str) -> Column:
    """Patient id with surrounding white space removed; case and leading zeros kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def clean_value(c: Column | str) -> Column:
    """NaN and the missing-value sentinel become NULL; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (c == F.lit(MISSING_SENTINEL)), F.lit(None).cast("double")).otherwise(c)


def normalized_description(c: Column | str) -> Column:
    """Description trimmed, inner white-space runs made one space, lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def measurement_identity(cls="condition_class", ctx="context", code="code", desc="description") -> Column:
    """Identity of a lab or vital series: class__context__code, or class__description without a code."""
    return F.when(F.col(code).isNotNull(), F.concat_ws("__", F.col(cls), F.col(ctx), F.col(code))) \
        .otherwise(F.concat(F.col(cls), F.lit("__"), normalized_description(desc)))


def coded_identity(cls="condition_class", ctx="context", code="code") -> Column:
    """Identity of a coded event: class__context__code; NULL when the event has no code."""
    return F.concat(F.col(cls), F.lit("__"), F.col(ctx), F.lit("__"), F.col(code))


def interval_name(feature: Column | str, start: Column | str, end: Column | str) -> Column:
    """Feature name with its bin appended: ``<feature>__from_<start>_to_<end>``."""
    f = F.col(feature) if isinstance(feature, str) else feature
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.concat(f, F.lit("__from_"), s.cast("string"), F.lit("_to_"), e.cast("string"))


def age_years(c: Column | str = "age_in_days") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double") / F.lit(float(DAYS_PER_YEAR))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))
