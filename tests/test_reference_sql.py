"""Each job that has reference SQL returns the same rows as that SQL run in DuckDB."""

import math

import duckdb
import pandas as pd
import pytest

from occurra.plans import evaluation_jobs, feature_jobs
from occurra.plans.sql import reference_sql
from occurra.sources.tables import SCHEMAS

CASES = sorted(reference_sql())


def _duck(folder, sql):
    con = duckdb.connect()
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    df = con.execute(sql).fetchdf()
    for col in df.columns:
        if isinstance(df[col].dtype, pd.DatetimeTZDtype):
            df[col] = df[col].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def _same(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) == \
               (b is None or (isinstance(b, float) and math.isnan(b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    base = data_dir / folder
    job = getattr(evaluation_jobs, name, None) or getattr(feature_jobs, name)
    got = job(spark, str(base)).toPandas()
    want = _duck(base, reference_sql()[name])
    assert list(got.columns) == list(want.columns)
    got = got.sort_values(list(got.columns)).reset_index(drop=True)
    want = want.sort_values(list(want.columns)).reset_index(drop=True)
    assert len(got) == len(want)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), want[col].tolist())):
            assert _same(a, b), (name, folder, col, i, a, b)
