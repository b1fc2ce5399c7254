"""Encoded inputs, cross-validation with the caller's transforms and samplers, resumed sweeps, and Shapley values."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from occurra.operators import explain, models
from occurra.operators.splits import stratified_folds

MATRIX = ("medical_record_number string, age_in_days int, label int, gender string, race string, religion string, age_years double, "
          "features map<string,double>")


@pytest.fixture(scope="module")
def matrix(spark):
    """Made-up rows whose label follows one count and one measurement; some measurements and attributes are missing."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(240):
        a, b = int(rng.integers(0, 3)), float(rng.normal(5))
        features = {"count__A": float(a), **{f"count__N{k}": float(rng.integers(0, 2)) for k in range(6)}}
        if rng.random() < .8:
            features["mean__B"] = b
        rows.append((f"{i:04d}", 20_000 + i, int(a + b - 5 + rng.normal() * .5 > 1), ["F", "M", None][i % 3], "x", None, 50.0 + i % 9, features))
    return stratified_folds(spark.createDataFrame(rows, MATRIX), 4, 3).persist()


def test_shapley_values_of_a_linear_model(matrix):
    rows = matrix.drop("fold")
    fitted = models.fit(rows, "logistic_regression")
    explained = rows.where("medical_record_number < '0010'")
    found = explain.shapley_values(fitted, explained, rows).collect()
    names = explain.selected_names(fitted)
    weights = dict(zip(names, fitted.model.stages[-1].coefficients.toArray()))
    x = {r.medical_record_number: r.x for r in explain._selected_inputs(fitted, rows).collect()}
    mean = dict(zip(names, np.mean(list(x.values()), axis=0)))
    assert len(found) == 10 * len(names)
    for r in found:
        own = dict(zip(names, x[r.medical_record_number]))
        assert r.weight == pytest.approx(weights[r.feature] * (own[r.feature] - mean[r.feature]), abs=1e-6)
