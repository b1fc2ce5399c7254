"""Explanations of a logistic regression equal those from synthetic rows that the model scores."""

import pytest

from occurra.operators import explain, models

ROWS = [(f"p{i}", 9000 + i, int(i % 3 == 0 or i % 7 == 1), "F" if i % 2 else "M", None, "x", 30.0 + i % 9,
         {"count__a": float(i % 4), "mean__b": float(i % 5) - i % 3} if i % 6 else {"count__a": 1.0}) for i in range(60)]
SCHEMA = ("medical_record_number string, age_in_days int, label int, gender string, race string, religion string, age_years double, "
          "features map<string,double>")


@pytest.mark.parametrize("method", [explain.shapley_values, explain.lime])
def test_linear_models_are_explained_like_any_other(spark, monkeypatch, method):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    fitted = models.fit(rows, "logistic_regression")
    direct = {tuple(r)[:3]: r.weight for r in method(fitted, rows.limit(5), rows).collect()}
    monkeypatch.setattr(explain, "linear_logit", lambda fitted: None)
    scored = {tuple(r)[:3]: r.weight for r in method(fitted, rows.limit(5), rows).collect()}
    assert len(direct) == 5 * len(explain.selected_names(fitted))
    assert direct == pytest.approx(scored, abs=1e-9)


def test_missing_and_null_features_take_their_fill(spark):
    rows = spark.createDataFrame([({"b": 2.0, "z": 9.0},), ({"a": None},), ({},)], "features map<string,double>")
    filled = rows.select(models.dense_array(models.FeatureSpace(["a", "b"], [0.5, 7.0])).alias("x"))
    assert [r.x for r in filled.collect()] == [[0.5, 2.0], [0.5, 7.0], [0.5, 7.0]]
