"""Samplers inside model fits, and seeded orders that don't depend on how rows are bucketed."""

import pytest

from occurra.operators import models, splits


@pytest.fixture(scope="module")
def matrix(spark):
    """Made-up occurrences: 12 of 60 have the outcome, which follows one count."""
    rows = [(f"{i:010d}", 20_000 + i, int(i % 5 == 0), {"count__a": float(i % 5 == 0), "mean__b": i / 60}, "F", "White", None, 50.0 + i % 7)
            for i in range(60)]
    return spark.createDataFrame(rows, "medical_record_number string, age_in_days int, label int, features map<string, double>, "
                                       "gender string, race string, religion string, age_years double").persist()


@pytest.mark.parametrize("name, sizes", [("random_under", {0: 12, 1: 12}), ("random_over", {0: 48, 1: 48})])
def test_sampler_inside_fit(matrix, name, sizes):
    seen = {}

    def sampler(rows):
        out = splits.SAMPLERS[name](rows)
        seen.update({r["label"]: r["count"] for r in out.groupBy("label").count().collect()})
        return out

    fitted = models.fit(matrix, "logistic_regression", sampler=sampler)
    assert seen == sizes
    assert all(r.y_pred == r.label for r in fitted.score(matrix).select("label", "y_pred").collect())


def test_order_is_free_of_bucket_count(matrix):
    def order(n_rows):
        ranked = splits.seeded_rank(matrix, ["label"], 3, n_rows)
        return {r.age_in_days: (r.label, r._rank) for r in ranked.collect()}

    assert order(60) == order(1_000_000)
    assert sorted(order(60).values()) == [(0, k) for k in range(48)] + [(1, k) for k in range(12)]
