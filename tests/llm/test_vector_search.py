"""The ranking inside the nearest-vector search."""

import numpy as np

from pyspark.sql import functions as F

from occurra.llm import nearest_vectors


def test_best_of_equals_sorting():
    scores = np.random.default_rng(1).integers(0, 6, (20, 30)).astype(float)
    scores[:, 3] = -np.inf
    row, column = nearest_vectors.best_of(scores, np.full(20, 2.0), 7)
    want = [(r, c) for r in range(20) for c in np.argsort(-scores[r], kind="stable")[:7] if scores[r, c] >= 2]
    assert list(zip(row, column)) == want


def test_only_vectors_that_reach_the_least_score_leave_a_bucket(spark):
    x = np.random.default_rng(2).normal(size=(400, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    queries = vectors.where("id % 20 = 0").withColumn("least", F.lit(6.0))
    found = {(r.query_id, r.vec_id) for r in nearest_vectors.search(vectors, queries, 20, 32).collect()}
    assert found == {(q, i) for q in range(0, 400, 20) for i in range(400) if i != q and x[q] @ x[i] >= 6}
