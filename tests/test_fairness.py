"""Group-wise performance, comparison with the best result, and exact quantiles, against plain loops over made-up scores."""

import math
import random
from statistics import mean

import numpy as np
from occurra.operators.metrics import ranking_metrics
from occurra.operators.risk import exact_quantiles

PRED = "result_id long, fold int, medical_record_number string, age_in_days int, y_true int, y_pred int, y_prob double"


def _wins(a, b):
    return (a > b) + 0.5 * (a == b)


def _auc(rows):
    pairs = [_wins(p, q) for y, p in rows if y == 1 for z, q in rows if z == 0]
    return mean(pairs) if pairs else None


def _predictions(seed=1):
    rng = random.Random(seed)
    labels = {(f"p{i % 17}", 20000 + 400 * i): int(rng.random() < 0.4) for i in range(60)}
    rows = []
    for result, noise in ((1, 0.2), (2, 0.25), (3, 3.0), (4, 0.2)):
        for (who, age), y in labels.items():
            if rng.random() < 0.9:
                score = round(1 / (1 + math.exp(-(y - 0.5) * 2 - rng.gauss(0, noise))), 2)
                rows.append((result, 0, who, age, y, int(score > 0.5), score))
    return rows + [(5, 0, "p1", 20000, 1, 1, 0.5)]


def test_ranking_metrics_do_not_depend_on_the_score_ranges(spark):
    rng = random.Random(2)
    scores = [(1, 0, "p", 1, int(rng.random() < 0.05), 0, rng.random() ** 8) for _ in range(3000)]
    got = ranking_metrics(spark.createDataFrame(scores, PRED)).first()
    assert math.isclose(got.auc_roc, _auc([(r[4], r[6]) for r in scores]))
    none = ranking_metrics(spark.createDataFrame([r for r in scores if r[4] == 0], PRED)).first()
    assert (none.auc_roc, none.auc_prc, none.average_precision) == (None, None, None)


def test_exact_quantiles_interpolate(spark):
    rng = random.Random(4)
    probs = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
    for values in ([0.1, 0.2, 0.4, 0.8], [0.5], [0.3] * 50 + [0.9], [rng.choice([rng.random(), 0.25]) for _ in range(5000)]):
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "risk double")
        assert np.allclose(exact_quantiles(df, "risk", probs), np.quantile(values, probs), rtol=1e-12)
    assert exact_quantiles(spark.createDataFrame([], "risk double"), "risk", probs) == []
