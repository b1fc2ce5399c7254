"""Feature drift against plain counting over small made-up features."""

import math
import random
from datetime import date, timedelta

from occurra.operators.drift import feature_drift, split_by_date

KEYS = "medical_record_number string, age_in_days int"


def test_drift_matches_a_loop(spark):
    rng = random.Random(9)
    people = {f"p{i}": date(1960, 1, 1) + timedelta(i) for i in range(30)} | {"old": date(1850, 1, 1), "none": None}
    occurrences = [(p, 22990 + rng.randrange(20)) for p in [*people, "unregistered"]] + [("p0", 60000)]
    rows = []
    for k in occurrences:
        rows += [(*k, t, f, rng.choice([0.1 + 0.2, 0.3, 1.0, 2.0, rng.random()]) if t == "numeric" else float(rng.randint(1, 4)))
                 for t, f in (("numeric", "a"), ("numeric", "b"), ("occurring", "a"), ("occurring", "c")) if rng.random() < 0.6]
    rows += [("old", occurrences[30][1], "occurring", "nowhere", 1.0), ("old", occurrences[30][1], "numeric", "nowhere", 1.0)]
    periods = split_by_date(spark.createDataFrame(occurrences, KEYS),
                            spark.createDataFrame(list(people.items()), "medical_record_number string, birth_date date"), "2023-01-01")
    later = {(p, a): people[p] + timedelta(a) >= date(2023, 1, 1) for p, a in occurrences if p.startswith("p") and a < 50000}
    assert {(r[0], r[1]): bool(r[2]) for r in periods.collect()} == later and len(set(later.values())) == 2
    got = feature_drift(spark.createDataFrame(rows, f"{KEYS}, feature_type string, feature string, value double"), periods).collect()
    assert {(r.feature_type, r.feature) for r in got} == {(r[2], r[3]) for r in rows}
    for r in got:
        have = [{(p, a): round(v, 6) for p, a, t, f, v in rows if (t, f) == (r.feature_type, r.feature) and later.get((p, a)) == side}
                for side in (False, True)]
        sizes = [sum(v == side for v in later.values()) for side in (False, True)]
        assert [r.n_before, r.n_after] == [len(h) for h in have]
        assert [r.share_before, r.share_after] == [len(h) / n for h, n in zip(have, sizes)]
        values = [[*h.values()] + [0.0] * ((n - len(h)) if r.feature_type == "occurring" else 0) for h, n in zip(have, sizes)]
        if not all(values):
            assert r.distance is None
            continue
        want = max(abs(sum(v <= x for v in values[0]) / len(values[0]) - sum(v <= x for v in values[1]) / len(values[1]))
                   for x in values[0] + values[1])
        assert math.isclose(r.distance, want, abs_tol=1e-12)


def test_a_period_without_occurrences_has_no_distance(spark):
    rows = spark.createDataFrame([("p", 1, "occurring", "a", 1.0)], f"{KEYS}, feature_type string, feature string, value double")
    got = feature_drift(rows, spark.createDataFrame([("p", 1, 1)], f"{KEYS}, later int")).first()
    assert (got.n_before, got.n_after, got.share_before, got.share_after, got.distance) == (0, 1, None, 1.0, None)
