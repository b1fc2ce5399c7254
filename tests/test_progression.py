"""First diagnoses after index events and after one another, against plain loops over small made-up histories."""

import math
import random
from itertools import permutations
from statistics import median

from occurra.operators.progression import complication_curves, diagnosis_trajectories

EVENTS = "medical_record_number string, age_in_days int, condition_class string, context string, code string"


def _histories(seed=3):
    rng = random.Random(seed)
    events = [(f"p{rng.randrange(12)}", rng.randrange(1000, 1500), rng.choice(["Diagnosis", "Diagnosis", "Drug"]), "ICD",
               rng.choice(["a", "b", "c", "d", None])) for _ in range(90)]
    events += [("p0", 1400, "Diagnosis", "ICD", "rare"), ("elsewhere", 5, "Diagnosis", "ICD", "unseen"), events[0]]
    return events, sorted({(f"p{rng.randrange(14)}", rng.choice([1100, 1200, 1499, 1050])) for _ in range(25)})


def _first_days(events):
    first = {}
    for who, day, kind, _, code in events:
        if kind == "Diagnosis" and code:
            first[who, code] = min(day, first.get((who, code), day))
    return first


def test_complication_curves_match_a_loop(spark):
    events, occurrences = _histories()
    first, last = _first_days(events), {}
    for who, day, *_ in events:
        last[who] = max(day, last.get(who, day))
    want = {}
    for code in {c for _, c in first}:
        risk = []
        for who, day in occurrences:
            onset = first.get((who, code))
            if last.get(who, 0) > day and (onset is None or onset > day):
                risk.append((onset and onset - day, last[who] - day))
        for h in (30, 90, 365):
            free = 1.0
            for d in {o for o, _ in risk if o and o <= h}:
                free *= 1 - sum(o == d for o, _ in risk) / sum((o or end) >= d for o, end in risk)
            want[code, h] = (len(risk), sum(bool(o and o <= h) for o, _ in risk), 1 - free if risk else None)
    got = complication_curves(spark.createDataFrame(occurrences, "medical_record_number string, age_in_days int"),
                              spark.createDataFrame(events, EVENTS)).collect()
    assert len(got) == len(want)
    for r in got:
        at_risk, onsets, probability = want[r.code, r.horizon_days]
        assert (r.n_at_risk, r.n_onsets) == (at_risk, onsets)
        assert math.isclose(r.probability, probability, abs_tol=1e-12)


def test_curves_without_followed_occurrences_have_no_probability(spark):
    events = spark.createDataFrame([("p", 10, "Diagnosis", "ICD", "a")], EVENTS)
    got = complication_curves(spark.createDataFrame([("p", 10)], "medical_record_number string, age_in_days int"), events).collect()
    assert [(r.n_at_risk, r.n_onsets, r.probability) for r in got] == [(0, 0, None)] * 3


def test_trajectories_match_a_loop(spark):
    events, _ = _histories(5)
    first, people = _first_days(events), {e[0] for e in events}
    want = {}
    for x, y in permutations({c for _, c in first}, 2):
        gaps = [first[p, y] - first[p, x] for p in people if (p, x) in first and (p, y) in first]
        forward = [g for g in gaps if g > 0]
        if forward and len(forward) >= 0.15 * len(people):
            holders = [sum((p, c) in first for p in people) for c in (x, y)]
            want[f"ICD__{x}", f"ICD__{y}"] = (len(forward), sum(g < 0 for g in gaps), gaps.count(0), median(forward),
                                             len(people) * len(gaps) / math.prod(holders))
    rows = diagnosis_trajectories(spark.createDataFrame(events, EVENTS), min_share=0.15).collect()
    got = {(r[0], r[1]): tuple(r[2:6]) + (r.lift,) for r in rows}
    assert want and got.keys() == want.keys()
    assert all(math.isclose(a, b) for k in want for a, b in zip(got[k], want[k]))
