"""Fold metrics on small made-up predictions, checked by hand-counted values."""

import math

from occurra.operators import metrics as M


def _pred(spark, rows):
    return spark.createDataFrame(rows, "result_id long, fold int, y_true int, y_pred int, y_prob double")


def test_confusion_counts_ignore_other_labels(spark):
    rows = [(1, 0, 0, 0, 0.1), (1, 0, 0, 1, 0.6), (1, 0, 1, 0, 0.4), (1, 0, 1, 1, 0.9), (1, 0, 1, 1, 0.8),
            (1, 0, 2, 1, 0.7), (1, 0, None, 0, 0.2), (1, 1, 0, 0, 0.3)]
    got = {(r.result_id, r.fold): (r.tn, r.fp, r.fn, r.tp) for r in M.confusion_counts(_pred(spark, rows)).collect()}
    assert got == {(1, 0): (1, 1, 1, 2), (1, 1): (1, 0, 0, 0)}


def test_zero_denominators(spark):
    rows = [(7, 0, 0, 0, 0.2), (7, 0, 0, 0, 0.3)]
    p = _pred(spark, rows)
    c = M.classification_metrics(p).first()
    assert (c.accuracy, c.precision, c.recall, c.f1) == (1.0, 0.0, 0.0, 0.0)
    d = M.diagnostic_metrics(p).first()
    assert d.specificity == 1.0 and d.sensitivity is None and d.ppv is None and d.npv == 1.0


def test_auc_roc_matches_pair_count(spark):
    rows = [(1, 0, y, int(s > 0.5), s) for y, s in
            [(1, 0.9), (0, 0.8), (1, 0.7), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.5), (0, 0.3)]]
    pos = [s for _, _, y, _, s in rows if y == 1]
    neg = [s for _, _, y, _, s in rows if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    got = M.auc_roc(_pred(spark, rows)).first()["auc_roc"]
    assert math.isclose(got, want, rel_tol=1e-12)


def test_average_precision_worked_example(spark):
    rows = [(1, 0, y, int(s > 0.5), s) for y, s in [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]]
    got = M.average_precision(_pred(spark, rows)).first()["average_precision"]
    # Steps: 0.8 -> recall 0.5 at precision 1; 0.35 -> recall 1 at precision 2/3.
    assert math.isclose(got, 0.5 * 1.0 + 0.5 * (2 / 3), rel_tol=1e-12)


def test_net_benefit_worked_example(spark):
    rows = [(1, 0, y, int(s > 0.5), s) for y, s in [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]]
    curve = {round(r.threshold, 2): r for r in M.decision_curve(_pred(spark, rows)).collect()}
    assert len(curve) == 99
    # At 0.25 three rows are called positive (tp 2, fp 1); at 0.75 one (tp 1).
    assert math.isclose(curve[0.25].net_benefit, 2 / 4 - 1 / 4 * (0.25 / 0.75), rel_tol=1e-12)
    assert math.isclose(curve[0.75].net_benefit, 1 / 4, rel_tol=1e-12)
    assert math.isclose(curve[0.5].treat_all, 2 / 4 - 2 / 4, abs_tol=1e-12)
