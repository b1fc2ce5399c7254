"""The bucketed window join finds exactly the pairs a nested loop finds."""

from occurra.operators.window_join import assign_bins, window_join


def _brute(occ, ev, lo, hi):
    out = set()
    for mrn, age in occ:
        for eid, emrn, eage in ev:
            if mrn is not None and mrn == emrn and age is not None and eage is not None and lo <= eage - age <= hi:
                out.add((mrn, age, eid, eage - age))
    return out


def test_window_join_equals_nested_loop(spark):
    # Small made-up rows: bucket edges, negative ages, null keys, an occurrence with no events
    # and a patient with two occurrences close together.
    occ = [("a", 100), ("a", 130), ("b", 0), ("c", 500), (None, 100), ("d", None)]
    ev = [(1, "a", 10), (2, "a", 90), (3, "a", 99), (4, "a", 100), (5, "a", 101), (6, "a", 130),
          (7, "b", -90), (8, "b", -1), (9, "b", -91), (10, "b", 0), (11, None, 100), (12, "a", None),
          (13, "a", -500), (14, "c", 410), (15, "c", 409)]
    occ_df = spark.createDataFrame(occ, "medical_record_number string, age_in_days int")
    ev_df = spark.createDataFrame(ev, "event_id long, medical_record_number string, age_in_days int")
    for lo, hi in [(-90, -1), (-180, 0), (-1, 1), (0, 0), (-365, 30)]:
        for bucket in (7, 90, 1000):
            got = {tuple(r) for r in window_join(occ_df, ev_df, lo, hi, bucket)
                   .select("medical_record_number", "age_in_days", "event_id", "offset").collect()}
            assert got == _brute(occ, ev, lo, hi), (lo, hi, bucket)


def test_bins_cover_window_without_gaps(spark):
    pairs = spark.createDataFrame([(o,) for o in range(-100, 5)], "offset int")
    rows = assign_bins(pairs, -90, -1, 30).collect()
    assert len(rows) == 90
    for r in rows:
        assert r["window_start"] <= r["offset"] <= r["window_end"]
        assert r["window_start"] in (-90, -60, -30)
        assert r["window_end"] == min(r["window_start"] + 29, -1)
