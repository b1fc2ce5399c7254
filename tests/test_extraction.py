"""Blocks of several windows, bins and feature types come from one pass over the events."""

import datetime

from occurra.operators import features as feat

AT = datetime.datetime(2024, 1, 1)
EVENTS = [(i, "p1" if i % 3 else "p2", 1000 - i * 7, ("LabValue", "Drug", "Diagnosis", "VitalSign")[i % 4], "c", f"k{i % 2}" if i % 5 else None,
           f"Name {i % 2}", float(i) if i % 6 else None, AT) for i in range(70)]
SCHEMA = ("event_id long, medical_record_number string, age_in_days int, condition_class string, context string, code string, "
          "description string, numeric_value double, recorded_at timestamp")


def test_blocks_equal_their_own_extractions(spark):
    events = spark.createDataFrame(EVENTS, SCHEMA)
    occurrences = spark.createDataFrame([("p1", 1000), ("p1", 900), ("p2", 1001)], "medical_record_number string, age_in_days int")
    means = feat.builtin_aggregates(("mean", "count"))
    blocks = [("numeric", -360, -1), ("numeric", -90, -1), ("occurring", -360, -1), ("numeric_binned", -360, -1), ("numeric_binned", -100, -1)]
    made = feat.block_groups(occurrences, events, blocks, 30, means)
    assert made._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    own = [feat.numeric_features(occurrences, events, [blocks[0][1:]], means), feat.numeric_features(occurrences, events, [blocks[1][1:]], means),
           feat.occurring_features(occurrences, events, [blocks[2][1:]])]
    own += [feat.numeric_binned_features(occurrences, events, start, end, 30, means) for _, start, end in blocks[3:]]
    for i, rows in enumerate(own):
        names = ["count"] if blocks[i][0] == "occurring" else list(means)
        found = feat.unpivot(made.where(f"block = {i}"), names).select(*feat.FEATURE_COLUMNS)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect())) != []
