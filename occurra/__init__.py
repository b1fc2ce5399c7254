"""occurra: cohort analytics and outcome prediction on longitudinal records, on Spark.

A cohort of index events ("occurrences": one patient at one index event) is joined to
timed clinical observations to build windowed, binned and time-series features. The
features stay in long form (one row per occurrence, window and feature) until a model
needs a vector. Training matrices feed MLlib cross-validation sweeps; out-of-fold
predictions feed grouped metric jobs (confusion counts, AUROC, PR curves, decision
curves, calibration) and experiment reports. Every function takes and returns Spark
DataFrames; only feature catalogs, model parameters and scalars reach the driver.
"""

KEY = ["medical_record_number", "age_in_days"]
MRN = "medical_record_number"
