"""DataFrame-in, DataFrame-out operators: joins, features, metrics, reports, models."""
