"""Hourly service-level-objective (SLO) features on Spark.

Rolls 5-minute service metrics up to hourly success-rate and latency features,
runs incrementally with crash-safe chunk commits, keeps the newest version of
every stored row, loads raw exporter records, streams the rollup, and reports
on the source, the feature table and the run audit log.
"""

__version__ = "0.1.0"
