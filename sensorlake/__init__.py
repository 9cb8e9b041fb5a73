"""Consent-aware sensor lake on Spark.

Raw feeds of customer records, phone accelerometer readings and step-trainer
readings move through three zones:

* landing  -- the feeds as delivered (typed tables or raw JSON Lines),
* trusted  -- normalised, deduplicated and restricted to research consent,
* curated  -- customers with consented readings and the feature table that
              pairs each reading with the owner's device reading at the same
              millisecond, without personal columns.

Every operator is a plain function over DataFrames built from Spark's own
expressions, so Catalyst plans, prunes and pushes them down.  Runnable jobs
that read a landing folder live in :mod:`sensorlake.jobs`.
"""

__version__ = "0.1.0"
