"""feedlens: product analytics for a news feed and a messenger, on Spark.

The package turns two event logs (feed actions and sent messages) into the
tables an analytics team runs every day:

* ``operators`` - reusable DataFrame transformations: metric tables, the daily
  activity cube, time-series bands, experiment units, hypothesis tests,
  resampling and histograms.
* ``sources`` - typed reads of the logs, ingestion with quarantine, and the
  sinks (partitioned cube table, CSV export, notification outbox).
* ``functions`` - Column-level helpers (UTC dates and buckets, safe ratios,
  stable hashes, tail probabilities, number formatting).
* ``plans`` - end-to-end jobs (reports, alerts, experiment reports, cube ETL)
  and their ``(spark, data_dir)`` entry points.
* ``streaming`` - Structured Streaming versions of the alert metrics, the
  alert judge and the feed ingestion.
"""

__version__ = "0.1.0"
