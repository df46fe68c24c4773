"""tickbook: trade-stream analytics on Apache Spark.

The package turns raw exchange frames and topic messages into trade tables,
keeps a Parquet archive and two query-ready marts, and computes the dashboard
series built on them: bucketed mean prices, moving averages over bar counts,
cross-asset spreads, activity counts and latest-value snapshots.

Layout:

* ``functions``  column expressions (time buckets, number parsing, JSON
  decoding, labels)
* ``sources``    table readers and writers, topic/lake/mart layouts
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs over stored tables
* ``streaming``  Structured Streaming versions of the ingest and serving jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
