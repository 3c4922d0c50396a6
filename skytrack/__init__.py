"""skytrack: flight-tracking analytics on Apache Spark.

The package turns nested flight-tracking documents into flat flight records,
moves them through a message topic into a day-partitioned Parquet store,
maintains airline and airport lookup tables, and answers reports over the
stored flights. Every job is a composition of DataFrame operations so that
Spark's optimizer plans the scans, joins and aggregations.

Layout:

* ``sources``    - readers and writers: landed feeds, lookup CSVs, the flight
  store and the message topic.
* ``functions``  - column expressions (JSON decoding, durations, dates,
  distances, time-zone areas).
* ``operators``  - DataFrame to DataFrame building blocks (latest record per
  key, lookups, filters, ranking, graph iteration).
* ``plans``      - the reports and batch jobs, one function per job.
* ``streaming``  - Structured Streaming ingest and monitors.
* ``jobs``       - one runner per job taking ``(spark, root)`` where ``root``
  is a folder holding the landed tables as ``<name>.parquet``.
"""

__all__ = ["config", "schemas", "session"]
