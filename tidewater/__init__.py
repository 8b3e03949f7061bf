"""Vessel position analytics on Spark.

The package turns AIS position reports, as they arrive from a fleet API, into
queryable tables and fleet views:

* ``functions``  - column expressions (status labels, destination codes,
  distances, display text, time parsing);
* ``operators``  - DataFrame to DataFrame building blocks (report parsing,
  dimension tables, port matching, latest positions, trails, fleet board);
* ``sources``    - batch readers and writers (CSV, JSON, Parquet, message
  folders shaped like a topic);
* ``streaming``  - Structured Streaming jobs (message ingest into bronze,
  bronze to silver, per-batch enrichment, latest position state);
* ``plans``      - end-to-end jobs over a folder of tables, each a function of
  ``(spark, folder)`` returning a DataFrame.
"""

__version__ = "0.1.0"
