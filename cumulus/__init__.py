"""Cumulative-table analytics on Spark.

The package turns raw operational tables (box scores, season lines, film
credits, page hits, devices) into the tables an analytics team maintains
day to day: cumulative snapshots that carry each entity's full history,
Type 2 slowly changing dimensions, activity date lists and bitmasks,
growth accounting and retention, multi-grain dashboards, conversion
funnels and a property graph of the league.

Layout:

* ``functions`` - column expressions (timestamp validation, tiers, bit
  masks, duration parsing, JSON objects, exact half-up ratios).
* ``sources`` - declared schemas, readers and the partitioned table store
  that gives reruns replace-not-append semantics.
* ``operators`` - DataFrame to DataFrame building blocks.
* ``plans`` - complete jobs that read the raw tables from a folder, run the
  operators and write their target tables.
* ``streaming`` - Structured Streaming versions of the ingest and activity
  jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
