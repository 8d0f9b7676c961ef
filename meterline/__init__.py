"""meterline: a Spark-native warehouse and analytics library for yellow-taxi trip records.

Trip and zone files land as text, are staged into a bronze layer, cleaned into a month-partitioned
star schema (silver) and summarised into ranked origin-to-destination reports (gold). Every job is a
DataFrame plan; Catalyst and adaptive execution choose the physical strategy.

Subpackages:

- ``functions``: column expressions for the cleaning rules (sentinels, defaults, casts, labels).
- ``sources``: landing-area listing, positional Parquet scans and CSV scans.
- ``operators``: reusable relational pieces (location joins, ranking, exact and sketched quantiles,
  record de-duplication, versioned dimensions, graph iterations).
- ``plans``: the queries a user runs, each a function of ``(spark, tables_dir)``.
- ``warehouse``: the Parquet table layout, staging with a file ledger, and the monthly pipeline.
- ``streaming``: Structured Streaming versions of ingest and of the running aggregates.
"""

__all__ = ["functions", "sources", "operators", "plans", "warehouse", "streaming"]
