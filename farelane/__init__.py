"""farelane: taxi-trip loading and analysis on Apache Spark.

The package reads monthly trip files (CSV or Parquet), parses and audits them,
publishes them to a partitioned Parquet lake, JDBC databases and catalog
tables, and answers questions about trips, zones and for-hire-vehicle bases.

Layout:

- ``sources``: readers for trip tables, monthly CSV files, URL manifests,
  JDBC databases and catalog tables.
- ``functions``: column expressions (time-text parsing, dataset keys).
- ``operators``: reusable DataFrame transforms (lookups, filters, audits,
  line numbering, distinct counts, top-k).
- ``plans``: the analytical queries, one function per question.
- ``pipelines``: batch jobs that move data between files, lake, database
  and warehouse.
- ``sinks``: writers for the lake, databases and catalog tables.
- ``streaming``: Structured Streaming jobs over folders where files arrive.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
