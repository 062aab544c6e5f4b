"""panelforge: data-quality scoring, diagnostics, audited cleaning and star-schema ETL on Spark.

The library turns a messy entity-by-day panel (one row per reporting entity and day, with
aggregate pseudo-entities, repeated keys, late revisions and bad values) into a trustworthy
star schema. Every operator is a function from DataFrames to DataFrames built on Spark's
public DataFrame API, so Catalyst plans it and executors run it.

Subpackages:

- ``functions``: column expressions (lenient date parsing, NaN handling, half-even rounding,
  audit text rendering) and the scalar distribution tails used by the statistical tests.
- ``sources``: declared-schema readers and writers (Parquet, CSV, spreadsheet workbooks, JDBC).
- ``operators``: rules, quality scores, profiles, missing-value and outlier diagnostics,
  skew-safe ordered scans, audited cleaning, dimensional modelling and warehouse builds.
- ``plans``: the jobs a data team runs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming ingestion with quarantine and first-arrival totals.
"""

__version__ = "0.1.0"
