"""curatio: turn messy landed JSON-lines feeds into validated, curated,
quality-gated and profiled tables with Spark.

The package is organised by role:

* ``functions``  - Column expressions (line cleaning, strict JSON typing, key
  normalisation, decimal ratios, date parsing).
* ``sources``    - readers and writers: landed feed tables, versioned Parquet
  snapshots, quarantine CSV.
* ``operators``  - reusable DataFrame -> DataFrame steps: row contracts,
  curation, prefixing, snowflake joins, share features, expectation suites,
  profiles, upserts.
* ``plans``      - the retail jobs built from those operators: per-feed
  curation, the analytics base table, reports and the full refresh.
* ``streaming``  - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
