"""ledgerstar: retail sales analytics on a star schema, written as Spark DataFrame jobs.

Layout:

* ``sources``   – declared schemas, typed readers and writers for the star tables and the order feed.
* ``functions`` – shared column expressions: money sums, safe ratios, rounding, bands, calendar.
* ``operators`` – reusable distributed building blocks (exact global ntile and running share,
  top-k per group, co-occurrence pair counting).
* ``plans``     – the reports, views, data-quality checks, feed ingestion and batch jobs.
* ``streaming`` – Structured Streaming versions of the feed ingestion and the running KPIs.

Every report is a lazy function from DataFrames to one DataFrame; nothing is collected.
"""

__version__ = "0.1.0"
