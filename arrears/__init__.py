"""Spark-native warehouse and analytics for portfolios of overdue tax-debt certificates.

The package turns seven raw feeds (certificates, debt types, statuses, recovery
scores, certificate-debtor links, individual and company debtors) into a cleaned
staging layer and a star schema, and answers lookups and portfolio summaries on
top of it.  Every step is a DataFrame transformation, so Catalyst plans it and
the work is spread over the cluster.

Subpackages:

* ``functions``  column expressions (text folding, classification, parsing)
* ``operators``  reusable DataFrame operators (keep-first dedup, ranking at
  scale, constraint checks, connected components)
* ``sources``    feed readers and writers (Parquet, CSV, JSON, JDBC)
* ``plans``      the table builds, the load and the reports
* ``streaming``  incremental versions of the staging and reports
* ``jobs``       one entry point per named job, taking ``(spark, feed_dir)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
