"""mercato: marketplace analytics on Apache Spark.

Cleans raw marketplace exports (orders, order lines, payments, reviews,
buyers, sellers, products) into warehouse tables and computes revenue,
funnel, lifetime-value, cohort, delivery, review and churn reports as
DataFrame operators that scale with the cluster.

Sub-packages:

- ``functions``: column expressions (parsing, text, dates, rounding).
- ``sources``: raw export readers and warehouse table I/O.
- ``operators``: reusable relational building blocks (first-row dedupe,
  distributed ranking and running totals, shares, histograms).
- ``plans``: the business reports, as ``DataFrame -> DataFrame`` functions.
- ``jobs``: entry points taking ``(spark, location)`` and whole jobs
  (warehouse load, exploratory report, dashboard refresh, churn training).
- ``streaming``: incremental, restartable ingestion and live aggregates.
"""

__version__ = "0.1.0"
