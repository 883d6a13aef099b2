"""Entry points: each takes ``(spark, location)`` and returns a DataFrame.

``location`` is the folder holding the raw exports (one table per export).
Report entry points clean the raw exports on the fly; whole jobs
(``mercato.jobs.etl``, ``mercato.jobs.notebooks``) also write tables.
"""
