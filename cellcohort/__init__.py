"""cellcohort: cohort analytics over per-sample immune-cell counts, on Spark.

The library turns wide count tables into relative frequencies, selects
cohorts, compares responders with non-responders (t-tests and box-plot
statistics), normalizes uploaded sample sheets into five keyed warehouse
tables with integrity checks, and answers cohort questions over those
tables. Every operation is a DataFrame-to-DataFrame function, so Catalyst
plans it and the work is spread over the cluster.

Layout:

* ``schema``      populations, table schemas and warehouse rules, as data
* ``session``     session defaults and the shared scratch/checkpoint folder
* ``functions``   column expressions (totals, percentages, p-values, checks)
* ``operators``   DataFrame operators (composition, statistics, keys, ...)
* ``sources``     table, CSV, uploaded-file, catalog and JDBC access
* ``plans``       named jobs over a folder of tables
* ``streaming``   Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
