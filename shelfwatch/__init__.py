"""Retail sales and catalog-linking monitoring on Spark.

Every report is a lazy DataFrame built from the source tables with the
DataFrame API, so Catalyst prunes columns, pushes date bounds into the
Parquet scans and AQE picks join strategies at run time.

Layout:

- ``sources``: declared table schemas, table loading, remote import.
- ``functions``: run-date periods and column expressions.
- ``operators``: reusable DataFrame-to-DataFrame building blocks.
- ``plans``: the reports and analytics, composed from operators.
- ``sinks``: CSV export, manifests and partitioned result tables.
- ``streaming``: incremental versions of the event and sales jobs.
- ``jobs``: the weekly entry points that export reports.
- ``runs``: one callable per query taking ``(spark, source)``.
"""

__version__ = "0.1.0"
