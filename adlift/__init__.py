"""adlift: advertising report ingestion and A/B test comparison on Spark.

The package turns delivered advertising reports (mail exports or a landing
folder of CSV and ZIP files) into three date-partitioned fact tables, and
compares every A/B test's ``default`` and ``active`` variants on those tables.

Sub-packages:

* ``functions``  column expressions (tag parsing, number cleaning, CSV fields)
* ``sources``    readers and writers of the report, mail and landing tables
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      jobs that read a folder of tables and return a result
* ``streaming``  incremental loads and a continuously updated comparison
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
