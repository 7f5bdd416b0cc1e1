"""carenet: healthcare network analytics on Apache Spark.

The library loads the twelve tables of a health network (people, addresses,
treatments, claims, prescriptions, pharmacy stock, insurers and plans),
validates them, answers the network's standing business questions as lazy
Spark DataFrames, and keeps two change logs (new places, stock changes) both
as batch jobs and as Structured Streaming jobs.

Every report is a function ``report(spark, tables, **params) -> DataFrame``
where ``tables`` is either a folder of Parquet files or a loaded
:class:`carenet.sources.tables.Tables` bundle.
"""

from carenet.sources.tables import Tables, as_tables

__all__ = ["Tables", "as_tables"]
