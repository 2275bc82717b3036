"""cellscope: mobile-network measurement analytics on Apache Spark.

Raw CSV log exports and keyed JSON stream records are validated, decoded and
cleaned; signal-strength, location-precision and network-status KPIs are
computed per operator and postal code in batch and with Structured Streaming;
KPI batches land in an hourly partitioned Parquet lake that SQL and the
report jobs read back.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation on its own.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
