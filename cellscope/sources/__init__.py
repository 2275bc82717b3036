"""Sources and sinks: table scans, CSV exports, record streams and the Parquet lake."""
