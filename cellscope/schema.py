"""Column names, schemas and constants shared by the batch and streaming jobs."""

from pyspark.sql import types as T

# The text that log exports write for a missing value.
NULL_TOKEN = "empty_values"

# Columns of the raw log export, in export order (``precission`` is misspelt at source).
LOG_TEXT_COLUMNS = [
    "hour", "operator", "network", "provider", "activity",
    "postal_code", "signal", "precission", "status", "description",
]
LOG_COLUMNS = ["log_id"] + LOG_TEXT_COLUMNS

# Declared all-text schema of a CSV log export (log_id is the export's row number).
LOG_CSV_SCHEMA = T.StructType(
    [T.StructField("log_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in LOG_TEXT_COLUMNS]
)

# The nine fields of one measurement record on the stream.
MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("operator", T.StringType(), True),
    T.StructField("network", T.StringType(), True),
    T.StructField("provider", T.StringType(), True),
    T.StructField("activity", T.StringType(), True),
    T.StructField("postal_code", T.StringType(), True),
    T.StructField("signal", T.FloatType(), True),
    T.StructField("precision", T.FloatType(), True),
    T.StructField("status", T.StringType(), True),
])
MEASUREMENT_FIELDS = [f.name for f in MEASUREMENT_SCHEMA.fields]

# Raw stream record as a consumer receives it.
STREAM_RECORD_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType(), True),
    T.StructField("shard_id", T.StringType(), True),
    T.StructField("partition_key", T.StringType(), True),
    T.StructField("arrival_ts", T.TimestampType(), True),
    T.StructField("data", T.BinaryType(), True),
])
RECORD_META_COLUMNS = ["seq_no", "arrival_ts", "partition_key"]

# Fields a measurement must carry to count in the KPIs.
REQUIRED_KPI_FIELDS = ["operator", "postal_code", "signal", "precision", "status"]

# Lake table folder names, as the streaming job writes them.
KPI_TABLE = "kpi-operator"
STATUS_TABLE = "network-status"
LAKE_PREFIX = "processed-data/"

# Their columns, without folder values.
KPI_DDL = "operator string, postal_code string, avg_signal_strength double, avg_precision double"
STATUS_DDL = "postal_code string, status string, status_count bigint"

# Folder levels of a lake table: processing-time hour, then the micro-batch.
TIME_PARTITIONS = ["year", "month", "day", "hour"]
LAKE_PARTITIONS = TIME_PARTITIONS + ["batch_id"]

# Storage class of objects moved to cold storage.
ARCHIVE_CLASS = "ARCHIVE"

# Length of one micro-batch of the streaming job, in seconds.
BATCH_SECONDS = 30
