"""Stream sources: raw keyed records, decoded into measurements.

The production source is any installed streaming format (a broker connector)
whose payload column is binary; ``file_stream`` reads record files landed in a
folder, which is also how bounded runs replay a table as a stream.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.codec import decode_measurements, payload_text
from cellscope.schema import MEASUREMENT_SCHEMA, STREAM_RECORD_SCHEMA


KAFKA_COLUMNS = {
    "seq_no": "offset", "shard_id": "partition", "partition_key": "key", "arrival_ts": "timestamp", "data": "value",
}


def as_records(rows: DataFrame, columns: dict) -> DataFrame:
    """Broker rows as stream records; ``columns`` maps record columns to the broker's.

    ``data`` (the payload) and ``arrival_ts`` are all that the KPI jobs need; other
    columns that a broker's layout lacks are left out. A broker that numbers each
    partition by itself repeats ``seq_no`` across partitions; jobs that compare
    sequence numbers need one stream per partition.
    """
    names = {f.name: columns.get(f.name, f.name) for f in STREAM_RECORD_SCHEMA.fields}
    missing = sorted(names[c] for c in ("arrival_ts", "data") if names[c] not in rows.columns)
    if missing:
        raise ValueError(f"the stream has no columns {missing}; its columns are {rows.columns}")
    return rows.select(*[F.col(names[f.name]).cast(f.dataType).alias(f.name)
                         for f in STREAM_RECORD_SCHEMA.fields if names[f.name] in rows.columns])


def broker_stream(spark: SparkSession, fmt: str, options: dict, columns: dict = KAFKA_COLUMNS) -> DataFrame:
    """Subscribe to a record stream of an installed format.

    ``options`` name the stream and its servers, as the format expects them. The first
    start reads from the latest position, as streaming formats do by default; later
    starts go on from the checkpoint.
    """
    return as_records(spark.readStream.format(fmt).options(**options).load(), columns)


def file_stream(spark: SparkSession, path: str, max_files_per_trigger=None) -> DataFrame:
    """Stream the Parquet record files under ``path`` (a folder, or one file)."""
    reader = spark.readStream.schema(STREAM_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def decode_records(records: DataFrame, keep=("seq_no", "arrival_ts", "partition_key")) -> DataFrame:
    """Decode each record's JSON payload into the nine measurement fields.

    One output row per input row (repeats included); the kept record columns
    come first.  Works on bounded and streaming frames alike.
    """
    # Selecting the struct's fields one by one would copy the parse into every field.
    return records.select(*keep, F.inline(decode_measurements(F.array(payload_text("data"))))).select(*keep, *MEASUREMENT_SCHEMA.fieldNames())
