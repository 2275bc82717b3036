"""The hourly Parquet lake: writing KPI batches and reading tables back.

Layout: ``<root>/<table>/year=YYYY/month=MM/day=DD/hour=HH/batch_id=N/``,
Snappy Parquet.  Folder times are processing (clock) times in UTC.  Writing a
batch again replaces what its own folder holds and never duplicates rows.  In a compacted hour, the
folder ``batch_id=__HIVE_DEFAULT_PARTITION__`` holds the rows of many batches,
with each row's batch in the column ``compacted_batch_id``; ``read_batches`` and
``hour_range_read`` read both kinds of hour as one table.
"""

import datetime as dt
import os
import re
import uuid
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions.timeparts import time_folder_values
from cellscope.schema import LAKE_PARTITIONS, TIME_PARTITIONS

COMPACTED_BATCH = "compacted_batch_id"
LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("modificationTime", T.TimestampType(), True),
])


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """List folders in a few tasks for each core, and a day's hours at once.

    Spark would start a job for each hour and a task for each batch folder in it:
    starting the tasks takes longer than listing, and their records fill the driver.
    """
    limits = {"parallelism": 2 * spark.sparkContext.defaultParallelism, "threshold": 8}
    keys = {f"spark.sql.sources.parallelPartitionDiscovery.{name}": limit for name, limit in limits.items()}
    before = {key: spark.conf.get(key) for key in keys}
    for key, limit in keys.items():
        spark.conf.set(key, str(min(int(before[key]), limit)))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def write_batches(df: DataFrame, table_root: str, clock_col: str = "batch_clock",
                  batch_col: str = "batch_id", compression: str = "snappy", writers: int = None) -> None:
    """Write KPI rows of one or more batches under their clock hour and batch id.

    ``clock_col`` holds each batch's clock time (a timestamp) and
    ``batch_col`` its id.  Rows are grouped so that each batch folder gets
    one file, and only the folders of the batches present are replaced.
    """
    parts = time_folder_values(F.col(clock_col))
    out = df.withColumns(parts).withColumn("batch_id", F.col(batch_col).cast("long"))
    drop = [c for c in {clock_col, batch_col} if c not in LAKE_PARTITIONS]
    # An explicit task count: the rows are few, so adaptive execution would
    # otherwise coalesce them into one task that opens every folder's file in turn.
    tasks = writers or 2 * df.sparkSession.sparkContext.defaultParallelism
    out = out.drop(*drop).repartition(tasks, *LAKE_PARTITIONS)
    mounted = _mounted_folder(df.sparkSession, table_root)
    if mounted:
        out = _write_batch_files(out, mounted, compression)
        if out.isEmpty():
            return
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*LAKE_PARTITIONS)
        .parquet(table_root)
    )


def _mounted_folder(spark: SparkSession, table_root: str) -> str | None:
    """The table's folder, created if absent, when it lies on a mounted file system; None on other storage."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() != "file":
        return None
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().getPath()


def _write_batch_files(rows: DataFrame, folder: str, compression: str) -> DataFrame:
    """Write one file for each batch; return the rows of batches whose folders hold files of another name.

    Spark's writer takes many times longer to open a file than to write a batch's few
    rows, and its driver then moves the folders one by one.  Here a task puts each
    file in place as soon as it is complete, and a batch written again replaces it.
    """
    names = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
             for c in LAKE_PARTITIONS]
    file_name = f"batch.{compression}.parquet"

    def write(batches):
        name = writer = part = None

        def finish():
            if writer is not None:
                writer.close()
                os.replace(part, os.path.join(folder, name, file_name))

        for batch in batches:
            data, start = batch.drop_columns([*LAKE_PARTITIONS, "_folder"]), 0
            runs = pc.run_end_encode(batch.column("_folder"))
            for found, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if found != name:
                    finish()
                    name, writer, target = found, None, os.path.join(folder, found)
                    os.makedirs(target, exist_ok=True)
                    if all(other == file_name or other[0] in "._" for other in os.listdir(target)):
                        part = os.path.join(target, f".{uuid.uuid4().hex}")
                        writer = pq.ParquetWriter(part, data.schema, compression=compression)
                if writer is None:
                    yield batch.slice(start, end - start).drop_columns(["_folder"])
                else:
                    writer.write_table(pa.Table.from_batches([data.slice(start, end - start)]))
                start = end
        finish()

    named = rows.withColumn("_folder", F.concat_ws("/", *names)).sortWithinPartitions("_folder")
    return named.mapInArrow(write, rows.schema).localCheckpoint()


def lake_schema(data_schema: T.StructType, text_folders: bool = True) -> T.StructType:
    """Data columns plus folder columns; folder times as text keep their zero padding."""
    folder_type = T.StringType() if text_folders else T.IntegerType()
    fields = list(data_schema.fields)
    fields += [T.StructField(c, folder_type, True) for c in TIME_PARTITIONS]
    fields += [T.StructField("batch_id", T.LongType(), True)]
    return T.StructType(fields)


def read_lake_table(spark: SparkSession, table_root: str, data_schema: T.StructType = None,
                    text_folders: bool = False) -> DataFrame:
    """Read a lake table with its folder values as columns (partition discovery)."""
    reader = spark.read
    if data_schema is not None:
        reader = reader.schema(lake_schema(data_schema, text_folders))
    with few_listing_tasks(spark):
        return reader.parquet(table_root)


def in_one_layout(rows: DataFrame, late: DataFrame = None) -> DataFrame:
    """Rows of compacted and other hours alike, with ``batch_id`` from the column or the folder.

    A batch that was written again after its hour was compacted has a folder of its
    own there, which replaces its compacted rows.  ``late`` holds the rows of compacted
    hours, if there are any, so that no other hour is read to find such batches.
    """
    own = rows.where("batch_id is not null").drop(COMPACTED_BATCH)
    compacted = rows.where("batch_id is null").withColumn("batch_id", F.col(COMPACTED_BATCH)).drop(COMPACTED_BATCH)
    if late is not None:
        again = late.where("batch_id is not null").select(*LAKE_PARTITIONS).distinct()
        compacted = compacted.join(again, LAKE_PARTITIONS, "left_anti")
    return own.unionByName(compacted)


def all_hours(spark: SparkSession, table_root: str) -> list:
    """Every hour folder of a table."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(table_root).getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(path(f"{table_root}/year=*/month=*/day=*/hour=*"))
    return sorted(folder.getPath().toString() for folder in found or [])


def compacted_hours(spark: SparkSession, folders: list) -> list:
    """Those of some hour folders that hold compacted rows."""
    path, conf = spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
    inner = [(folder, path(f"{folder}/batch_id=__HIVE_DEFAULT_PARTITION__")) for folder in folders]
    return [folder for folder, name in inner if name.getFileSystem(conf).exists(name)]


def read_batches(spark: SparkSession, table_root: str, data_schema: str, folders: list = None,
                 text_folders: bool = False) -> DataFrame:
    """A table of batches, whichever of its hours are compacted: data columns, folder times, ``batch_id``.

    ``folders`` limits the read to some hour folders; no other folder is listed.
    """
    times = ", ".join(f"{c} {'string' if text_folders else 'int'}" for c in TIME_PARTITIONS)
    schema = f"{data_schema}, {COMPACTED_BATCH} bigint, {times}, batch_id bigint"
    if folders == []:
        return spark.createDataFrame([], schema).drop(COMPACTED_BATCH)
    folders = folders or all_hours(spark, table_root)
    compacted = compacted_hours(spark, folders)
    reader = spark.read.schema(schema).option("basePath", table_root)
    with few_listing_tasks(spark):
        rows = reader.parquet(*(folders or [table_root]))
        return in_one_layout(rows, reader.parquet(*compacted) if compacted else None)


def hours_between(spark: SparkSession, table_root: str, start: dt.datetime, end: dt.datetime) -> list:
    """Existing hour folders with a time in [start, end), found day by day."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs, found, day = path(table_root).getFileSystem(spark._jsc.hadoopConfiguration()), [], start.date()
    while dt.datetime.combine(day, dt.time()) < end:
        folders = fs.globStatus(path(f"{table_root}/year={day.year}/month={{{day:%m},{day.month}}}/day={{{day:%d},{day.day}}}/hour=*"))
        for folder in {f.getPath().toString() for f in folders or []}:
            hour = dt.datetime.combine(day, dt.time(int(folder.rsplit("=", 1)[1])))
            if start <= hour < end:
                found.append(folder)
        day += dt.timedelta(days=1)
    return sorted(found)


def hour_range_read(spark: SparkSession, table_root: str, start: str, end: str, data_schema: str = None) -> DataFrame:
    """Rows whose folder time lies in [start, end), as ``YYYY-MM-DD HH:MM`` in UTC; only those folders are listed.

    Without ``data_schema`` the columns are those of the table's files.
    """
    low, high = (dt.datetime.strptime(text, "%Y-%m-%d %H:%M") for text in (start, end))
    folders = hours_between(spark, table_root, low, high)
    if data_schema is None:
        found = spark.read.option("basePath", table_root).parquet(*(folders or [table_root])).schema
        data_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found
                                if f.name not in [*LAKE_PARTITIONS, COMPACTED_BATCH])
    return read_batches(spark, table_root, data_schema, folders)


def list_parquet_files(spark: SparkSession, prefix: str | list, *more: str) -> DataFrame:
    """Every ``.parquet`` file below ``prefix``, or several, at any depth: path, length and ``more`` columns of the listing.

    The listing is a distributed metadata scan (binary file source with the
    content column pruned); a prefix with nothing gives an empty frame.
    """
    try:
        reader = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
        )
        with few_listing_tasks(spark):
            files = reader.load(prefix)
        return files.select("path", "length", *more)
    except AnalysisException:
        return spark.createDataFrame([], LISTING_SCHEMA).select("path", "length", *more)


def table_folder(path, lake_root: str) -> Column:
    """Name of the table that a file below the lake's root belongs to: its first folder."""
    root = re.sub("^file:/+", "/", lake_root).rstrip("/") + "/"
    plain = F.regexp_replace(path, "^file:/+", "/")
    return F.split_part(F.substring(plain, len(root) + 1, 1 << 30), F.lit("/"), F.lit(1))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the object key of each row's file and the row's position in it."""
    return df.select("*", F.col("_metadata.file_path").alias("_file_path"),
                     F.col("_metadata.row_index").alias("_row_index"))


def read_table_history(spark: SparkSession, table_root: str, partitions: bool = False):
    """Load every Parquet file of one table across all hour folders, or None if there is none.

    Files with extra columns are merged by name (absent columns are NULL),
    unreadable files are skipped, stray non-Parquet files are ignored.  With
    ``partitions`` the folder values become columns and allow hour pruning.
    """
    reader = (
        spark.read.option("mergeSchema", "true")
        .option("ignoreCorruptFiles", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if not partitions:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        with few_listing_tasks(spark):
            return reader.parquet(table_root)
    except AnalysisException:
        if list_parquet_files(spark, table_root).isEmpty():
            return None
        raise


def read_parquet_tolerant(spark: SparkSession, path: str, schema: T.StructType = None) -> DataFrame:
    """Read Parquet files below ``path`` recursively; unreadable files contribute nothing."""
    reader = (
        spark.read.option("ignoreCorruptFiles", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if schema is not None:
        reader = reader.schema(schema)
    with few_listing_tasks(spark):
        return reader.parquet(path)


def union_by_name(frames) -> DataFrame:
    """Bag union aligned by column name; columns missing from a frame are NULL."""
    frames = [f for f in frames if f is not None]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def refresh(spark: SparkSession, path: str) -> None:
    """Drop cached listings and data of ``path`` so a new read sees new files."""
    spark.catalog.refreshByPath(path)


def join_path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)
