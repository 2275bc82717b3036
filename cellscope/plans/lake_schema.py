"""Schemas of the lake's tables, as a catalog crawler finds them.

Each file's own schema stands in its footer. Tasks list the lake's folders and read the
footers file by file and nothing else, so the report costs the same for large files and
small ones, and no list of files passes through the driver.
"""

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cellscope.session import ship_package
from cellscope.sources.lake import table_folder


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store that holds a path, in any form that Arrow reaches, and the path's name there."""
    uri = re.sub("^file:/+", "file:///", path if ":/" in path else f"file://{path}")
    return pa.fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:=@"))


def _hidden(name: str) -> bool:
    """Whether Spark leaves a file or folder of this name out of tables."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _folders(lake_root: str, wanted: int) -> list[tuple[str, bool]]:
    """Folders that cover the lake, and whether those below belong to them: the first level with ``wanted`` ones, and all above."""
    store, root = _store(lake_root)
    above, level = [], [root.rstrip("/")]
    while level and len(level) < wanted:
        above += level
        inside = [entry for folder in level for entry in store.get_file_info(pa.fs.FileSelector(folder, allow_not_found=True))]
        level = [entry.path for entry in inside if entry.type == pa.fs.FileType.Directory and not _hidden(entry.base_name)]
    return [(folder, False) for folder in above] + [(folder, True) for folder in level]


def _file_columns(lake_root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns of the Parquet files in some folders."""
    store, _ = _store(lake_root)
    for folder, below in (row.values() for batch in batches for row in batch.to_pylist()):
        found = []
        for entry in store.get_file_info(pa.fs.FileSelector(folder, allow_not_found=True, recursive=below)):
            inner = entry.path[len(folder):].strip("/").split("/")
            if entry.type != pa.fs.FileType.File or not entry.path.endswith(".parquet") or any(map(_hidden, inner)):
                continue
            try:
                with store.open_input_file(entry.path) as file:
                    fields = list(pq.ParquetFile(file).schema_arrow)
            except (pa.ArrowInvalid, OSError):
                continue
            found += [(entry.path, field.name, from_arrow_type(field.type).simpleString()) for field in fields]
        yield pa.record_batch([pa.array([row[i] for row in found], pa.string()) for i in range(3)],
                              ["path", "column_name", "data_type"])


def lake_schema_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each column of each table below ``lake_root``, with its type and the number of files that hold it.

    A column that only some files hold is listed once. If its type differs between
    files, all types are named, as in ``bigint | double``. Every column is nullable,
    since a file may lack it. Files that can't be read and files of other kinds don't
    count, nor are folder values columns.
    """
    ship_package(spark)
    tasks = 4 * spark.sparkContext.defaultParallelism
    folders = spark.createDataFrame(_folders(lake_root, tasks), "folder string, below boolean").repartition(tasks)
    columns = folders.mapInArrow(partial(_file_columns, lake_root), "path string, column_name string, data_type string")
    return columns.groupBy(table_folder("path", _store(lake_root)[1]).alias("table_name"), "column_name").agg(
        F.array_join(F.sort_array(F.collect_set("data_type")), " | ").alias("data_type"),
        F.lit(True).alias("nullable"), F.count("*").alias("files")).where("table_name <> ''")
