"""Helpers that several corpus operators share."""

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.session import work_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor reaches, as the cluster's settings name it."""
    return spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)


class WorkTables:
    """Intermediate tables of one run, kept in the shared folder.

    A written table cuts the lineage, so a lost executor costs a re-read and not
    a recomputation, and gives Spark the true size of what follows. ``drop``
    removes a table that this object wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/cellscope-runs/{job}-{uuid.uuid4().hex}"
        self.paths = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def return_memory() -> None:
    """Give freed memory back to the system: Arrow's, and the C library's where it can do so.

    Python workers live on between tasks and stages, and what they hold counts
    against their executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def returning_memory(scan: Callable) -> Callable:
    """The scan of a task's batches, before and after which the worker returns memory that it doesn't need."""
    def run(batches: Iterator) -> Iterator:
        return_memory()
        yield from scan(batches)
        return_memory()

    return run


def with_hits(df: DataFrame, column: str, wanted: DataFrame, key: str) -> DataFrame:
    """Add ``hit``: false only where the hash in ``column`` is not among the hashes ``key`` of ``wanted``.

    The hashes are marked in a bitmap of at most 2**18 words of 64 bits, so what is
    broadcast stays under some ten megabytes. A few other rows pass as well, so an
    exact join has to follow; it then shuffles little else than what it needs.
    """
    def word(x: Column) -> Column:
        return F.shiftrightunsigned(x, 46)

    def bit(x: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(63).cast("int"))

    marks = wanted.groupBy(word(F.col(key)).alias("word__")).agg(F.bit_or(bit(F.col(key))).alias("bits__"))
    met = df.join(F.broadcast(marks), word(F.col(column)) == F.col("word__"), "left")
    hit = F.coalesce(F.col("bits__").bitwiseAND(bit(F.col(column))) != 0, F.lit(False))
    return met.withColumn("hit", hit).drop("word__", "bits__")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def count_words(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
