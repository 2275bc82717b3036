"""Tables that a stream writes batch by batch, and that stay fast as they age.

Each batch has a label and replaces only the folders of that label, so a
retried batch never adds rows twice.  Rows lie in folders by day.  A finished
day is folded: what its batches wrote is merged into one snapshot, which opens
the day's next turn.  A small file in ``_valid`` names the turn that counts, so
a reader sees either the batches or the snapshot, and lists only the days it
reads.  Whatever arrives later for a folded day joins the snapshot's turn, until
the day is folded again.  Folders of earlier turns stay for readers that are
still at them; nothing lists them any more.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT = "day-"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def batch_label(epoch_id: int) -> str:
    """Label of a stream's batch; labels sort in batch order, and after those of snapshots."""
    return f"epoch-{epoch_id:012d}"


def is_folded() -> Column:
    """Whether a row read from a table stands in a snapshot."""
    return F.col("label").startswith(SNAPSHOT)


class BatchTable:
    """A Parquet table with the given columns, in folders by ``day`` (a date column), turn and batch label.

    ``merge`` combines rows of several batches when their day is folded, for
    instance partial sums; without it all rows are kept.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, day: str = "day",
                 merge: Callable[[DataFrame], DataFrame] = None):
        self.spark = spark
        self.root = root
        self.schema = f"{schema}, {day} date, turn int, label string"
        self.day = day
        self.merge = merge or (lambda rows: rows)
        self._open = None

    # -------------------------------------------------------------- folders

    def _names(self, folder: str) -> list:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _turn(self, day: dt.date) -> int:
        """The day's turn that counts: the number of batches up to its snapshot, or 0 without one."""
        return int(max(self._names(f"_valid/{day}"), default="0"))

    def _days(self, folder: str = "") -> set:
        return {dt.date.fromisoformat(name.split("=")[-1]) for name in self._names(folder) if name[:1] not in "_."}

    # -------------------------------------------------------------- rows

    def write(self, rows: DataFrame, label: str) -> list:
        """Write one batch and return its days.  Days whose snapshot has the batch already are left alone."""
        days = sorted(row[0] for row in rows.select(self.day).distinct().collect() if row[0] is not None)
        turns = {day: self._turn(day) for day in days}
        new = [day for day in days if label >= batch_label(turns[day])]
        if new:
            turn = F.element_at(F.create_map(*[F.lit(x) for day in new for x in (day, turns[day])]), F.col(self.day))
            (
                rows.where(F.col(self.day).isin(new)).withColumns({"turn": turn, "label": F.lit(label)})
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(self.day, "turn", "label").parquet(self.root)
            )
        self._open = (self._days() - self._days("_valid") if self._open is None else self._open) | set(new)
        return days

    def read(self, days=None) -> DataFrame:
        """The rows of the given days, or all rows, with their ``label``."""
        folded = self._days("_valid")
        paths = [f"{self.root}/{self.day}={day}/turn={self._turn(day) if day in folded else 0}"
                 for day in sorted(self._days() if days is None else set(days))]
        if days is not None:
            paths = [path for path in paths if path_exists(self.spark, path)]
        if not paths:
            return self.spark.createDataFrame([], self.schema).drop("turn")
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths).drop("turn")

    def fold(self) -> list:
        """Fold the days that this table's writer has left behind; return them.

        A day is finished once a later one has rows.  Call it after a batch is
        written in full: should the batch be retried, its folded days are skipped.
        """
        newest = max(self._days(), default=None)
        days = sorted(day for day in self._open or () if day < newest)
        if not days:
            return []
        rows = self.read(days)
        # A snapshot's turn follows from its last batch, so what a broken attempt has left never counts.
        last = rows.groupBy(self.day).agg(F.max(F.substring_index("label", "-", -1).cast("int"))).collect()
        turns = {row[0]: row[1] + 1 for row in last}
        turn = F.element_at(F.create_map(*[F.lit(x) for pair in turns.items() for x in pair]), F.col(self.day))
        (
            self.merge(rows.drop("label")).withColumns({"turn": turn, "label": F.concat(F.lit(SNAPSHOT), turn - 1)})
            .hint("rebalance", self.day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.day, "turn", "label").parquet(self.root)
        )
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        for day, turn in turns.items():
            fs.create(path(f"{self.root}/_valid/{day}/{turn:012d}"), True).close()
        self._open -= set(days)
        return sorted(turns)
