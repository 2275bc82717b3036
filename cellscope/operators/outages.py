"""Outages: unbroken runs of measurements that report no usable network.

A busy postal code is not sorted in one task.  Runs are found within time ranges
first.  Only the first and last run of a range can go on in the next range, so only
those are put in order across ranges and joined at the edges.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.text import canonical_name, has_non_blank
from cellscope.functions.timeparts import interval_number, parse_event_time
from cellscope.operators.cleaning import clean_measurements
from cellscope.session import ship_package
from cellscope.sources.stream import decode_records
from cellscope.sources.tables import read_stream_records

BAD_STATUS = ["2", "2.0", "3", "3.0"]
RANGE_S = 3600


def _runs(rows: DataFrame, keys: list, range_s: int) -> DataFrame:
    """Runs of equal ``bad`` within each key and time range, in order of ``run``."""
    order = Window.partitionBy(*keys, "range").orderBy("event_time", "seq_no")
    changed = F.coalesce(F.lag("bad").over(order) != F.col("bad"), F.lit(True)).cast("int")
    marked = rows.withColumn("range", interval_number("event_time", range_s)).withColumn("changed", changed)
    runs = marked.withColumn("run", F.sum("changed").over(order)).groupBy(*keys, "range", "run", "bad").agg(
        F.min_by("seq_no", F.struct("event_time", "seq_no")).alias("first_seq_no"), F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"), F.count("*").alias("measurements"), F.max("level").alias("level"))
    inside = Window.partitionBy(*keys, "range")
    return runs.withColumns({
        "next_at": F.lead("started_at").over(inside.orderBy("run")), "last_run": F.max("run").over(inside)})


def _episodes(rows: DataFrame, keys: list, range_s: int) -> DataFrame:
    """Longest runs of ``bad`` rows by ``event_time``, then ``seq_no``, with the highest ``level`` in each."""
    runs = _runs(rows, keys, range_s)
    columns = ["first_seq_no", *keys, "started_at", "ended_at", "next_at", "measurements", "level"]
    within = runs.where("bad and run > 1 and run < last_run").select(*columns)

    across = Window.partitionBy(*keys).orderBy("range", "run")
    goes_on = (F.lag("bad").over(across) == F.col("bad")) & (F.lag("range").over(across) != F.col("range"))
    edges = runs.where("run = 1 or run = last_run").withColumns({
        "starts": (~F.coalesce(goes_on, F.lit(False))).cast("int"),
        "next_at": F.coalesce("next_at", F.lead("started_at").over(across))})
    joined = edges.withColumn("episode", F.sum("starts").over(across)).where("bad").groupBy(*keys, "episode").agg(
        F.min_by("first_seq_no", F.struct("range", "run")).alias("first_seq_no"), F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"), F.max_by("next_at", F.struct("range", "run")).alias("next_at"),
        F.sum("measurements").alias("measurements"), F.max("level").alias("level"))
    return within.unionByName(joined.select(*columns)).withColumnRenamed("next_at", "recovered_at")


def outage_episodes(measurements: DataFrame, keys=("postal_code",), range_s: int = RANGE_S) -> DataFrame:
    """One row per outage, from ``seq_no, event_time, status`` and the columns ``keys``.

    Measurements of a postal code follow each other by event time, then ``seq_no``.
    An outage is a longest run of those with a status that means down or without
    service; ``recovered_at`` is the time of the next measurement, NULL if there is
    none.  The result doesn't depend on ``range_s``, which bounds what one task sorts.
    """
    rows = measurements.select("seq_no", *keys, "event_time", F.col("status").isin(BAD_STATUS).alias("bad"), F.lit(1).alias("level"))
    return _episodes(rows, list(keys), range_s).select(
        "first_seq_no", *keys, "started_at", "ended_at", "recovered_at", "measurements")


def shared_outages(measurements: DataFrame, least: int = 2, range_s: int = RANGE_S) -> DataFrame:
    """Times when at least ``least`` operators were down in a postal code at once, from rows with ``canonical`` names.

    An operator is down from a bad measurement until its next good one there.
    ``ended_at`` is NULL if the outage goes on; ``operators`` is the most down at once.
    """
    down = outage_episodes(measurements, ("postal_code", "canonical"), range_s)
    turn = F.explode(F.array(F.struct(F.col("started_at").alias("event_time"), F.lit(1).alias("change")),
                             F.struct(F.col("recovered_at").alias("event_time"), F.lit(-1).alias("change")))).alias("turn")
    changes = down.select("postal_code", turn).select("postal_code", "turn.*").where("event_time is not null").groupBy(
        "postal_code", "event_time").agg(F.sum("change").alias("change")).withColumn("range", interval_number("event_time", range_s))
    # How many are down follows from all changes so far: those of earlier ranges, summed up, and those of the own range.
    ranges = changes.groupBy("postal_code", "range").agg(F.sum("change").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("postal_code").orderBy("range")) - F.col("sum")
    levels = changes.join(ranges.select("postal_code", "range", before.alias("before")), ["postal_code", "range"]).withColumn(
        "level", F.col("before") + F.sum("change").over(Window.partitionBy("postal_code", "range").orderBy("event_time")))
    rows = levels.select("postal_code", "event_time", F.lit(0).alias("seq_no"), "level", (F.col("level") >= least).alias("bad"))
    return _episodes(rows, ["postal_code"], range_s).select(
        "postal_code", "started_at", F.col("recovered_at").alias("ended_at"), F.col("level").cast("long").alias("operators"))


def timed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's clean measurements that have a readable time, each record once."""
    clean = clean_measurements(decode_records(read_stream_records(spark, data_dir)))
    timed = clean.withColumn("event_time", parse_event_time("timestamp")).where("event_time is not null")
    return timed.select("seq_no", "operator", "postal_code", "event_time", "status").dropDuplicates(["seq_no"])


def run_postal_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outage_episodes(timed_measurements(spark, data_dir))


def run_shared_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared outages of the stream's operators, whose spellings are merged."""
    ship_package(spark)
    rows = timed_measurements(spark, data_dir).where(has_non_blank("operator"))
    names = rows.select("operator").distinct().withColumn("canonical", canonical_name(F.col("operator")))
    return shared_outages(rows.join(names, "operator"))
