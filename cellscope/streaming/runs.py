"""Bounded replays of the stream jobs over a stored record table.

Each run streams the table through the real streaming job (file source,
``availableNow`` trigger), under a fresh folder of the shared work root, and
reads the job's output back.  These are the jobs a team runs to backfill or
to check a lake against the stream history.
"""

from pyspark.sql import DataFrame, SparkSession

from cellscope.session import new_run_dir
from cellscope.sources.lake import join_path
from cellscope.sources.stream import file_stream
from cellscope.sources.tables import table_path
from cellscope.streaming.event_time import EventTimeJob
from cellscope.streaming.kpi_history import KpiHistoryJob
from cellscope.streaming.kpi_job import KpiStreamJob, run_bounded
from cellscope.streaming.late_correction import LateCorrectionJob
from cellscope.streaming.state_jobs import (
    CurrentKpiTable, read_deduplicated, read_raw_archive, read_status_totals, start_dedup, start_raw_archive,
    start_status_totals,
)

BOUNDED = {"availableNow": True}


def records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, table_path(data_dir, "stream_records"))


def kpi_job_run(spark: SparkSession, data_dir: str, **kw) -> KpiStreamJob:
    root = new_run_dir(spark, "kpi-stream")
    job = KpiStreamJob(spark, join_path(root, "lake"), join_path(root, "checkpoint"), join_path(root, "audit"), **kw)
    run_bounded(job, records_stream(spark, data_dir))
    return job


def run_stream_kpi_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_job_run(spark, data_dir).read_kpis()


def run_stream_network_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_job_run(spark, data_dir).read_status()


def run_stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_job_run(spark, data_dir).read_metrics()


def run_stream_day_folding(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI rows of every batch from tables whose finished days are folded."""
    root = new_run_dir(spark, "kpi-history")
    job = KpiHistoryJob(spark, join_path(root, "tables"), join_path(root, "checkpoint"))
    job.start(records_stream(spark, data_dir), trigger=BOUNDED).awaitTermination()
    kpis, _, _ = job.read()
    return kpis.select("batch_start", "operator", "postal_code", "avg_signal_strength", "avg_precision", "folded")


def run_stream_kpi_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "kpi-current")
    current = CurrentKpiTable(spark, join_path(root, "current"))
    job = KpiStreamJob(spark, join_path(root, "lake"), join_path(root, "checkpoint"), join_path(root, "audit"),
                       current_table=current)
    run_bounded(job, records_stream(spark, data_dir))
    return current.read()


def event_time_run(spark: SparkSession, data_dir: str) -> EventTimeJob:
    root = new_run_dir(spark, "event-time")
    job = EventTimeJob(spark, join_path(root, "out"), join_path(root, "checkpoint"))
    job.start(records_stream(spark, data_dir), trigger=BOUNDED).awaitTermination()
    return job


def run_stream_event_time_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_time_run(spark, data_dir).read_windows()


def run_stream_late_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_time_run(spark, data_dir).read_quarantine()


def run_stream_late_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows of all measurements, late ones merged in."""
    root = new_run_dir(spark, "late-correction")
    job = LateCorrectionJob(spark, join_path(root, "out"), join_path(root, "checkpoint"))
    job.start(records_stream(spark, data_dir), trigger=BOUNDED).awaitTermination()
    return job.read_windows()


def run_stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "status-totals")
    start_status_totals(records_stream(spark, data_dir), join_path(root, "out"), join_path(root, "checkpoint"),
                        trigger=BOUNDED).awaitTermination()
    return read_status_totals(spark, join_path(root, "out"))


def run_stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "dedup")
    out = join_path(root, "out")
    start_dedup(records_stream(spark, data_dir), out, join_path(root, "checkpoint"), trigger=BOUNDED).awaitTermination()
    return read_deduplicated(spark, out)


def run_stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "raw-archive")
    out = join_path(root, "out")
    start_raw_archive(records_stream(spark, data_dir), out, join_path(root, "checkpoint"), trigger=BOUNDED).awaitTermination()
    return read_raw_archive(spark, out)
