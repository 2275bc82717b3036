"""Decoding of single payloads, and streams whose records arrive out of order. All payloads are made up."""

import datetime as dt

import pytest

from cellscope.operators.stream_audit import decode_quarantine
from cellscope.sources.stream import KAFKA_COLUMNS, as_records, decode_records, file_stream
from cellscope.streaming.event_time import EventTimeJob
from cellscope.streaming.kpi_job import KpiStreamJob, run_bounded
from cellscope.streaming.state_jobs import (
    CurrentKpiTable, read_deduplicated, read_raw_archive, start_dedup, start_raw_archive,
)

RECORD = "seq_no long, shard_id string, partition_key string, arrival_ts timestamp, data binary"
START = dt.datetime(2026, 3, 2, 10, 0, 0)

PAYLOADS = [
    (b'{"operator":1.50,"signal":-80.5,"status": 7 }', ("1.50", -80.5, "7")),
    (b'{"operator":"x","signal":"Infinity","status":"0"}', ("x", None, "0")),
    (b'{"operator":"x","signal":"-80","status":null}', ("x", None, None)),
    (b'{"operator":"a, \\"status\\": 5","signal":Infinity}', ('a, "status": 5', float("inf"), None)),
    (b'{"operator":"x","signal":true,"status":"0"}', ("x", None, "0")),
    (b'{}', (None, None, None)),
]
NOT_OBJECTS = [b'{"operator":"x"} 1', b'{"operator":"x"}{"operator":"y"}', b'{"operator":"x"},{"operator":"y"}',
               b'{"operator":"x"}] [{"operator":"y"}', b"{'operator':'x'}", b'[{"operator":"x"}]', b'"x"', b'null',
               b'{"operator":"x"', b' ', b'5']


def records(spark, payloads):
    return spark.createDataFrame([(i, "s", "k", START, p) for i, p in enumerate(payloads)], RECORD)


def test_values_are_decoded_as_written(spark):
    got = decode_records(records(spark, [p for p, _ in PAYLOADS])).orderBy("seq_no").collect()
    assert [(r.operator, r.signal, r.status) for r in got] == [want for _, want in PAYLOADS]


def test_only_whole_objects_are_decoded(spark):
    rows = records(spark, NOT_OBJECTS + [p for p, _ in PAYLOADS])
    assert decode_records(rows).where("operator is not null").count() == len(PAYLOADS) - 1
    assert sorted(r.seq_no for r in decode_quarantine(rows).collect()) == list(range(len(NOT_OBJECTS)))


def measurement(seq, arrival_s, measured_s, signal):
    time = (START + dt.timedelta(seconds=measured_s)).strftime("%Y-%m-%d %H:%M:%S")
    data = f'{{"timestamp":"{time}","operator":"x","postal_code":"1","signal":{signal},"precision":5,"status":"0"}}'
    return seq, "s", "k", START + dt.timedelta(seconds=arrival_s), data.encode()


# One record is dated two hours ahead; the last files bring records of long closed intervals.
FILES = [
    [measurement(1, 5, 0, -80), measurement(2, 10, 7200, -70)],
    [measurement(5, 4000, 3990, -60)],
    [measurement(3, 12, 8, -90), measurement(1, 5, 0, -80)],
    [measurement(4, 45, 40, -50)],
]


@pytest.fixture(params=[1, None], ids=["file by file", "at once"])
def source(spark, scratch, request):
    for rows in FILES:
        spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    return file_stream(spark, f"{scratch}/in", max_files_per_trigger=request.param)


def test_late_records_complete_their_interval(spark, scratch, source):
    current = CurrentKpiTable(spark, f"{scratch}/current")
    job = KpiStreamJob(spark, f"{scratch}/lake", f"{scratch}/ck", f"{scratch}/audit", current_table=current)
    run_bounded(job, source)
    kpis = {(r.batch_start - START).total_seconds(): r.avg_signal_strength for r in job.read_kpis().collect()}
    assert kpis == {0: -80.0, 30: -50.0, 3990: -60.0}
    assert sum(r.rows for r in job.read_metrics().collect()) == 6
    assert [(r.avg_signal_strength, r.batches) for r in current.read().collect()] == [(-60.0, 3)]


def test_event_windows_keep_every_record(spark, scratch, source):
    job = EventTimeJob(spark, f"{scratch}/out", f"{scratch}/ck")
    job.start(source, trigger={"availableNow": True}).awaitTermination()
    windows = {(r.window_start - START).total_seconds(): r.rows for r in job.read_windows().collect()}
    assert windows == {0: 4, 3900: 1, 7200: 1}
    assert job.read_final().count() == 1
    assert job.read_quarantine().count() == 0


def test_each_window_is_appended_once_across_triggers_and_restarts(spark, scratch):
    for stop in range(3):
        rows = [measurement(100 * stop + i, 1700 * stop + 60 * i, 1700 * stop + 60 * i - 30, -80) for i in range(1, 28)]
        for part in (rows[:9], rows[9:18], rows[18:]):
            spark.createDataFrame(part, RECORD).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        job = EventTimeJob(spark, f"{scratch}/out", f"{scratch}/ck")
        job.start(file_stream(spark, f"{scratch}/in", max_files_per_trigger=1), trigger={"availableNow": True}).awaitTermination()
    final, whole = job.read_final().collect(), job.read_windows()
    last = START + dt.timedelta(seconds=1700 * 2 + 60 * 27)
    assert sorted(final) == sorted(r for r in whole.collect() if r.window_start + dt.timedelta(seconds=900) <= last)
    assert len(final) > 10


def test_archive_and_resend_filter_keep_late_records(spark, scratch, source):
    now = {"availableNow": True}
    start_raw_archive(source, f"{scratch}/raw", f"{scratch}/ck1", now).awaitTermination()
    start_dedup(source, f"{scratch}/kept", f"{scratch}/ck2", now).awaitTermination()
    for rows in (read_raw_archive(spark, f"{scratch}/raw"), read_deduplicated(spark, f"{scratch}/kept")):
        assert sorted(r.seq_no for r in rows.collect()) == [1, 2, 3, 4, 5]


def test_broker_columns_feed_the_kpi_job(spark, scratch, source):
    broker = source.selectExpr(*[f"{ours} as `{theirs}`" for ours, theirs in KAFKA_COLUMNS.items()])
    job = KpiStreamJob(spark, f"{scratch}/lake", f"{scratch}/ck", f"{scratch}/audit")
    run_bounded(job, as_records(broker, KAFKA_COLUMNS))
    assert job.read_kpis().count() == 3


def test_a_layout_needs_only_payload_and_arrival_time(spark, scratch, source):
    layout = {"data": "body", "arrival_ts": "received"}
    job = KpiStreamJob(spark, f"{scratch}/lake", f"{scratch}/ck", f"{scratch}/audit")
    run_bounded(job, as_records(source.selectExpr("data as body", "arrival_ts as received", "1 as timestamp"), layout))
    assert job.read_kpis().count() == 3
    with pytest.raises(ValueError, match="received"):
        as_records(source, layout)


def test_a_resend_stored_before_its_earlier_copy_goes(spark, scratch):
    first, again = measurement(1, 5, 0, -80), measurement(2, 50, 0, -80)
    for row in (again, first):
        spark.createDataFrame([row], RECORD).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start_dedup(file_stream(spark, f"{scratch}/in"), f"{scratch}/kept", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    assert [r.seq_no for r in read_deduplicated(spark, f"{scratch}/kept").collect()] == [1]


def test_trend_compares_with_the_day_before_only(spark):
    from cellscope.operators.kpis import operator_signal_trend
    rows = [(" X", "2026-03-01 10:00:00", -80.0), ("x", "2026-03-02 10:00:00", -70.0), ("x", "2026-03-04T10:00:00Z", -60.0)]
    clean = spark.createDataFrame(rows, "operator string, timestamp string, signal float").selectExpr("*", "'1' as postal_code")
    got = {r.day.day: (r.canonical, r.rows, r.change) for r in operator_signal_trend(clean).collect()}
    assert got == {1: ("x", 1, None), 2: ("x", 1, 10.0), 4: ("x", 1, None)}
