"""Outages, folded stream tables and lake repair against row-by-row versions. All measurements are made up."""

import datetime as dt
import itertools
import os
import random

import pytest

from cellscope.operators.outages import outage_episodes, run_shared_outages, shared_outages
from cellscope.plans.backfill import read_repairs, repair_lake
from cellscope.schema import KPI_DDL, KPI_TABLE, STATUS_TABLE
from cellscope.sources.lake import read_batches, write_batches
from cellscope.sources.stream import file_stream
from cellscope.streaming.batch_table import BatchTable, batch_label
from cellscope.streaming.kpi_history import KpiHistoryJob
from cellscope.streaming.kpi_job import KpiStreamJob, interval_outputs, interval_sums, run_bounded
from cellscope.streaming.runs import run_stream_event_time_kpis, run_stream_late_correction, run_stream_late_quarantine

RECORD = "seq_no long, shard_id string, partition_key string, arrival_ts timestamp, data binary"
START = dt.datetime(2026, 3, 2, 22, 0, 0)


def episodes(rows):
    found = []
    for code, own in itertools.groupby(sorted(rows, key=lambda r: (r[1], r[2], r[0])), key=lambda r: r[1]):
        runs = [(bad, list(run)) for bad, run in itertools.groupby(own, key=lambda r: r[3] in ("2", "2.0", "3", "3.0"))]
        for (bad, run), after in itertools.zip_longest(runs, runs[1:]):
            if bad:
                found.append((run[0][0], code, run[0][2], run[-1][2], after[1][0][2] if after else None, len(run)))
    return sorted(found)


@pytest.mark.parametrize("range_s", [7, 600, 10**7])
def test_outages_match_runs_found_in_order(spark, range_s):
    rng = random.Random(range_s)
    rows = [(i, "1" if rng.random() < 0.7 else rng.choice("234"), START + dt.timedelta(seconds=rng.randrange(4000)),
             rng.choice(["0", "1", "2", "2.0", "3", "3"])) for i in range(1500)]
    rows += [(2000 + i, "5", START + dt.timedelta(seconds=40 * i), "3.0") for i in range(60)]
    measurements = spark.createDataFrame(rows, "seq_no long, postal_code string, event_time timestamp, status string")
    assert sorted(tuple(r) for r in outage_episodes(measurements, range_s=range_s).collect()) == episodes(rows)


@pytest.mark.parametrize("range_s", [40, 10**7])
def test_shared_outages_match_a_check_of_every_second(spark, range_s):
    rng = random.Random(5)
    rows = [(i, rng.choice("12"), rng.choice("abc"), START + dt.timedelta(seconds=rng.randrange(300)), rng.choice("023")) for i in range(220)]
    got = shared_outages(spark.createDataFrame(
        rows, "seq_no long, postal_code string, canonical string, event_time timestamp, status string"), range_s=range_s).collect()
    want = []
    for code in "12":
        state, level, began = {}, [], None
        for second in range(301):
            now = START + dt.timedelta(seconds=second)
            state.update({r[2]: r[4] != "0" for r in sorted(rows) if r[1] == code and r[3] == now})
            down = sum(state.values())
            if down >= 2:
                began, level = began or now, [*level, down]
            elif began:
                want.append((code, began, now, max(level)))
                began, level = None, []
        if began:
            want.append((code, began, None, max(level)))
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_shared_outages_of_the_stream_have_two_operators_at_least(spark, small_dir):
    found = run_shared_outages(spark, small_dir).collect()
    assert all(r.operators >= 2 and (r.ended_at is None or r.started_at < r.ended_at) for r in found)


def test_late_rows_are_merged_into_their_windows(spark, small_dir):
    windows = {(r.window_start, r.operator): r for r in run_stream_late_correction(spark, small_dir).collect()}
    on_time = {(r.window_start, r.operator): r for r in run_stream_event_time_kpis(spark, small_dir).collect()}
    assert {key for key, r in windows.items() if r.rows > r.late_rows} == set(on_time)
    assert all(windows[key].rows - windows[key].late_rows == r.rows for key, r in on_time.items())
    assert all(windows[key].published_signal == pytest.approx(r.avg_signal_strength) for key, r in on_time.items())
    late = run_stream_late_quarantine(spark, small_dir).where("reason = 'late'").count()
    assert sum(r.late_rows for r in windows.values()) == late > 0


def record(seq, arrival_s, signal):
    data = f'{{"operator":"x{seq % 3}","postal_code":"1","signal":{signal},"precision":5,"status":"{seq % 2}"}}'
    return seq, "s", "k", START + dt.timedelta(seconds=arrival_s), data.encode()


def test_folding_days_changes_no_row(spark, scratch):
    """Four days of records, the last file with late ones for the first day, against the KPI job's lake."""
    rows = [record(i, 3000 * i, -50 - i % 40) for i in range(100)]
    for part in (rows[:30], rows[30:60], rows[60:], [record(500, 20, -70), record(501, 90_000, -60)]):
        spark.createDataFrame(part, RECORD).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        job = KpiHistoryJob(spark, f"{scratch}/history", f"{scratch}/ck")
        job.start(file_stream(spark, f"{scratch}/in"), trigger={"availableNow": True}).awaitTermination()
    lake = KpiStreamJob(spark, f"{scratch}/lake", f"{scratch}/ck-lake", f"{scratch}/audit")
    run_bounded(lake, file_stream(spark, f"{scratch}/in"))
    kpis, status, metrics = job.read()
    assert sorted(kpis.select(*lake.read_kpis().columns).collect()) == sorted(lake.read_kpis().collect())
    assert sorted(status.select(*lake.read_status().columns).collect()) == sorted(lake.read_status().collect())
    assert sorted(metrics.drop("folded").collect()) == sorted(lake.read_metrics().collect())
    newest = max(r.batch_start for r in kpis.collect()).date()
    assert all(r.folded == (r.batch_start.date() < newest) for r in kpis.collect())


def test_a_batch_tried_again_after_its_days_were_folded_adds_nothing(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", "n long")
    one = spark.sql("select 1L n, date'2026-03-02' day union all select 2L, date'2026-03-03'")
    for _ in range(2):
        table.write(one, batch_label(7))
        assert table.fold() in ([dt.date(2026, 3, 2)], [])
    table.write(one.where("n = 1"), batch_label(8))
    assert sorted(r.n for r in table.read().collect()) == [1, 1, 2]
    assert table.fold() == [dt.date(2026, 3, 2)]
    again = BatchTable(spark, f"{scratch}/t", "n long")
    assert sorted(r.n for r in again.read().collect()) == [1, 1, 2]
    assert [r.n for r in again.read([dt.date(2026, 3, 3), dt.date(2026, 3, 9)]).collect()] == [2]


def test_repair_writes_lost_batches_only(spark, scratch):
    records = spark.createDataFrame([record(i, 30 * i, -60 - i) for i in range(12)], RECORD)
    lake, hour = f"{scratch}/lake", dt.datetime(2026, 3, 9, 5)
    kpi, status, _ = interval_outputs(interval_sums(records).cache())
    first = kpi.agg({"batch_id": "min"}).first()[0]
    for rows, table, lost in ((kpi, KPI_TABLE, [2]), (status, STATUS_TABLE, [2, 5])):
        kept = rows.where(~rows.batch_id.isin([first + n for n in lost]))
        write_batches(kept.withColumnRenamed("batch_start", "batch_clock"), f"{lake}/{table}")
    files = {os.path.join(folder, name) for folder, _, names in os.walk(lake) for name in names if name.endswith(".parquet")}
    lost = {r.batch_id - first: r.missing_from for r in repair_lake(records, lake, f"{scratch}/audit", clock=lambda: hour).collect()}
    assert lost == {2: [KPI_TABLE, STATUS_TABLE], 5: [STATUS_TABLE]}
    gone = [path for path in files if not os.path.exists(path)]
    assert all(f"batch_id={first + 5}" in path for path in gone)
    back = {r.batch_id - first: (r.operator, r.day) for r in read_batches(spark, f"{lake}/{KPI_TABLE}", KPI_DDL).collect()}
    assert back == {i: (f"x{i % 3}", 9 if i == 2 else 2) for i in range(12)}
    assert repair_lake(records, lake, f"{scratch}/audit").isEmpty()
    assert read_repairs(spark, f"{scratch}/audit").count() == 2
