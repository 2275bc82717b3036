"""Previews, spellings, unions and approximate statistics against row-by-row versions."""

import math

import pytest
from pyspark.sql import functions as F

from brute_force import canonical, group, load
from cellscope.operators import profiling
from cellscope.operators.profiling import run_operator_name_variants, run_preview_head
from cellscope.plans.producer import publish_job, publish_rejects, run_publish_decode_roundtrip
from cellscope.sources.tables import read_raw_logs, spread
from compare import assert_same_rows, spark_rows


def logs_of(folder):
    return [{k: None if v == "empty_values" else v for k, v in r.items()} for r in load(folder, "mobile_logs")]


def test_spellings_are_grouped_by_canonical_name(spark, small_dir):
    names = [r["operator"] for r in logs_of(small_dir) if r["operator"] and r["operator"].strip()]
    want = []
    for name, own in group(names, canonical).items():
        spellings = group(own, lambda s: s)
        want += [{"canonical": name, "spelling": s, "rows": len(rows), "variants": len(spellings), "canonical_rows": len(own)}
                 for s, rows in spellings.items()]
    got = run_operator_name_variants(spark, small_dir)
    assert_same_rows(spark_rows(got), want, got.columns)


def test_preview_starts_with_the_first_rows(spark, small_dir):
    got = [r.log_id for r in run_preview_head(spark, small_dir).collect()]
    assert got == sorted(r["log_id"] for r in logs_of(small_dir))[:len(got)]


def test_published_records_decode_to_their_source(spark, small_dir, scratch):
    logs = {r["log_id"]: r for r in logs_of(small_dir)}
    got = run_publish_decode_roundtrip(spark, small_dir).collect()
    assert len(got) > 0.5 * len(logs)
    for r in got:
        source = logs[r.log_id]
        assert (r.timestamp, *[r[c] for c in ("operator", "network", "provider", "activity", "postal_code", "status")]) == (
            source["hour"], *[source[c] for c in ("operator", "network", "provider", "activity", "postal_code", "status")])
    raw = read_raw_logs(spark, small_dir)
    sent = publish_job(spark, raw, scratch)
    assert sent.count() == len(got)
    assert spark.read.parquet(f"{scratch}/rejects").count() == publish_rejects(raw).count() == raw.count() - len(got)


def test_repeated_runs_of_a_preview_agree(spark, small_dir):
    ids = [run_preview_head(spark, small_dir).agg(F.sum("log_id")).first()[0] for _ in range(2)]
    assert ids[0] == ids[1]


def test_description_needs_no_sort(spark, capsys):
    logs = spark.createDataFrame([("2", "b"), ("10", None), ("x", "a")], "signal string, operator string")
    described = profiling.describe_basic(logs, ["signal", "operator"])
    described.explain()
    assert "Sort [" not in capsys.readouterr().out
    assert {r.column_name: (r["count"], r.mean, r.min, r.max) for r in described.collect()} == {
        "signal": (3, 6.0, "10", "x"), "operator": (2, None, "a", "b")}
    assert profiling.describe_basic(logs.limit(0), ["signal"]).count() == 0


def test_a_small_table_is_spread_without_sorting_its_splits(spark, capsys):
    rows = spread(spark.range(1000, numPartitions=1))
    rows.explain()
    assert "RoundRobinPartitioning" not in capsys.readouterr().out
    sizes = [len(part) for part in rows.rdd.glom().collect()]
    assert sum(sizes) == 1000 and len(sizes) == spark.sparkContext.defaultParallelism and min(sizes) > 150
