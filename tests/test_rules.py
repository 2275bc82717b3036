"""Golden cases for the number rule, payload decoding, cleaning and chart statistics.

All rows here are invented for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from cellscope.functions.codec import decode_measurements, encode_measurement
from cellscope.functions.numbers import is_bad_number, parse_number
from cellscope.functions.text import canonical_name_py
from cellscope.operators import kpis
from cellscope.operators.cleaning import clean_measurements, dropped_measurements
from cellscope.plans.producer import publish_records, publish_rejects
from cellscope.schema import LOG_CSV_SCHEMA
from cellscope.sources.csv import read_csv_text, write_csv_export
from cellscope.sources.stream import decode_records

NUMBERS = [
    ("-87", -87.0), (" 4.5", 4.5), ("-87d", -87.0), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("+2F", 2.0),
    ("NaN", math.nan), ("-nan", math.nan), ("Infinity", math.inf), ("-Inf", -math.inf), ("inf", math.inf),
    ("-8_7", None), ("-87,5", None), ("-85dBm", None), ("N/A", None), ("bad", None), ("#", None), ("0x1p3", None),
    ("1dd", None), ("", None), ("   ", None), ("empty_values", None), (None, None),
]


def test_number_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = df.select("t", parse_number("t").alias("v"), is_bad_number("t").alias("bad")).collect()
    for (text, want), row in zip(NUMBERS, got):
        if want is None:
            assert row.v is None, text
        elif math.isnan(want):
            assert math.isnan(row.v), text
        else:
            assert row.v == want, text
        missing = text is None or text.strip() == "" or text == "empty_values"
        assert row.bad == (want is None and not missing), text


def test_json_edge_cases(spark):
    cases = [
        ('{"operator":NaN,"signal":NaN}', '"NaN"', "nan"),
        ('{"operator":2,"signal":"3.5"}', "2", None),
        ('{"operator":"x","signal":Infinity}', "x", "inf"),
        ('{"Operator":"x","signal":0.1}', None, 0.10000000149011612),
        ('{"operator":"x","signal":', None, None),
        ("junk", None, None),
        ("", None, None),
        ('[{"operator":"x"}]', None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    rows = df.select(F.get(decode_measurements(F.array("t")), F.lit(0)).alias("m")).collect()
    for (text, op, sig), row in zip(cases, rows):
        m = row.m
        assert (m.operator if m else None) == op, text
        got = m.signal if m else None
        if sig is None:
            assert got is None, text
        elif sig == "nan":
            assert math.isnan(got), text
        elif sig == "inf":
            assert got == math.inf, text
        else:
            assert got == pytest.approx(sig), text


# The ten-row golden log, invented for the tests.
GOLDEN = [
    (1, "00:00:01", "alpha", "4G", "gps", "STILL", "08001", "10", "2.0", "0", "ok"),
    (2, "00:00:02", "alpha", "4G", "gps", "ON_FOOT", "08001", "20", "4.0", "0", "ok"),
    (3, "00:00:03", "Alpha", "3G", "gps", "STILL", "08001", "30", "6.0", "1", "degraded"),
    (4, "00:00:04", "beta", "3G", "fused", "STILL", "08002", "8", "10.0", "0", "ok"),
    (5, "00:00:05", "beta", "2G", "GPS", "STILL", "08002", None, "20.0", "0", "ok"),
    (6, "00:00:06", None, "4G", "gps", "STILL", "08002", "5", "1.0", "0", "ok"),
    (7, "00:00:07", "alpha", "4G", "gps", "STILL", None, "40", "8.0", "0", "ok"),
    (8, "00:00:08", "beta", "4G", "fused", "STILL", "08002", "bad", "3.0", "1", "degraded"),
    (9, "00:00:09", "beta", None, "fused", "STILL", "08002", "12", "5.0", None, None),
    (10, "00:00:10", "gamma", "4G", "gps", "STILL", " ", "6", "7.0", "2", "down"),
]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN, LOG_CSV_SCHEMA)


def test_golden_pipeline(spark, golden):
    rejects = {r.log_id: r.reason for r in publish_rejects(golden).collect()}
    assert rejects == {8: "signal", 6: "operator"}
    records = publish_records(golden)
    assert records.count() + len(rejects) == golden.count()
    decoded = decode_records(records.withColumn("arrival_ts", F.current_timestamp()).withColumn("seq_no", F.col("log_id")))
    clean = clean_measurements(decoded)
    assert sorted(r.seq_no for r in clean.collect()) == [1, 2, 3, 4]
    assert clean.count() + dropped_measurements(decoded).count() == decoded.count()
    a1 = {(r.operator, r.postal_code): (r.avg_signal_strength, r.avg_precision)
          for r in kpis.operator_postal_kpis(clean).collect()}
    assert a1 == {("alpha", "08001"): (15.0, 3.0), ("Alpha", "08001"): (30.0, 6.0), ("beta", "08002"): (8.0, 10.0)}
    a2 = {(r.postal_code, r.status): r.status_count for r in kpis.status_counts(clean).collect()}
    assert a2 == {("08001", "0"): 2, ("08001", "1"): 1, ("08002", "0"): 1}


def test_golden_notebook_kpis(golden):
    a3 = {r.operator: r.avg_signal_strength for r in kpis.avg_signal_by_operator(golden).collect()}
    assert a3 == pytest.approx({"alpha": 70 / 3, "Alpha": 30.0, "beta": 10.0, "gamma": 6.0, None: 5.0})
    a4 = {r.operator_lower: r.avg_gps_precision for r in kpis.avg_gps_precision(golden).collect()}
    assert a4 == {"alpha": 5.0, "gamma": 7.0, None: 1.0}
    j1 = {r.operator: (r.avg_signal_strength, r.avg_gps_precision) for r in kpis.operator_gps_report(golden).collect()}
    assert j1 == {"alpha": (25.0, 5.0), "gamma": (6.0, 7.0)}


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up rows with commas, quotes, line breaks, tabs, outer spaces and empty text.
    rows = [(1, "a,b", 'say "hi"', "line\nbreak", "\ttab", "  lead", "trail  ", "", None, "empty_values", "x")]
    df = spark.createDataFrame(rows, LOG_CSV_SCHEMA)
    write_csv_export(df, f"{scratch}/csv")
    back = read_csv_text(spark, f"{scratch}/csv").collect()[0]
    assert tuple(back) == (1, "a,b", 'say "hi"', "line\nbreak", "\ttab", "  lead", "trail  ", "", None, None, "x")


def test_encode_decode_round_trip(spark):
    fields = {"timestamp": F.lit("t"), "operator": F.lit(" Ö op\t"), "network": F.lit(None).cast("string"),
              "provider": F.lit("gps"), "activity": F.lit("STILL"), "postal_code": F.lit("04410"),
              "signal": F.lit(float("nan")), "precision": F.lit(float("-inf")), "status": F.lit("1")}
    df = spark.range(1).select(encode_measurement(fields).alias("data"))
    text = df.select(F.col("data").cast("string")).first()[0]
    assert '"signal":NaN' in text and '"precision":-Infinity' in text and '"network":null' in text
    m = df.select(F.get(decode_measurements(F.array(F.col("data").cast("string"))), F.lit(0)).alias("m")).first().m
    assert m.operator == " Ö op\t" and m.network is None and math.isnan(m.signal) and m.precision == -math.inf


def test_canonical_name_laws():
    composed, decomposed = "\u00d6rnet", "O\u0308rnet"
    assert composed != decomposed
    assert canonical_name_py(composed) == canonical_name_py(decomposed) == canonical_name_py(" \u00d6RNET\t")
