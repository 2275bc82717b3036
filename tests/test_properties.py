"""Laws that hold whatever the data: conservation, batch additivity, partition independence."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellscope.functions.numbers import parse_number
from cellscope.operators import kpis
from cellscope.plans import producer
from cellscope.sources.tables import read_raw_logs
from cellscope.streaming import runs
from compare import assert_same_rows, spark_rows


def test_published_plus_rejected_is_the_input(spark, small_dir):
    logs = read_raw_logs(spark, small_dir)
    published = producer.publish_records(logs).select("log_id")
    rejected = producer.publish_rejects(logs).select("log_id")
    both = published.unionByName(rejected).groupBy("log_id").count()
    assert_same_rows(spark_rows(both), spark_rows(logs.groupBy("log_id").count()), ["log_id", "count"])


def test_batch_status_counts_add_up_to_the_whole_stream(spark, small_dir):
    per_batch = runs.run_stream_network_status(spark, small_dir)
    summed = per_batch.groupBy("postal_code", "status").agg(F.sum("status_count").cast("long").alias("status_count"))
    whole = kpis.run_status_counts_clean(spark, small_dir)
    assert_same_rows(spark_rows(summed), spark_rows(whole), whole.columns)


def test_results_ignore_input_partitioning(spark, small_dir):
    from cellscope.operators.cleaning import clean_measurements
    from cellscope.sources.stream import decode_records
    from cellscope.sources.tables import read_table
    records = read_table(spark, small_dir, "stream_records")
    base = kpis.operator_postal_kpis(clean_measurements(decode_records(records)))
    for n in (1, 7, 32):
        shuffled = records.repartition(n, F.rand(seed=n))
        other = kpis.operator_postal_kpis(clean_measurements(decode_records(shuffled)))
        assert_same_rows(spark_rows(other), spark_rows(base), base.columns, rel=1e-12)


decimals = st.builds(
    lambda sign, whole, frac, exp, suffix, pad: f"{pad}{sign}{whole}{frac}{exp}{suffix}{pad}",
    st.sampled_from(["", "+", "-"]),
    st.integers(min_value=0, max_value=10**9).map(str),
    st.one_of(st.just(""), st.integers(min_value=0, max_value=10**6).map(lambda f: f".{f}")),
    st.one_of(st.just(""), st.integers(min_value=-30, max_value=30).map(lambda e: f"e{e}")),
    st.sampled_from(["", "d", "F"]),
    st.sampled_from(["", " ", "\t"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(decimals, min_size=1, max_size=20))
def test_number_rule_reads_decimals_like_python(spark, texts):
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t").alias("v")).collect()
    for text, row in zip(texts, got):
        want = float(text.strip().rstrip("dF"))
        assert row.v == want or (math.isinf(want) and row.v == want), text
