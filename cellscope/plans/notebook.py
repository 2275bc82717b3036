"""Notebook job: profile a CSV log export and compute the per-operator KPIs.

Reads the export as declared text (null token as NULL), profiles it (row
count, schema, describe, distinct values and counts), computes the three
notebook KPIs, and joins mean signal with mean GPS precision per
lower-cased operator.  Every output is written as a table under one folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import kpis, profiling
from cellscope.sources.csv import read_csv_text
from cellscope.sources.lake import join_path


def schema_report(df: DataFrame) -> DataFrame:
    """Column names, types and nullability as a table."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def notebook_outputs(logs: DataFrame) -> dict:
    """Every table the notebook produces, lazily."""
    return {
        "row_count": logs.agg(F.count(F.lit(1)).alias("rows")),
        "schema": schema_report(logs),
        "describe": profiling.describe_basic(logs),
        "distinct_values": profiling.distinct_values(logs),
        "distinct_counts": profiling.distinct_counts(logs),
        "avg_signal_by_operator": kpis.avg_signal_by_operator(logs),
        "avg_gps_precision": kpis.avg_gps_precision(logs),
        "status_counts_raw": kpis.status_counts_raw(logs),
        "operator_report": kpis.operator_gps_report(logs),
    }


def run_notebook(spark: SparkSession, csv_path: str, out_root: str) -> DataFrame:
    """Read the export once (cached), write every output, return the joined report."""
    logs = read_csv_text(spark, csv_path).drop("log_id").persist()
    try:
        outputs = notebook_outputs(logs)
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(join_path(out_root, name))
    finally:
        logs.unpersist()
    return spark.read.parquet(join_path(out_root, "operator_report"))
