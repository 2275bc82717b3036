"""Recovery of measurements that the KPI job drops because a producer damaged them.

Three kinds of damage can be undone: a payload wrapped into an array, a missing
operator (the producer also uses it as the record's key), and a measure sent as
text.  Whatever is complete after that is recovered, with the repairs it took.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.codec import decode_measurements, json_object, json_texts, payload_text
from cellscope.functions.numbers import parse_number
from cellscope.functions.timeparts import utc_date
from cellscope.operators.cleaning import is_clean
from cellscope.schema import REQUIRED_KPI_FIELDS
from cellscope.session import new_run_dir
from cellscope.sources.stream import decode_records
from cellscope.sources.tables import read_stream_records

ARRAY_OF_ONE = r"(?s)^\s*\[(.*)\]\s*$"
MEASURES = ["signal", "precision"]


def recovered_measurements(records: DataFrame) -> DataFrame:
    """Records that cleaning drops but that are complete once repaired: the KPI fields and ``repairs``.

    ``repairs`` names what was done, of ``array``, ``operator`` and ``number`` in this
    order.  Rows with the same ``seq_no`` count once.
    """
    keys = ["seq_no", "arrival_ts", "partition_key"]
    records = records.select(*keys, "data").dropDuplicates(["seq_no"])
    dropped = decode_records(records, keep=(*keys, "data")).where(~F.coalesce(is_clean(), F.lit(False))).select(*keys, "data")

    text = F.col("text")
    inner = F.regexp_extract(text, ARRAY_OF_ONE, 1)
    wrapped = text.rlike(ARRAY_OF_ONE) & json_object(inner).isNotNull()
    texts = dropped.withColumn("text", payload_text("data")).select(
        *keys, F.when(wrapped, inner).otherwise(text).alias("text"), F.coalesce(wrapped, F.lit(False)).alias("was_array"))
    found = texts.select(*keys, "text", "was_array", F.inline(decode_measurements(F.array("text")))).select(
        *keys, "was_array", *REQUIRED_KPI_FIELDS, F.inline_outer(json_texts(F.array("text"), MEASURES)))

    numbers = {c: F.when(F.col(c).isNull(), parse_number(f"{c}_text").cast("float")) for c in MEASURES}
    was = {"array": F.col("was_array"), "operator": F.col("no_operator"),
           "number": F.col("signal_number").isNotNull() | F.col("precision_number").isNotNull()}
    repaired = found.withColumns({f"{c}_number": number for c, number in numbers.items()}).withColumn(
        "no_operator", F.col("operator").isNull()).withColumns({
            "operator": F.coalesce("operator", "partition_key"), **{c: F.coalesce(c, f"{c}_number") for c in MEASURES}})
    repairs = F.array_join(F.array_compact(F.array(*[F.when(done, name) for name, done in was.items()])), ",")
    return repaired.where(is_clean()).select("seq_no", "arrival_ts", *REQUIRED_KPI_FIELDS, repairs.alias("repairs"))


def write_recovered(records: DataFrame, table_root: str) -> None:
    """Write the recovered measurements by arrival date; a rerun over the same days replaces them."""
    rows = recovered_measurements(records).withColumn("arrival_date", utc_date("arrival_ts"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date").parquet(table_root)


def run_measurement_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """What can be recovered of the stream, written as a table and read back."""
    table_root = new_run_dir(spark, "recovered")
    records = read_stream_records(spark, data_dir)
    write_recovered(records, table_root)
    schema = ("seq_no long, arrival_ts timestamp, operator string, postal_code string, signal float, precision float, "
              "status string, repairs string, arrival_date date")
    return spark.read.schema(schema).parquet(table_root).drop("arrival_date")
