"""What becomes of each raw log row on its way to the KPIs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.numbers import parse_number
from cellscope.functions.text import space_trimmed_length
from cellscope.plans.producer import reject_reason
from cellscope.sources.tables import read_raw_logs


def measurement_loss_audit(logs: DataFrame) -> DataFrame:
    """Rows per exact operator and fate, with the fate's share of the operator's rows.

    A row is ``rejected_`` by the producer for its signal, precision or operator, or
    dropped by the stream job's cleaning for the first field it lacks (``no_postal_code``,
    ``no_signal``, ``no_precision``, ``no_status``), or ``counted``.
    """
    def missing(c: str):
        number = parse_number(c)
        return number.isNull() | F.isnan(number)

    no_place = F.coalesce(space_trimmed_length("postal_code"), F.lit(0)) == 0
    fate = (
        F.when(F.col("reason").isNotNull(), F.concat(F.lit("rejected_"), "reason"))
        .when(no_place, "no_postal_code").when(missing("signal"), "no_signal").when(missing("precission"), "no_precision")
        .when(F.col("status").isNull(), "no_status").otherwise("counted")
    )
    counts = logs.withColumn("reason", reject_reason(logs)).groupBy("operator", fate.alias("fate")).agg(F.count("*").alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("operator")))


def run_measurement_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurement_loss_audit(read_raw_logs(spark, data_dir))
