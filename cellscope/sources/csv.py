"""CSV log exports: declared all-text reads, inferred reads, and the export format.

Exports quote every value and double embedded quotes, so commas, quotes,
tabs, line breaks, outer spaces and empty text survive a round trip; NULL is
written as the null token and read back as NULL.
"""

from pyspark.sql import DataFrame, SparkSession

from cellscope.schema import LOG_CSV_SCHEMA, NULL_TOKEN

# Options shared by the export writer and the readers.
CSV_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv_text(spark: SparkSession, path, schema=LOG_CSV_SCHEMA) -> DataFrame:
    """Read headered exports with the declared schema: no inference.

    The header is checked against the schema (``enforceSchema`` off), a
    quoted empty value stays empty text, and ``multiLine`` keeps line breaks
    inside quoted values.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_FORMAT)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path, overrides=None) -> DataFrame:
    """Read exports with column types inferred from the data, as the producers do.

    ``overrides`` maps column names to Spark types to keep, for instance,
    postal codes as text (inference reads '08001' as the integer 8001).
    """
    reader = spark.read.options(**CSV_FORMAT).option("multiLine", "true").option("inferSchema", "true")
    df = reader.csv(path)
    for name, dtype in (overrides or {}).items():
        if name in df.columns:
            df = df.withColumn(name, df[name].cast(dtype))
    return df


def write_csv_export(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as headered, fully quoted UTF-8 CSV files."""
    (
        df.write.mode(mode)
        .options(**CSV_FORMAT)
        .option("quoteAll", "true")
        .option("emptyValue", '""')
        .csv(path)
    )
