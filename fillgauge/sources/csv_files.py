"""Spreadsheet-compatible CSV output that round-trips without loss."""

from pyspark.sql import DataFrame, SparkSession

from fillgauge.sources.published import publish, read_published_schema

# Use RFC 4180 quoting and preserve whitespace and microseconds. By default, Spark escapes with a backslash,
# trims whitespace on write and truncates timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Publish ``rows`` as CSV files under ``path``, replacing any previous output.

    Every file has a header. Sort order is preserved when the files are read in filename order.
    """
    publish(
        rows.sparkSession, path, rows.write.options(**_CSV_OPTIONS).csv, rows.schema
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest :func:`write_csv` output using its saved schema. Empty strings are read as null."""
    reader = spark.read.schema(read_published_schema(spark, path))
    return reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)
