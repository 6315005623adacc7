"""Load vendor quote files with case-insensitive column names and nanosecond timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fillgauge.errors import SchemaError
from fillgauge.functions.times import (
    NANOS_PER_SECOND,
    calendar_date,
    offset_to_nearest_multiple,
    floor_nanos_to_timestamp,
)
from fillgauge.sources.published import write_parquet
from fillgauge.sources.schemas import MARKETDATA
from fillgauge.sources.tables import scan_parquet


def convert_nanosecond_timestamps(raw_quotes: DataFrame) -> DataFrame:
    """Convert ``event_timestamp`` from epoch nanoseconds to a timestamp and add ``time``, rounded to the second.

    Rounding happens first: after truncation to microseconds, 02.500000001 would be treated as a tie.
    """
    actual_type = dict(raw_quotes.dtypes)["event_timestamp"]
    if actual_type != "bigint":
        raise SchemaError(
            f"event_timestamp must hold nanoseconds since 1970, but it is {actual_type}"
        )
    nanos = col("event_timestamp")
    nearest_second = nanos + offset_to_nearest_multiple(nanos, NANOS_PER_SECOND)
    return raw_quotes.withColumns(
        {
            "event_timestamp": floor_nanos_to_timestamp(nanos),
            "time": floor_nanos_to_timestamp(nearest_second),
        }
    )


def load_vendor_quotes(
    spark: SparkSession, vendor_path: str, output_dir: str
) -> DataFrame:
    """Overwrite the ``quotes`` table with the vendor data, partitioned by date, and return its rows.

    Input timestamps may be plain integers or Parquet nanosecond timestamps.
    """
    quotes = convert_nanosecond_timestamps(scan_parquet(spark, vendor_path, MARKETDATA))
    with_date = quotes.withColumn("date", calendar_date("event_timestamp"))
    return write_parquet(with_date, f"{output_dir}/quotes", ["date"]).drop("date")
