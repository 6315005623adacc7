"""Batch readers for the Parquet inputs."""

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trim

from fillgauge.errors import SchemaError
from fillgauge.files import SharedPath
from fillgauge.functions.times import (
    ISO_ZONED_TIME,
    nanos_to_timestamp_tie_safe,
    parse_timestamp,
    from_utc_ntz,
)
from fillgauge.session import NANOS_AS_LONG_CONF
from fillgauge.sources import schemas
from fillgauge.sources.schemas import TableSchema, lowercase_columns, require_columns


def table_path(data_dir: str, schema: TableSchema) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{schema.name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read Parquet without casting, lowercase the column names and check that the required columns exist.

    Nanosecond timestamps are read as longs. That session setting stays enabled because the read is lazy.
    """
    spark.conf.set(NANOS_AS_LONG_CONF, "true")
    try:
        df = lowercase_columns(spark.read.parquet(path))
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        raise SchemaError(f"Column names of {path} clash once lower-cased") from error
    require_columns(df, schema.name, schema.required)
    return df


def _parse_nanosecond_timestamp(df: DataFrame, name: str) -> Column:
    """Convert nanoseconds to a timestamp. Spark drops the time zone flag, so it is read from a Parquet footer."""
    footers = [
        SharedPath.of_uri(df.sparkSession, uri).parquet_schema()
        for uri in df.inputFiles()[:1]
    ]
    is_zoned = f" {name} (timestamp(nanos,true))" in "".join(footers).lower()
    return (
        from_utc_ntz(nanos_to_timestamp_tie_safe(name))
        if is_zoned
        else nanos_to_timestamp_tie_safe(name)
    )


def _parse_string_timestamp(df: DataFrame, name: str, pattern: str | None) -> Column:
    """Parse timestamp strings. Without a pattern, the first non-blank value decides if all or none must have a zone."""
    if pattern:
        return parse_timestamp(name, pattern)
    first_row = (
        df.filter(trim(name) != "").select(trim(name).rlike(ISO_ZONED_TIME)).first()
    )
    return parse_timestamp(name, zoned=bool(first_row and first_row[0]))


def convert_timestamp_columns(
    df: DataFrame,
    schema: TableSchema,
    time_pattern: str | None = None,
    check_times: bool = False,
) -> DataFrame:
    """Convert string and nanosecond timestamps to ``timestamp`` if timezone-aware, otherwise ``timestamp_ntz``.

    Strings are parsed as ISO 8601 unless a Spark datetime ``time_pattern`` is given. A malformed value fails the
    first job that evaluates it. ``check_times`` validates eagerly instead, at the cost of scanning the column.
    """
    for name, dtype in df.dtypes:
        if schema.types.get(name) != "timestamp_ntz":
            continue
        if dtype == "bigint":
            df = df.withColumn(name, _parse_nanosecond_timestamp(df, name))
        elif dtype == "string":
            df = df.withColumn(name, _parse_string_timestamp(df, name, time_pattern))
            if check_times:
                df.select(name).write.format("noop").mode("append").save()
    return df


def read_table(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    time_pattern: str | None = None,
    check_times: bool = False,
) -> DataFrame:
    """Read an input table and apply :func:`convert_timestamp_columns`. Extra columns are preserved."""
    return convert_timestamp_columns(
        scan_parquet(spark, path, schema), schema, time_pattern, check_times
    )


class Tables:
    """Lazily loaded input tables from a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, schema: TableSchema) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, schema), schema)

    @cached_property
    def executions(self) -> DataFrame:
        """One row per booked fill."""
        return self._read(schemas.EXECUTIONS)

    @cached_property
    def marketdata(self) -> DataFrame:
        """One row per top-of-book quote."""
        return self._read(schemas.MARKETDATA)

    @cached_property
    def executions_week3(self) -> DataFrame:
        """Fills for the week after ``executions``."""
        return self._read(schemas.EXECUTIONS_WEEK3)

    @cached_property
    def marketdata_week3(self) -> DataFrame:
        """Quotes for the week after ``marketdata``."""
        return self._read(schemas.MARKETDATA_WEEK3)

    @cached_property
    def refdata(self) -> DataFrame:
        """One row per listing of an instrument on a venue."""
        return self._read(schemas.REFDATA)

    @cached_property
    def execution_feed(self) -> DataFrame:
        """One row per raw fill message from a venue."""
        return self._read(schemas.EXECUTION_FEED)

    @cached_property
    def trade_corrections(self) -> DataFrame:
        """One row per amendment or cancellation received."""
        return self._read(schemas.TRADE_CORRECTIONS)

    @cached_property
    def parent_orders(self) -> DataFrame:
        """One row per parent order."""
        return self._read(schemas.PARENT_ORDERS)

    @cached_property
    def fx_rates(self) -> DataFrame:
        """One row per published daily exchange rate to EUR."""
        return self._read(schemas.FX_RATES)

    @property
    def report_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Executions, market data and reference data, in the argument order most jobs expect."""
        return self.executions, self.marketdata, self.refdata
