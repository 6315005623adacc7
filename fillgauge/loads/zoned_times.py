"""Load trade and quote files, normalising timestamp strings with time zone offsets to UTC."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from fillgauge.errors import SchemaError
from fillgauge.functions.times import to_utc_ntz, round_time, parse_local_date
from fillgauge.operators.joins import union_by_name
from fillgauge.plans.checks import require_same_time_type
from fillgauge.sources.published import write_parquet_tables
from fillgauge.sources.schemas import EXECUTIONS, MARKETDATA, TableSchema
from fillgauge.sources.tables import scan_parquet, convert_timestamp_columns

RAW_TIME = "raw_time"
WRITTEN_DATE = "written_date"


@dataclass(frozen=True)
class ZonedLoadResult:
    """The two output tables, each with all source columns plus ``raw_time`` and ``written_date``."""

    executions: DataFrame
    marketdata: DataFrame

    def times(self) -> DataFrame:
        """Return the raw timestamp, UTC timestamp, nearest second and local date for every row of both tables."""

        def select_times(
            df: DataFrame, schema: TableSchema, id_col: str, time_col: str
        ) -> DataFrame:
            return df.select(
                lit(schema.name).alias("source"),
                col(id_col).alias("id"),
                RAW_TIME,
                col(time_col).alias("utc_time"),
                round_time(time_col).alias("time"),
                col(WRITTEN_DATE).alias("date"),
            )

        return union_by_name(
            select_times(self.executions, EXECUTIONS, "trade_id", "tradetime"),
            select_times(self.marketdata, MARKETDATA, "listing_id", "event_timestamp"),
        )


def _read(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    time_col: str,
    pattern: str | None,
    check_times: bool,
) -> DataFrame:
    df = scan_parquet(spark, path, schema)
    if (actual_type := dict(df.dtypes)[time_col]) != "string":
        raise SchemaError(
            f"{time_col} of {schema.name} must be text, but it is {actual_type}"
        )
    if conflicts := [name for name in (RAW_TIME, WRITTEN_DATE) if name in df.columns]:
        raise SchemaError(
            f"Rename these columns of {schema.name}, which the load adds itself: {', '.join(conflicts)}"
        )
    enriched = df.withColumns(
        {RAW_TIME: col(time_col), WRITTEN_DATE: parse_local_date(time_col, pattern)}
    )
    return convert_timestamp_columns(enriched, schema, pattern, check_times)


def load_zoned_times(
    spark: SparkSession,
    executions_path: str,
    marketdata_path: str,
    output_dir: str,
    *,
    trade_time_pattern: str | None = None,
    quote_time_pattern: str | None = None,
) -> ZonedLoadResult:
    """Publish both inputs to ``output_dir`` in the data directory layout, with times as UTC ``timestamp_ntz``.

    Timestamps are parsed as ISO 8601 unless a Spark datetime pattern is given. If neither input has time zones,
    UTC is assumed. Malformed timestamps, or time zones in only one input, fail the load and leave ``output_dir``
    unchanged. Timestamps are validated during the write, so each input needs only one full scan.
    """

    def read_inputs(check_times: bool) -> tuple[DataFrame, DataFrame]:
        return (
            _read(
                spark,
                executions_path,
                EXECUTIONS,
                "tradetime",
                trade_time_pattern,
                check_times,
            ),
            _read(
                spark,
                marketdata_path,
                MARKETDATA,
                "event_timestamp",
                quote_time_pattern,
                check_times,
            ),
        )

    def convert_to_utc(df: DataFrame, time_col: str) -> DataFrame:
        return (
            df.withColumn(time_col, to_utc_ntz(time_col))
            if (time_col, "timestamp") in df.dtypes
            else df
        )

    executions, marketdata = read_inputs(check_times=False)
    try:
        require_same_time_type(executions, marketdata)
    except SchemaError:
        if not any(
            df.filter(trim(RAW_TIME) != "").isEmpty() for df in (executions, marketdata)
        ):
            # A malformed first timestamp is inferred as having no time zone; if so, raise the parse error instead.
            read_inputs(check_times=True)
            raise

    tables = {
        f"{EXECUTIONS.name}.parquet": convert_to_utc(executions, "tradetime"),
        f"{MARKETDATA.name}.parquet": convert_to_utc(marketdata, "event_timestamp"),
    }
    return ZonedLoadResult(*write_parquet_tables(spark, tables, output_dir))
