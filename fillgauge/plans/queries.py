"""Entry points that run the report and related queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fillgauge.plans import backfill, book, checks, profile, quotes, report, trades
from fillgauge.plans.export import export_report
from fillgauge.scratch import create_scratch_folder
from fillgauge.sources.schemas import EXECUTIONS, MARKETDATA, REFDATA
from fillgauge.sources.tables import Tables, table_path


def execution_quality_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full batch job and read back the exported CSV report."""
    paths = [
        table_path(data_dir, schema) for schema in (EXECUTIONS, MARKETDATA, REFDATA)
    ]
    return export_report(
        spark, *paths, output_dir or create_scratch_folder(spark, "export")
    ).report


def execution_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous trades with slippage and the bid, ask and mid at and around the trade second."""
    return report.execution_quality_report(*Tables(spark, data_dir).report_inputs)


def exact_neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with neighbouring prices from exactly one second before and after each trade."""
    return report.execution_quality_report(
        *Tables(spark, data_dir).report_inputs, exact_neighbours=True
    )


def daily_report_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a separate report for each trading date and return the stored rows."""
    table = backfill.daily_report_table(
        spark, output_dir or create_scratch_folder(spark, "backfill")
    )
    backfill.backfill_report(*Tables(spark, data_dir).report_inputs, table)
    return table.read()


def execution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trades, distinct venues, and trades per venue and date across all phases."""
    return profile.profile_executions(Tables(spark, data_dir).executions)


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's counts of trades, venues, continuous trades, and matched and quoted keys."""
    return profile.run_statistics(*Tables(spark, data_dir).report_inputs)


def prepare_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that continuous trades are unique and enrich them with date, side and listing data."""
    tables = Tables(spark, data_dir)
    return trades.prepare_trades(tables.executions, tables.refdata)


def quote_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, previous and next bid, ask and mid for each quoted second around a trade."""
    executions, marketdata, refdata = Tables(spark, data_dir).report_inputs
    return book.build_quote_context(
        trades.get_keyed_trades(executions),
        quotes.get_keyed_quotes(marketdata, refdata),
    )


def repeated_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade ids in the booked executions or the raw feed that would fail the uniqueness check."""
    tables = Tables(spark, data_dir)
    return checks.find_duplicate_ids_by_source(tables.executions, tables.execution_feed)


def repeated_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions that were booked more than once with identical values."""
    return checks.find_duplicate_rows(Tables(spark, data_dir).executions)
