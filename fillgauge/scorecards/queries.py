"""Entry points that run the scorecards on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fillgauge.plans.scoring import score_trades
from fillgauge.scorecards import accounts, instruments, money, positions, venues
from fillgauge.sources.tables import Tables


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_trades(*Tables(spark, data_dir).report_inputs)


def venue_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and size-weighted slippage and the price improvement rate per venue, day and side."""
    return venues.build_daily_scorecard(_scores(spark, data_dir))


def slippage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each venue's trades priced outside, at or inside the quoted spread."""
    return venues.compute_spread_band_shares(_scores(spark, data_dir))


def worst_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten worst executions per venue and day."""
    return venues.worst_trades(_scores(spark, data_dir))


def intraday_slippage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trading activity and median slippage by venue and time of day."""
    return venues.build_intraday_profile(_scores(spark, data_dir))


def slippage_by_size_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slippage by venue and per-instrument size decile, to show whether larger fills get worse prices."""
    return venues.summarize_by_size_decile(_scores(spark, data_dir))


def slippage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact slippage percentiles per instrument and venue."""
    return instruments.compute_slippage_percentiles(_scores(spark, data_dir))


def slippage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose slippage is an outlier for their instrument and venue."""
    return instruments.find_slippage_outliers(_scores(spark, data_dir))


def rolling_slippage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily slippage with the trailing week for each instrument and venue."""
    return instruments.compute_rolling_trend(_scores(spark, data_dir))


def account_slippage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slippage per account and strategy, with subtotals for each and a grand total."""
    tables = Tables(spark, data_dir)
    return accounts.slippage_rollup(
        score_trades(*tables.report_inputs), tables.parent_orders
    )


def top_venues_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's five most used venues and their shares, for best-execution disclosure."""
    tables = Tables(spark, data_dir)
    return accounts.top_venues(tables.executions, tables.parent_orders)


def spread_cost_in_euros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded value and cost relative to the mid price, in euros, per venue and day."""
    tables = Tables(spark, data_dir)
    return money.compute_spread_cost(
        score_trades(*tables.report_inputs), tables.refdata, tables.fx_rates
    )


def daily_position_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day position and P&L per account, instrument and trading day."""
    tables = Tables(spark, data_dir)
    return positions.compute_daily_positions(
        *tables.report_inputs, tables.parent_orders
    )
