"""Market summary queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fillgauge.market import bars, peers, spreads, volatility
from fillgauge.sources.tables import Tables


def quote_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC mid-price bars with the mean spread."""
    return bars.build_minute_bars(Tables(spark, data_dir).marketdata)


def filled_quote_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample quotes to a five-minute grid, forward-filling gaps."""
    return bars.resample_quotes(Tables(spark, data_dir).marketdata)


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's daily quoted spread, weighted by quote duration."""
    return spreads.time_weighted_spread(Tables(spark, data_dir).marketdata)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the spread per venue and day."""
    return spreads.estimate_spread_quantiles(Tables(spark, data_dir).marketdata)


def approx_busiest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's most frequently quoted listings, using approximate counts."""
    return spreads.find_busiest_listings(Tables(spark, data_dir).marketdata)


def realised_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's daily realised volatility from five-minute mid-price returns."""
    return volatility.compute_realised_volatility(Tables(spark, data_dir).marketdata)


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EWMA volatility per listing and bar, without resetting between days."""
    return volatility.compute_ewma_volatility(Tables(spark, data_dir).marketdata)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings with correlated hourly returns."""
    return peers.return_correlations(Tables(spark, data_dir).marketdata)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peer groups of listings connected by strongly correlated returns."""
    return peers.comovement_groups(Tables(spark, data_dir).marketdata)
