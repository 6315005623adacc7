"""Statistical estimation queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fillgauge.estimates import (
    instruments,
    intervals,
    sampling,
    sketches,
    venue_effects,
)
from fillgauge.plans.scoring import ISIN_KEY, score_trades
from fillgauge.scratch import create_scratch_folder
from fillgauge.sources.tables import Tables


def clipped_slippage_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline slippage per instrument and venue, removing outliers by iterative sigma clipping."""
    return instruments.compute_slippage_norms(
        score_trades(*Tables(spark, data_dir).report_inputs)
    )


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the mid-price change on the square root of trade size, per instrument and venue."""
    return instruments.fit_price_impact(*Tables(spark, data_dir).report_inputs)


def adjusted_venue_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each venue's effect on slippage, controlling for instrument mix."""
    return venue_effects.estimate_adjusted_effects(
        score_trades(*Tables(spark, data_dir).report_inputs, ISIN_KEY)
    )


def venue_slippage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each venue's mean slippage, to distinguish real differences from noise."""
    return intervals.bootstrap_venue_intervals(
        score_trades(*Tables(spark, data_dir).report_inputs)
    )


def trade_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to 20 trades per venue and date."""
    return sampling.stratified_sample(Tables(spark, data_dir).executions)


def approx_execution_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct trade, order and instrument counts from stored daily summaries."""
    summary_table = sketches.get_summary_table(
        spark, output_dir or create_scratch_folder(spark, "summaries")
    )
    summary_table.add(
        sketches.build_daily_summaries(Tables(spark, data_dir).executions)
    )
    return sketches.estimate_profile(summary_table.read())
