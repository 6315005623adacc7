"""Find listings with correlated returns, to help separate market drift from a trade's market impact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from fillgauge.functions.times import HOUR, time_bucket_index
from fillgauge.market.bars import compute_bar_returns
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.correlation import find_correlated_pairs
from fillgauge.operators.graphs import connected_components
from fillgauge.operators.joins import lookup_join
from fillgauge.scratch import materialize


def _compute_hourly_returns(marketdata: DataFrame) -> DataFrame:
    returns = compute_bar_returns(marketdata, HOUR, within=["listing_id"])
    time_series = returns.select(
        "listing_id", time_bucket_index("bar_start", HOUR), "bar_return"
    ).toDF("series", "time", "value")
    return materialize(time_series, "returns")


def return_correlations(
    marketdata: DataFrame, min_correlation: float = 0.5, min_bars: int = 10
) -> DataFrame:
    """Return listing pairs with correlated hourly mid-price returns, using only hours where both have a return."""
    returns = filter_not_null(_compute_hourly_returns(marketdata), "value")
    pairs = find_correlated_pairs(
        returns, min_common=min_bars, min_correlation=min_correlation
    )
    return pairs.toDF("listing_a", "listing_b", "num_bars", "correlation")


def comovement_groups(
    marketdata: DataFrame, min_correlation: float = 0.8, min_bars: int = 10
) -> DataFrame:
    """Assign each listing with valid quotes to a peer group: its connected component in the correlation graph."""
    bars = _compute_hourly_returns(marketdata)
    returns = filter_not_null(bars, "value")
    edges = find_correlated_pairs(
        returns,
        min_common=min_bars,
        min_correlation=min_correlation,
        connecting_only=True,
    )
    listings = bars.select(col("series").alias("node")).distinct()
    members = listings.join(connected_components(edges), "node", "left").select(
        col("node").alias("listing_id"), coalesce("component", "node").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["group_id"])
