"""Liquidity tiers of listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, avg, col, lit, log, log1p

from fillgauge.functions.trading import spread_bps
from fillgauge.models.clustering import with_cluster
from fillgauge.operators.percentiles import exact_percentiles
from fillgauge.plans.quotes import filter_valid_quotes
from fillgauge.scratch import materialize


def _cluster_rank(clustered: DataFrame, metric: Column) -> Column:
    """Return the 1-based rank of ``cluster`` by ascending mean ``metric``. Collects one row per cluster."""
    means = (
        clustered.groupBy("cluster")
        .agg(avg(metric).alias("mean"))
        .select("mean", "cluster")
        .collect()
    )
    sorted_clusters = lit([cluster for _, cluster in sorted(means)]).cast("array<int>")
    return array_position(sorted_clusters, col("cluster")).cast("int")


def assign_liquidity_tiers(
    marketdata: DataFrame, num_tiers: int = 4, min_quotes: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster listings by quote count and median spread. Tier 1 has the tightest spreads."""
    spreads = filter_valid_quotes(marketdata).select(
        "listing_id", spread_bps().alias("spread")
    )
    listings = exact_percentiles(
        spreads,
        ["listing_id"],
        "spread",
        {"median_spread_bps": 0.5},
        counts={"num_quotes": lit(True)},
    )
    features = {"activity": log("num_quotes"), "width": log1p("median_spread_bps")}
    listing_features = materialize(
        listings.filter(col("num_quotes") >= min_quotes).withColumns(features),
        "listings",
    )
    clustered = with_cluster(listing_features, list(features), num_tiers, seed)
    return clustered.select(
        *listings.columns,
        _cluster_rank(clustered, col("median_spread_bps")).alias("tier")
    )
