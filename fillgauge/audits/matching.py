"""Coverage and quality audits for the trade-to-quote join."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from fillgauge.functions.numbers import sum_or_zero
from fillgauge.functions.times import calendar_date
from fillgauge.functions.trading import finite_slippage, instrument_venue_key
from fillgauge.operators.columns import column_named, filter_not_null
from fillgauge.operators.joins import broadcast_if_small, lookup_join, union_by_name
from fillgauge.plans.book import (
    DEFAULT_SERIES_KEY,
    buckets_near_trades,
    apply_adjacent_bucket_window,
)
from fillgauge.plans.quotes import (
    filter_by_market_state,
    get_keyed_quotes,
    get_quoted_keys,
    get_venue_quotes,
)
from fillgauge.plans.scoring import ISIN_VENUE_KEY, build_traded_book, with_book
from fillgauge.plans.trades import filter_by_phase, get_keyed_trades
from fillgauge.sources.schemas import CONTINUOUS_TRADING


def count_match_outcomes(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Count executions per venue, day and outcome: either scored or the first check that prevented scoring."""
    book = build_traded_book(executions, marketdata, refdata).withColumn(
        "has_bucket", lit(True)
    )
    quoted_keys = get_quoted_keys(
        filter_by_market_state(marketdata), refdata, ISIN_VENUE_KEY
    ).withColumn("is_quoted", lit(True))
    listed_isins = (
        filter_not_null(refdata, "isin")
        .select("isin", lit(True).alias("is_listed"))
        .distinct()
    )
    enriched = lookup_join(with_book(executions, book), quoted_keys, ISIN_VENUE_KEY)
    enriched = lookup_join(enriched, broadcast_if_small(listed_isins), ["isin"])
    outcome = (
        when(~col("phase").eqNullSafe(CONTINUOUS_TRADING), "other_phase")
        .when(col("isin").isNull() | col("venue").isNull(), "no_key")
        .when(col("is_listed").isNull(), "unknown_isin")
        .when(col("is_quoted").isNull(), "never_quoted")
        .when(col("tradetime").isNull(), "no_time")
        .when(col("has_bucket").isNull(), "no_quote_in_second")
        .when(finite_slippage().isNull(), "not_scored")
        .otherwise("scored")
    )
    grouped = enriched.groupBy(
        "venue", calendar_date("tradetime").alias("date"), outcome.alias("outcome")
    )
    return grouped.agg(count("*").alias("num_trades"))


def compute_key_coverage(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Count trades and quotes per instrument and venue, and label each pair matched, traded only or quoted only."""
    trades = filter_not_null(filter_by_phase(executions), "isin", "venue")
    quote_counts = (
        filter_by_market_state(marketdata)
        .groupBy("listing_id", "primary_mic")
        .agg(count("*").alias("quotes"))
    )
    combined = union_by_name(
        trades.select(
            instrument_venue_key().alias("isin_venue"), lit(1).alias("trades")
        ),
        get_venue_quotes(quote_counts, refdata).select("isin_venue", "quotes"),
    )
    key_counts = combined.groupBy("isin_venue").agg(
        sum_or_zero("trades").alias("num_trades"),
        sum_or_zero("quotes").alias("num_quotes"),
    )
    coverage = when(col("num_quotes") == 0, "traded_only").when(
        col("num_trades") == 0, "quoted_only"
    )
    return key_counts.withColumn("coverage", coverage.otherwise("matched"))


def count_neighbour_gaps(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Count trades per key whose previous or next "one second" price comes from a bucket over a second away."""

    def build_gap_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "gap_before": (col("time") - lag("time").over(window)).cast("long"),
            "gap_after": (lead("time").over(window) - col("time")).cast("long"),
        }

    def count_trades_with_gap(gap_col: str) -> Column:
        return sum_or_zero(when(col(gap_col) > 1, col("num_trades")))

    buckets = buckets_near_trades(
        get_keyed_trades(executions), get_keyed_quotes(marketdata, refdata)
    )
    traded_buckets = apply_adjacent_bucket_window(
        buckets, DEFAULT_SERIES_KEY, build_gap_columns
    ).filter(col("num_trades") > 0)
    return traded_buckets.groupBy(*DEFAULT_SERIES_KEY).agg(
        F.sum("num_trades").alias("num_trades"),
        count_trades_with_gap("gap_before").alias("num_far_previous"),
        count_trades_with_gap("gap_after").alias("num_far_next"),
        F.max(greatest("gap_before", "gap_after")).alias("max_gap_seconds"),
    )


def compute_lookup_fanout(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Find duplicate ISINs and listing ids in the reference data and measure the join fan-out each one causes."""
    row_struct = struct(*map(column_named, refdata.columns))

    def compute_key_fanout(key: str, fact_df: DataFrame) -> DataFrame:
        listing_counts = refdata.groupBy(key).agg(
            count("*").alias("num_listings"),
            count_distinct(row_struct).alias("num_variants"),
        )
        fact_counts = fact_df.groupBy(key).agg(count("*").alias("num_affected"))
        return lookup_join(
            listing_counts.filter(col("num_listings") > 1), fact_counts, [key]
        ).withColumn("lookup", lit(key))

    duplicate_keys = union_by_name(
        compute_key_fanout("isin", filter_by_phase(executions)),
        compute_key_fanout(
            "id",
            filter_by_market_state(marketdata).select(col("listing_id").alias("id")),
        ),
    )
    return (
        duplicate_keys.select(
            "lookup", "isin", "id", "num_listings", "num_variants", "num_affected"
        )
        .fillna({"num_affected": 0})
        .withColumn("num_extra_rows", col("num_affected") * (col("num_listings") - 1))
    )
