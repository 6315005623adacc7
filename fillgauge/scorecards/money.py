"""Execution quality in euros."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, last, when

from fillgauge.functions.numbers import is_finite, is_finite_positive, sum_or_zero
from fillgauge.functions.trading import mid_price, turnover
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import broadcast_if_small, lookup_join, union_by_name


def with_euro_rate(amounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``rate``, the latest valid FX rate for ``currency`` on or before ``date``, taking the highest on ties.

    ``amounts`` holds daily totals, so each currency's amounts and rates fit in one window partition.
    """
    valid_rates = fx_rates.filter(is_finite_positive("eur_per_unit")).withColumnRenamed(
        "rate_date", "date"
    )
    is_amount_row = col("eur_per_unit").isNull()
    asof_window = (
        Window.partitionBy("currency")
        .orderBy("date", asc_nulls_last("eur_per_unit"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rate = when(col("currency") == "EUR", 1.0).otherwise(
        last("eur_per_unit", ignorenulls=True).over(asof_window)
    )
    return (
        union_by_name(amounts, valid_rates)
        .withColumn("rate", rate)
        .filter(is_amount_row)
        .select(*amounts.columns, "rate")
    )


def compute_spread_cost(
    trades: DataFrame, refdata: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Compute traded value and cost relative to the mid price, in euros, per venue and date.

    Trades without an FX rate are counted but excluded from the euro totals. Instruments listed in
    multiple currencies use the first in alphabetical order.
    """
    currencies = (
        filter_not_null(refdata, "isin")
        .groupBy("isin")
        .agg(F.min("currency").alias("currency"))
    )
    priced_trades = filter_not_null(trades, "quantity").filter(
        is_finite("price") & is_finite("best_bid") & is_finite("best_ask")
    )
    local_currency_totals = (
        lookup_join(
            priced_trades.drop("currency"), broadcast_if_small(currencies), ["isin"]
        )
        .groupBy("venue", "date", "currency")
        .agg(
            count("*").alias("trades"),
            turnover().alias("value"),
            F.sum(col("quantity") * (col("price") - mid_price())).alias("cost"),
        )
    )
    return (
        with_euro_rate(local_currency_totals, fx_rates)
        .groupBy("venue", "date")
        .agg(
            F.sum("trades").alias("num_trades"),
            sum_or_zero(when(col("rate").isNull(), col("trades"))).alias(
                "num_unconverted"
            ),
            sum_or_zero(col("value") * col("rate")).alias("value_eur"),
            sum_or_zero(col("cost") * col("rate")).alias("cost_eur"),
        )
    )
