"""End-of-day positions and mark-to-market P&L by account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lag,
    last,
    lead,
    size,
    sort_array,
    when,
)

from fillgauge.functions.times import calendar_date
from fillgauge.functions.trading import mid_price
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import lookup_join, union_by_name, with_totals
from fillgauge.plans.quotes import (
    get_latest_quotes,
    filter_valid_quotes,
    with_instrument,
)
from fillgauge.plans.trades import filter_valid_fills
from fillgauge.scratch import materialize

_HOLDING_KEY = ["account_id", "isin"]
_CLOSE_KEY = ["isin", "date"]


def _daily_flows(executions: DataFrame, parent_orders: DataFrame) -> DataFrame:
    """Compute net share and cash flows per holding and trade date. Fills are pre-aggregated before the join."""
    order_flows = (
        filter_not_null(filter_valid_fills(executions), "isin")
        .groupBy("order_id", "isin", calendar_date("tradetime").alias("date"))
        .agg(
            F.sum("quantity").alias("position"),
            F.sum(-col("price") * col("quantity")).alias("cash"),
        )
    )
    flows_with_account = lookup_join(
        order_flows,
        filter_not_null(parent_orders, "order_id").select("order_id", "account_id"),
        ["order_id"],
    )
    return flows_with_account.groupBy(*_HOLDING_KEY, "date").agg(
        *[F.sum(name).alias(name) for name in ("position", "cash")]
    )


def _running_balances(flows: DataFrame) -> DataFrame:
    """Compute running totals per holding, forward-filled across trading days on which it has no fills."""
    date_window = Window.partitionBy(*_HOLDING_KEY).orderBy("date")
    running_totals = {
        name: F.sum(name).over(date_window) for name in ("position", "cash")
    }
    balance_intervals = flows.withColumns(
        {**running_totals, "next_date": lead("date").over(date_window)}
    )
    calendar = flows.agg(sort_array(collect_set("date")).alias("days"))
    start_index, end_index = (
        array_position("days", col(name)).cast("int") for name in ("date", "next_date")
    )
    interval_days = F.slice(
        "days", start_index, coalesce(end_index, size("days") + 1) - start_index
    )
    return with_totals(balance_intervals, calendar).select(
        *_HOLDING_KEY, explode_outer(interval_days).alias("date"), *running_totals
    )


def _closing_mids(
    balances: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Return the latest valid mid as of each instrument and date in ``balances``. Window partitions have at most two rows per day."""
    quotes = with_instrument(filter_valid_quotes(marketdata), refdata).withColumn(
        "date", calendar_date("event_timestamp")
    )
    daily_closes = get_latest_quotes(quotes, _CLOSE_KEY).select(
        *_CLOSE_KEY, mid_price().alias("mid")
    )
    asof_window = Window.partitionBy("isin").orderBy("date")
    combined = union_by_name(daily_closes, balances.select(*_CLOSE_KEY).distinct())
    return (
        combined.withColumn(
            "close_mid", last("mid", ignorenulls=True).over(asof_window)
        )
        .filter("mid is null")
        .drop("mid")
    )


def compute_daily_positions(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    parent_orders: DataFrame,
) -> DataFrame:
    """Compute position and cash per account and instrument for every trading day from the first fill onwards.

    ``total_pnl`` marks the position to ``close_mid``, the instrument's latest valid mid on any venue, with no
    staleness limit. It is null for an open position with no quote to date. ``daily_pnl`` is its change from the
    previous trading day. Fills from all phases are included, and those with unknown orders are grouped under
    a null account. Amounts are in the instrument's local currency.
    """
    balances = _running_balances(
        materialize(_daily_flows(executions, parent_orders), "flows")
    )
    priced_balances = lookup_join(
        balances, _closing_mids(balances, marketdata, refdata), _CLOSE_KEY
    )
    market_value = when(col("position") == 0, 0.0).otherwise(
        col("position") * col("close_mid")
    )
    previous_pnl = lag("total_pnl", default=0.0).over(
        Window.partitionBy(*_HOLDING_KEY).orderBy("date")
    )
    return priced_balances.withColumn(
        "total_pnl", col("cash") + market_value
    ).withColumn("daily_pnl", col("total_pnl") - previous_pnl)
