"""Tables derived from the quote tape: prepared quotes, evidence extracts and the compacted tape."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fillgauge.functions.numbers import nan_to_null
from fillgauge.functions.times import calendar_date
from fillgauge.operators.columns import map_floating_columns, filter_not_null
from fillgauge.operators.joins import SALT, salted_lookup_join
from fillgauge.operators.runs import collapse_runs, merge_by_slice
from fillgauge.plans.book import build_probe_seconds
from fillgauge.plans.quotes import get_keyed_quotes, prepare_quotes
from fillgauge.plans.trades import get_keyed_trades
from fillgauge.sources.published import write_parquet

# A change in any of these columns starts a new run in the compacted tape.
RUN_VALUE_COLUMNS = ["primary_mic", "market_state", "best_bid_price", "best_ask_price"]


def store_prepared_quotes(
    marketdata: DataFrame, refdata: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``prepared_quotes`` table, partitioned by date, and return its rows.

    The input is nearly sorted by time, so each split writes to few date partitions and no shuffle is needed.
    """
    with_date = prepare_quotes(marketdata, refdata).withColumn(
        "date", calendar_date("event_timestamp")
    )
    return write_parquet(with_date, f"{output_dir}/prepared_quotes", ["date"]).drop(
        "date"
    )


def select_quote_evidence(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame
) -> DataFrame:
    """Return the raw quotes used for the report's prices: those in a trade's second or an adjacent second."""
    probes = build_probe_seconds(get_keyed_trades(executions))
    matched_quotes = salted_lookup_join(
        get_keyed_quotes(marketdata, refdata), probes, ["time", "isin_venue"]
    )
    # Rebalance by date to avoid small files; the salt keeps hot keys spread across partitions.
    return (
        matched_quotes.withColumn("date", calendar_date("time"))
        .hint("rebalance", "date", SALT)
        .select(
            "isin_venue",
            "time",
            "listing_id",
            "event_timestamp",
            "best_bid_price",
            "best_ask_price",
            (col("num_trades") > 0).alias("in_trade_second"),
        )
    )


def store_quote_evidence(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``quote_evidence`` table, partitioned by date, and return its rows."""
    with_date = select_quote_evidence(executions, marketdata, refdata).withColumn(
        "date", calendar_date("time")
    )
    return write_parquet(with_date, f"{output_dir}/quote_evidence", ["date"]).drop(
        "date"
    )


def compact_tape(marketdata: DataFrame) -> DataFrame:
    """Run-length encode consecutive quotes with the same venue, state and prices, per listing and day."""
    quotes = map_floating_columns(
        filter_not_null(marketdata, "listing_id", "event_timestamp"), nan_to_null
    )
    with_date = quotes.withColumns(
        {"date": calendar_date("event_timestamp"), "weight": lit(1)}
    )
    partition_keys = ["listing_id", "date"]
    deduplicated = merge_by_slice(
        with_date,
        partition_keys,
        "event_timestamp",
        RUN_VALUE_COLUMNS,
        F.sum("weight").alias("weight"),
    )
    runs = collapse_runs(
        deduplicated, partition_keys, "event_timestamp", RUN_VALUE_COLUMNS
    )
    return runs.drop("next_time").withColumnRenamed("weight", "num_quotes")


def store_compact_tape(marketdata: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``compact_tape`` table, partitioned by date, and return its rows.

    Quotes with a null listing ID or timestamp cannot be compacted and are written unchanged to ``quotes_set_aside``.
    """
    quarantined = marketdata.filter(
        col("listing_id").isNull() | col("event_timestamp").isNull()
    )
    write_parquet(quarantined, f"{output_dir}/quotes_set_aside")
    return write_parquet(
        compact_tape(marketdata).hint("rebalance", "date"),
        f"{output_dir}/compact_tape",
        ["date"],
    )
