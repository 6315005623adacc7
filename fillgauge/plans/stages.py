"""Standalone queries for each report step, used to trace the lineage of a row or metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fillgauge.functions import numbers
from fillgauge.functions.times import SECOND, round_time
from fillgauge.operators.columns import map_floating_columns
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.plans import book, checks, profile, quotes, report, trades
from fillgauge.scratch import create_scratch_folder
from fillgauge.sources.csv_files import read_csv, write_csv
from fillgauge.sources.schemas import MARKETDATA
from fillgauge.sources.tables import Tables

_QUOTE_COLUMNS = list(MARKETDATA.required)


def _trades(tables: Tables) -> DataFrame:
    return trades.get_keyed_trades(tables.executions)


def _quotes(tables: Tables) -> DataFrame:
    return quotes.get_keyed_quotes(tables.marketdata, tables.refdata)


def _traded_keys(tables: Tables) -> DataFrame:
    return profile.get_traded_keys(trades.filter_by_phase(tables.executions))


def _quoted_keys(tables: Tables) -> DataFrame:
    return quotes.get_quoted_keys(
        quotes.filter_by_market_state(tables.marketdata),
        tables.refdata,
        book.DEFAULT_SERIES_KEY,
    )


def _context(
    tables: Tables, *columns: str, exact_neighbours: bool = False
) -> DataFrame:
    context = book.build_quote_context(
        _trades(tables), _quotes(tables), exact_neighbours=exact_neighbours
    )
    return context.select("isin_venue", "time", *columns)


def _with_context(tables: Tables) -> DataFrame:
    return report.with_quote_context(
        _trades(tables),
        _context(tables, *book.CONTEXT_COLUMNS),
        book.DEFAULT_SERIES_KEY,
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the executions input table."""
    return Tables(spark, data_dir).executions


def count_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trade ids."""
    return profile.execution_totals(Tables(spark, data_dir).executions).select(
        "num_executions"
    )


def count_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct venues."""
    return profile.execution_totals(Tables(spark, data_dir).executions).select(
        "num_venues"
    )


def executions_by_venue_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per venue and date."""
    return profile.venue_day_counts(Tables(spark, data_dir).executions)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade counts per venue and date, sorted in export order."""
    return executions_by_venue_date(spark, data_dir).orderBy(*profile.SUMMARY_ORDER)


def filter_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter executions to the continuous trading phase."""
    return trades.filter_by_phase(Tables(spark, data_dir).executions)


def count_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count executions in the continuous trading phase."""
    return profile.count_phase_executions(Tables(spark, data_dir).executions)


def check_unique_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each phase has unique trade ids, which a run for that phase requires."""
    return checks.uniqueness_by_phase(
        Tables(spark, data_dir).executions.select("phase", "trade_id")
    )


def check_no_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each phase is free of duplicate rows."""
    return checks.uniqueness_by_phase(Tables(spark, data_dir).executions)


def check_time_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges of the trades and the quotes. Raises if their timestamp types differ."""
    tables = Tables(spark, data_dir)
    return checks.time_coverage(tables.executions, tables.marketdata)


def trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each execution's calendar date."""
    return trades.with_date_and_side(Tables(spark, data_dir).executions).select(
        "trade_id", "tradetime", "date"
    )


def trade_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each execution's side: 1 for buy, 2 for sell."""
    return trades.with_date_and_side(Tables(spark, data_dir).executions).select(
        "trade_id", "quantity", "side"
    )


def project_refdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the quote and trade projections of the reference data, so each listing row appears twice."""
    refdata = Tables(spark, data_dir).refdata
    lookups = {
        "quotes": quotes.listing_details(refdata),
        "trades": trades.listing_lookup(refdata),
    }
    return union_by_name(
        *[
            lookup.select(lit(name).alias("lookup"), "*")
            for name, lookup in lookups.items()
        ]
    )


def enrich_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich continuous trades with the ticker and venue of each listing of their instrument."""
    tables = Tables(spark, data_dir)
    return trades.with_listing(
        trades.filter_by_phase(tables.executions), tables.refdata
    )


def instrument_venue_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key used to join each continuous trade to quotes."""
    return _trades(Tables(spark, data_dir)).select(
        "trade_id", "isin", "venue", "isin_venue"
    )


def filter_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter quotes to the continuous trading state."""
    return quotes.filter_by_market_state(Tables(spark, data_dir).marketdata)


def rename_quote_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the price columns of continuous quotes to match the report schema."""
    return filter_market_state(spark, data_dir).withColumnsRenamed(
        quotes.PRICE_COLUMN_RENAMES
    )


def round_to_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each quote's timestamp to the nearest second."""
    rounded_time = round_time("event_timestamp").alias("time")
    return Tables(spark, data_dir).marketdata.select(
        "listing_id", "event_timestamp", rounded_time
    )


def enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich continuous quotes with the instrument, currency and ticker of their listing."""
    tables = Tables(spark, data_dir)
    return quotes.with_listing_details(
        quotes.filter_by_market_state(tables.marketdata).select(*_QUOTE_COLUMNS),
        tables.refdata,
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct traded keys and quoted keys, labelled by source."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        _traded_keys(tables).withColumn("source", lit("executions")),
        _quoted_keys(tables).withColumn("source", lit("marketdata")),
    )


def matched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys present in both trades and quotes."""
    tables = Tables(spark, data_dir)
    return _traded_keys(tables).intersect(_quoted_keys(tables))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-join continuous trades to the quoted keys, giving the trades included in the report."""
    tables = Tables(spark, data_dir)
    return lookup_join(
        _trades(tables), _quoted_keys(tables), book.DEFAULT_SERIES_KEY, "left_semi"
    )


def quotes_with_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-join continuous quotes to the traded keys."""
    tables = Tables(spark, data_dir)
    venue_quotes = quotes.get_venue_quotes(
        quotes.filter_by_market_state(tables.marketdata), tables.refdata
    )
    return lookup_join(
        venue_quotes, _traded_keys(tables), book.DEFAULT_SERIES_KEY, "left_semi"
    ).select(*_QUOTE_COLUMNS, "isin_venue")


def distinct_trade_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trade seconds for each key, with their trade counts."""
    return book.build_probe_seconds(_trades(Tables(spark, data_dir))).filter(
        col("num_trades") > 0
    )


def shift_one_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous and next second to each trade second."""
    neighbours = {
        "second_before": col("time") - lit(SECOND),
        "second_after": col("time") + lit(SECOND),
    }
    return distinct_trade_seconds(spark, data_dir).withColumns(neighbours)


def probe_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (key, second) pairs for which the report looks up quotes."""
    return book.build_probe_seconds(_trades(Tables(spark, data_dir))).drop("num_trades")


def quotes_near_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous quotes in or adjacent to the second of a trade with the same key."""
    tables = Tables(spark, data_dir)
    nearby_quotes = lookup_join(
        _quotes(tables),
        book.build_probe_seconds(_trades(tables)),
        ["time", "isin_venue"],
        "left_semi",
    )
    return nearby_quotes.select(*_QUOTE_COLUMNS, "isin_venue", "time")


def best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes to the highest bid and lowest ask per key and second."""
    return book.best_bid_offer(_quotes(Tables(spark, data_dir)))


def previous_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quoted second around a trade, return the bid and ask of the previous such second."""
    return _context(Tables(spark, data_dir), "best_bid_min_1s", "best_ask_min_1s")


def next_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quoted second around a trade, return the bid and ask of the next such second."""
    return _context(Tables(spark, data_dir), "best_bid_1s", "best_ask_1s")


def exact_neighbour_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quoted second around a trade with the prices exactly one second before and after."""
    return _context(
        Tables(spark, data_dir),
        "best_bid",
        "best_ask",
        *book.NEIGHBOUR_COLUMNS,
        exact_neighbours=True,
    )


def mid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, previous and next mid price for each quoted second around a trade."""
    return _context(Tables(spark, data_dir), *book.MID_COLUMNS)


def attach_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per continuous trade with the quote context for its second, or nulls if unmatched."""
    return _with_context(Tables(spark, data_dir)).select(
        *trades.TRADE_IDENTITY, *book.CONTEXT_COLUMNS
    )


def slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous trade's slippage and its inputs, before any infinities are replaced with null."""
    scored = _with_context(Tables(spark, data_dir))
    return scored.select(
        "trade_id", "side", "price", "best_bid", "best_ask", "slippage"
    )


def null_positive_infinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and +Infinity in the executions with null, as the report does."""
    return map_floating_columns(
        Tables(spark, data_dir).executions, numbers.null_positive_infinity
    )


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report, sorted in export order."""
    return report.sort_report(
        report.execution_quality_report(*Tables(spark, data_dir).report_inputs)
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the executions in the report's CSV format and read them back."""
    path = f"{create_scratch_folder(spark, 'csv')}/executions"
    write_csv(Tables(spark, data_dir).executions, path)
    return read_csv(spark, path)
