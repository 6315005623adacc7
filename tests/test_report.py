from datetime import date, datetime, timezone
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from fillgauge import Tables, execution_quality_report
from fillgauge.errors import DuplicateTradesError, SchemaError
from fillgauge.plans.book import NEIGHBOUR_COLUMNS
from fillgauge.plans.profile import profile_executions, run_statistics
from fillgauge.plans.report import ADDED_COLUMNS, METRIC_COLUMNS
from fillgauge.plans.trades import prepare_trades
from fillgauge.sources import schemas
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_input_df,
    collect_sorted_rows,
)
from tests.worked_example import OPEN, QUOTES, REFDATA, REPORT, TRADES, NO_QUOTE_METRICS


@pytest.fixture
def inputs(spark):
    def build_inputs(trades=TRADES, quotes=QUOTES, refdata=REFDATA):
        tables = (
            (schemas.EXECUTIONS, trades),
            (schemas.MARKETDATA, quotes),
            (schemas.REFDATA, refdata),
        )
        return [make_input_df(spark, schema, rows) for schema, rows in tables]

    return build_inputs


def collect_metrics(report):
    return collect_sorted_rows(report, "trade_id", "side", "time", *METRIC_COLUMNS)


def test_report_matches_worked_example(inputs):
    report = execution_quality_report(*inputs())
    assert report.columns == [*schemas.EXECUTIONS.types, *ADDED_COLUMNS]
    assert collect_metrics(report) == REPORT
    assert collect_sorted_rows(report.filter("trade_id = 13"), "date") == [
        (date(2024, 1, 2),)
    ]


def test_exact_neighbours_nulls_only_non_adjacent_prices(inputs):
    report = execution_quality_report(*inputs(), exact_neighbours=True)
    neighbours = {
        row[0]: row[1:]
        for row in collect_sorted_rows(report, "trade_id", *NEIGHBOUR_COLUMNS)
    }
    assert neighbours.pop(1) == neighbours.pop(2) == (99, 101, 101, 103)
    assert set(neighbours.values()) == {(None,) * 4}


def test_counts_match_worked_example(inputs):
    executions, marketdata, refdata = inputs()
    assert collect_sorted_rows(run_statistics(executions, marketdata, refdata)) == [
        (13, 4, 12, 2, 2)
    ]
    ordered_venue_counts = [
        (row.venue, row.num_trades) for row in profile_executions(executions).collect()
    ]
    assert ordered_venue_counts == [("XA", 9), ("XB", 2), ("XC", 1), ("XOFF", 1)]


def test_custom_phase_and_market_state(inputs):
    quotes = [(1, "XA", make_timestamp("09:00:06"), "AUCTION", 50.0, 52.0), *QUOTES]
    report = execution_quality_report(
        *inputs(quotes=quotes), phase="AUCTION", market_state="AUCTION"
    )
    assert collect_sorted_rows(report, "trade_id", "slippage") == [(11, 0.75)]


def test_second_listing_for_isin_duplicates_trades(inputs):
    report = execution_quality_report(
        *inputs(refdata=[*REFDATA, (4, "AAA", "EUR", "TA2", "XB")])
    )
    assert [row[0] for row in collect_metrics(report)] == sorted(
        [*range(1, 8)] * 2 + [8, 13]
    )


def test_nan_prices_are_ignored(inputs):
    quotes = [*QUOTES, (1, "XA", make_timestamp("09:00:02"), OPEN, nan, nan)]
    assert collect_metrics(execution_quality_report(*inputs(quotes=quotes))) == REPORT


def test_trades_with_null_timestamp_or_infinite_price_are_not_scored(inputs):
    trades = [
        (1, "AAA", "XA", None, OPEN, 10, 101.5),
        (2, "AAA", "XA", make_timestamp("09:00:02"), OPEN, -5, inf),
    ]
    report = execution_quality_report(*inputs(trades))
    assert collect_sorted_rows(report, "trade_id", "price", "best_bid", "slippage") == [
        (1, 101.5, None, None),
        (2, None, 100, None),
    ]


@pytest.mark.parametrize("quote_time", [make_timestamp("12:00:00"), None])
def test_trades_are_retained_when_quotes_match_on_key_but_not_time(inputs, quote_time):
    report = execution_quality_report(
        *inputs(quotes=[(2, "XB", quote_time, OPEN, 10.0, 11.0)])
    )
    assert collect_sorted_rows(report, "trade_id", *METRIC_COLUMNS) == [
        (8, *NO_QUOTE_METRICS),
        (13, *NO_QUOTE_METRICS),
    ]


def test_report_is_empty_when_no_join_keys_match(inputs):
    report = execution_quality_report(
        *inputs(quotes=[(1, "ELSEWHERE", make_timestamp("09:00:02"), OPEN, 1.0, 2.0)])
    )
    assert collect_metrics(report) == []


def test_extra_columns_pass_through_or_are_ignored(inputs):
    executions, marketdata, refdata = inputs()
    extra_trade_columns = {
        "desk.name": lit("cash"),
        "fee.bps": lit(inf),
        "offset": lit(3),
    }
    extra_quote_columns = {"isin": lit("WRONG"), "offset": lit(0), "time": lit("noon")}
    report = execution_quality_report(
        executions.withColumns(extra_trade_columns),
        marketdata.withColumns(extra_quote_columns),
        refdata,
    )
    assert collect_metrics(report) == REPORT
    assert set(collect_sorted_rows(report, "`desk.name`", "`fee.bps`", "offset")) == {
        ("cash", None, 3)
    }


@pytest.mark.parametrize("name", [*ADDED_COLUMNS, "SIDE"])
def test_report_rejects_conflicting_execution_column(inputs, name):
    executions, marketdata, refdata = inputs()
    with pytest.raises(SchemaError, match=name):
        execution_quality_report(
            executions.withColumn(name, lit(1)), marketdata, refdata
        )


@pytest.mark.parametrize("name", ["date", "side", "primary_ticker"])
def test_prepare_trades_rejects_conflicting_execution_column(inputs, name):
    executions, _, refdata = inputs()
    with pytest.raises(SchemaError, match=name):
        prepare_trades(executions.withColumn(name, lit(1)), refdata)


def test_report_rejects_mismatched_timestamp_types(inputs):
    executions, marketdata, refdata = inputs()
    tz_aware_executions = executions.withColumn(
        "tradetime", col("tradetime").cast("timestamp")
    )
    with pytest.raises(SchemaError, match="Trade times are timestamp but"):
        execution_quality_report(tz_aware_executions, marketdata, refdata)


def test_tz_aware_timestamps_disambiguate_repeated_dst_hour(inputs):
    def make_berlin_dst_overlap_timestamp(is_second_occurrence):
        first_occurrence = datetime(
            2024, 10, 27, 0, 30, tzinfo=timezone.utc
        ).timestamp()
        return timestamp_seconds(
            when(is_second_occurrence, first_occurrence + 3600).otherwise(
                first_occurrence
            )
        )

    trades = [
        (1, "AAA", "XA", None, OPEN, 1, 10.0),
        (2, "AAA", "XA", None, OPEN, 1, 20.0),
    ]
    executions, marketdata, refdata = inputs(
        trades, [(1, "XA", None, OPEN, bid, bid + 1) for bid in (10.0, 20.0)]
    )
    report = execution_quality_report(
        executions.withColumn(
            "tradetime", make_berlin_dst_overlap_timestamp(col("trade_id") == 2)
        ),
        marketdata.withColumn(
            "event_timestamp",
            make_berlin_dst_overlap_timestamp(col("best_bid_price") == 20),
        ),
        refdata,
    )
    assert collect_sorted_rows(report, "trade_id", "best_bid", "best_bid_1s") == [
        (1, 10, 20),
        (2, 20, None),
    ]


def test_report_does_not_depend_on_row_order_or_partitioning(spark, awkward_dir):
    tables = Tables(spark, awkward_dir).report_inputs
    repartitioned = [table.repartition(5) for table in tables]
    assert_same_rows(
        execution_quality_report(*repartitioned),
        execution_quality_report(*tables),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "extra",
    [TRADES[:1], [(1, *TRADES[1][1:])], [(None, *row[1:]) for row in TRADES[:2]]],
)
def test_prepare_trades_rejects_duplicate_ids(inputs, extra):
    executions, _, refdata = inputs(TRADES + extra)
    with pytest.raises(DuplicateTradesError):
        prepare_trades(executions, refdata)


def test_prepare_trades_allows_single_null_id_and_id_reuse_across_phases(inputs):
    executions, _, refdata = inputs(
        [*TRADES, (None, *TRADES[0][1:]), (1, *TRADES[10][1:])]
    )
    assert prepare_trades(executions, refdata).count() == 13


def test_listing_join_on_isin_is_null_safe(inputs):
    executions, _, refdata = inputs(
        [(1, None, *TRADES[0][2:])], refdata=[(7, None, "EUR", "TN", "XN")]
    )
    assert collect_sorted_rows(
        prepare_trades(executions, refdata), "primary_ticker"
    ) == [("TN",)]
