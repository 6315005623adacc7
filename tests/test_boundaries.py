"""Boundary-condition tests for scorecards and benchmarks on small synthetic inputs, with hand-computed results."""

from datetime import date

import pytest

from fillgauge.catalog import get_all_queries
from fillgauge.sources import schemas
from tests.awkward_tables import write_table
from tests.support import make_timestamp, collect_sorted_rows
from tests.worked_example import OPEN

LISTINGS = [
    (1, "AAA", "EUR", "TA", "XA"),
    (2, "AAA", "EUR", "TA", "XB"),
    (3, "CCC", "CHF", "TC", "XC"),
]
VENUES = {listing: venue for listing, *_, venue in LISTINGS}


def make_trade(
    trade_id,
    time_of_day,
    quantity,
    price,
    day=2,
    phase=OPEN,
    isin="AAA",
    venue="XA",
    order_id=None,
):
    return (
        trade_id,
        isin,
        venue,
        make_timestamp(time_of_day, f"2024-01-{day:02}"),
        phase,
        quantity,
        price,
        order_id,
    )


def quote(time_of_day, bid, ask, day=2, listing=1):
    return (
        listing,
        VENUES[listing],
        make_timestamp(time_of_day, f"2024-01-{day:02}"),
        OPEN,
        bid,
        ask,
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, trades, quotes, orders=(), rates=()):
        table_schemas = (
            schemas.EXECUTIONS,
            schemas.MARKETDATA,
            schemas.REFDATA,
            schemas.PARENT_ORDERS,
            schemas.FX_RATES,
        )
        for schema, rows in zip(
            table_schemas, (trades, quotes, LISTINGS, orders, rates)
        ):
            write_table(tmp_path, schema, list(rows))
        return get_all_queries()[name](spark, str(tmp_path))

    return run_query


def test_slippage_bands_include_boundaries_and_are_mirrored_for_sells(run):
    fills = [
        (1, 12.5),
        (1, 12.0),
        (-1, 10.0),
        (1, 11.999),
        (1, 10.001),
        (1, 10.0),
        (-1, 12.001),
    ]
    trades = [
        make_trade(trade_id, "09:00:00", *fill) for trade_id, fill in enumerate(fills)
    ]
    trades += [
        make_trade(7, "09:00:05", 1, 11.0),
        make_trade(8, "09:00:07", 1, 11.0),
        make_trade(9, "09:00:09", 1, 11.0),
    ]
    quotes = [
        quote("09:00:00", 10.0, 12.0),
        quote("09:00:05", 12.0, 10.0),
        quote("09:00:07", 11.0, 11.0),
    ]
    assert collect_sorted_rows(
        run("slippage_bands", trades, quotes), "band", "num_trades", "share"
    ) == [
        ("at_own_side", 1, 0.1),
        ("at_quote", 2, 0.2),
        ("beyond_own_side", 1, 0.1),
        ("crossed", 1, 0.1),
        ("inside_spread", 2, 0.2),
        ("unscored", 2, 0.2),
        ("worse_than_quote", 1, 0.1),
    ]


def test_scorecard_weights_by_size_and_derives_date_from_unrounded_timestamp(run):
    trades = [
        make_trade(1, "23:59:59.9", 300, 12.0),
        make_trade(2, "23:59:59.9", 100, 10.0),
        make_trade(3, "23:59:59.9", None, 11.0),
    ]
    trades += [make_trade(4, "12:00:00", 5, 11.0), make_trade(5, "12:00:00", -5, 11.0)]
    assert collect_sorted_rows(
        run("venue_daily_scorecard", trades, [quote("00:00:00", 10.0, 12.0, day=3)])
    ) == [
        ("XA", date(2024, 1, 2), 1, 4, 3, 0.5, 0.25, 2 / 3),
        ("XA", date(2024, 1, 2), 2, 1, 0, None, None, None),
    ]


def test_rolling_window_spans_seven_calendar_days_and_averages_over_trades(run):
    fills = [(2, 10.0), (2, 10.0), (2, 10.0), (8, 12.0), (9, 11.0)]
    trades = [
        make_trade(trade_id, "09:00:00", 1, price, day)
        for trade_id, (day, price) in enumerate(fills)
    ]
    trend = run(
        "rolling_slippage_trend",
        trades,
        [quote("09:00:00", 10.0, 12.0, day) for day in (2, 8, 9)],
    )
    assert [
        row[1:] for row in collect_sorted_rows(trend, "date", "week_mean", "day_change")
    ] == [(1, None), (0.75, -1), (0.25, 0.5)]


def test_euro_cost_uses_fx_rate_as_of_trade_date_and_breaks_ties_by_highest_rate(run):
    trades = [
        make_trade(day, "09:00:00", -10, 10.5, day, isin="CCC", venue="XC")
        for day in (2, 4)
    ]
    quotes = [quote("09:00:00", 10.0, 12.0, day, listing=3) for day in (2, 4)]
    rates = [
        ("CHF", date(2024, 1, day), rate)
        for day, rate in [(3, 1.5), (3, 2.0), (4, None), (5, 9.0)]
    ]
    costs = run("spread_cost_in_euros", trades, quotes, rates=rates)
    assert collect_sorted_rows(costs, "num_unconverted", "value_eur", "cost_eur") == [
        (0, 210, 10),
        (1, 0, 0),
    ]


def test_prevailing_quote_is_valid_for_exactly_one_minute_from_its_timestamp(run):
    trade_times = ["09:04:29.999999", "09:04:30", "09:05:30", "09:05:30.000001"]
    quotes = [
        quote("09:04:30", 10.0, 14.0),
        quote("09:04:30", 10.0, 12.0),
        quote("09:04:30", 9.0, 11.0),
    ]
    scored = run(
        "prevailing_quote_slippage",
        [make_trade(*id_and_time, 1, 11.5) for id_and_time in enumerate(trade_times)],
        quotes,
    )
    assert collect_sorted_rows(scored, "trade_id", "slippage") == [
        (0, None),
        (1, 0.25),
        (2, 0.25),
        (3, None),
    ]


def test_markouts_include_quote_at_horizon_and_are_positive_for_sells_when_price_falls(
    run,
):
    mids = {
        "08:59:00": 100,
        "09:00:01.000001": 99,
        "09:01:00": 98,
        "09:05:00": 101,
        "09:05:00.000001": 50,
    }
    quotes = [
        quote(time_of_day, mid - 0.5, mid + 0.5) for time_of_day, mid in mids.items()
    ]
    markouts = run("trade_markouts", [make_trade(1, "09:00:00", -1, 100.0)], quotes)
    assert collect_sorted_rows(
        markouts, "markout_1s", "markout_5s", "markout_60s", "markout_300s"
    ) == [(0, 100, 200, -100)]


def test_quote_range_window_bounds_are_inclusive(run):
    quotes_in_window = [
        quote("09:00:00", 10.0, 11.0),
        quote("09:00:05", 10.5, 11.0),
        quote("09:00:10", 10.5, 12.0),
    ]
    quotes_outside_window = [
        quote("08:59:59.999999", 1.0, 2.0),
        quote("09:00:10.000001", 98.0, 99.0),
    ]
    trades = [make_trade(1, "09:00:05", 1, 12.0), make_trade(2, "09:00:05", 1, 12.01)]
    ranges = run(
        "quote_range_around_trades", trades, quotes_in_window + quotes_outside_window
    )
    assert [row[4:] for row in collect_sorted_rows(ranges)] == [
        (2, 1, 10, 12, False),
        (2, 1, 10, 12, True),
    ]


def test_trade_through_requires_strictly_better_quote_on_another_venue_at_most_one_second_old(
    run,
):
    quotes = [quote("09:00:59.5", 10.0, 11.0, listing=2), quote("09:01:00", 20.0, 20.0)]
    trades = [
        make_trade(1, "09:01:00.5", 4, 11.5),
        make_trade(2, "09:01:00.500001", 4, 11.5),
    ]
    trades += [make_trade(3, "09:01:00", 4, 11.0), make_trade(4, "09:01:00", -3, 9.0)]
    trade_throughs = run("trade_throughs", trades, quotes)
    assert collect_sorted_rows(
        trade_throughs, "trade_id", "better_venue", "missed_amount"
    ) == [(1, "XB", 2), (4, "XB", 3)]


def test_closing_auction_deviation_uses_last_same_day_mid_as_of_first_fill(run):
    fills = [
        ("17:35:00", 1, 104.0, 2),
        ("17:36:00", -3, 100.0, 2),
        ("17:35:00", 1, 100.0, 3),
    ]
    trades = [
        make_trade(trade_id, *fill, phase="CLOSING_AUCTION")
        for trade_id, fill in enumerate(fills)
    ]
    quotes = [
        quote("17:00:00", 89.0, 91.0),
        quote("17:35:00", 99.0, 101.0),
        quote("17:35:00.000001", 49.0, 51.0),
    ]
    deviations = run("closing_auction_deviation", trades, quotes)
    assert [row[3:] for row in collect_sorted_rows(deviations)] == [
        (4, 101, 100, 100),
        (1, 100, None, None),
    ]


def test_positions_carry_forward_at_last_known_mid_on_days_without_trades(run):
    orders = [(7, None, 70, "SWEEP", "AAA", "XA", make_timestamp("08:00:00"), 10)]
    trades = [
        make_trade(1, "09:00:00", 10, 100.0, 2, order_id=7),
        make_trade(2, "09:00:00", -10, 104.0, 8, order_id=7),
    ]
    trades += [
        make_trade(day, "09:00:00", quantity, price, day, isin="CCC")
        for day, quantity, price in [(3, 2, 5.0), (5, -2, 6.0)]
    ]
    quotes = [
        quote("17:00:00", 100.0, 102.0, day=2),
        quote("17:00:00", 96.0, 98.0, day=4, listing=2),
    ]
    positions = run("daily_position_pnl", trades, quotes, orders)
    assert [
        (account, day.day, *metrics)
        for account, _, day, *metrics in collect_sorted_rows(positions)
    ] == [
        (None, 3, 2, -10, None, None, None),
        (None, 5, 0, 2, None, 2, None),
        (None, 8, 0, 2, None, 2, 0),
        (70, 2, 10, -1000, 101, 10, 10),
        (70, 3, 10, -1000, 101, 10, 0),
        (70, 5, 10, -1000, 97, -30, -40),
        (70, 8, 0, 40, 97, 40, 70),
    ]
