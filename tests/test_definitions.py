"""Test that queries expressible in SQL return the same results as their SQL definitions."""

from datetime import datetime

import pytest

from fillgauge.catalog import get_all_queries
from fillgauge.definitions import has_definition
from fillgauge.plans import stages
from fillgauge.session import SLICE_SECONDS_CONF, scoped_settings
from fillgauge.sources.schemas import (
    CONTINUOUS_TRADING,
    EXECUTIONS,
    MARKETDATA,
    REFDATA,
)
from tests.awkward_tables import generate_edge_case_rows, write_table
from tests.support import assert_matches_definition

QUERIES = get_all_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]
JOBS = [
    name
    for name in QUERIES_WITH_DEFINITIONS
    if QUERIES[name].__module__ != stages.__name__
]
SLICED_QUERIES = [
    "compact_quote_tape",
    "liquidity_taking_share",
    "market_state_spells",
    "order_twap_benchmark",
    "prevailing_quote_slippage",
    "quote_spikes",
    "time_weighted_spread",
    "trade_throughs",
]
WITH_STORAGE_OR_LOOPS = [
    "apply_trade_corrections",
    "comovement_groups",
    "compact_quote_tape",
    "closing_auction_deviation",
    "daily_position_pnl",
    "daily_report_backfill",
    "execution_quality_export",
    "input_column_profile",
    "load_execution_feed",
    "order_chain_roots",
    "run_statistics",
    "stream_feed_dedup",
    "stream_order_progress",
    "stream_trade_slippage",
    "upsert_feed_trades",
]


@pytest.mark.parametrize(
    "name", ["daily_report_backfill", "return_correlations", "stream_trade_slippage"]
)
def test_handles_dates_outside_pandas_range_and_in_gregorian_cutover_gap(
    spark, tmp_path, name
):
    rows = generate_edge_case_rows()
    for timestamp in (
        datetime(1, 1, 2),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31),
    ):
        rows[EXECUTIONS].append(
            (-timestamp.year, "AAA", "XA", timestamp, CONTINUOUS_TRADING, 1, 10.5)
        )
        rows[MARKETDATA].append((1, "XA", timestamp, CONTINUOUS_TRADING, 10.0, 11.0))
    for schema in (EXECUTIONS, MARKETDATA, REFDATA):
        write_table(tmp_path, schema, rows[schema])
    assert_matches_definition(QUERIES[name](spark, str(tmp_path)), name, str(tmp_path))


@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_slice_width_does_not_change_results(spark, awkward_dir, name):
    with scoped_settings(spark, {SLICE_SECONDS_CONF: "7"}):
        assert_matches_definition(QUERIES[name](spark, awkward_dir), name, awkward_dir)
