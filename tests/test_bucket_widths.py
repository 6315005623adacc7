"""Test that bucket width sensitivity aggregates only buckets containing trades, without dropping their quotes."""

from datetime import timedelta
from math import nan

import pytest

from fillgauge import Tables
from fillgauge.benchmarks.timing import BUCKET_WIDTHS_MS, bucket_width_sensitivity
from fillgauge.definitions import load_definition
from fillgauge.functions.times import MICROSECOND, MILLISECOND, MINUTE
from fillgauge.operators.joins import hint_hash_join_if_small, lookup_join
from fillgauge.session import scoped_settings
from fillgauge.sources.schemas import EXECUTIONS, MARKETDATA, REFDATA
from tests.awkward_tables import write_table
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_timestamp,
    get_final_plan,
    recorded_tasks,
    run_sql,
)
from tests.worked_example import OPEN

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
QUERY_NAME = "bucket_width_sensitivity"


def make_report_inputs(spark, data_dir, trades, quotes):
    write_table(data_dir, EXECUTIONS, trades)
    write_table(data_dir, MARKETDATA, quotes)
    write_table(
        data_dir,
        REFDATA,
        [(1, "AAA"), (1, "AAA"), (1, "BBB"), (None, "CCC"), (2, None)],
    )
    return Tables(spark, str(data_dir)).report_inputs


def test_buckets_without_a_trade_are_not_aggregated(spark, tmp_path):
    quotes = [
        (1, "XA", make_timestamp("09:00") + i * 200 * MILLISECOND, OPEN, 10.0, 11.0)
        for i in range(30_000)
    ]
    trades = [
        (1, isin, "XA", make_timestamp("09:00") + i * MINUTE, OPEN, 1, 10.5)
        for i in range(100)
        for isin in ("AAA", "BBB")
    ]
    tables = make_report_inputs(spark, tmp_path, trades, quotes)
    with scoped_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}), recorded_tasks(
        spark
    ) as tasks:
        result = bucket_width_sensitivity(*tables).toArrow()
    assert_matches_definition(result, QUERY_NAME, str(tmp_path))
    # Each quote joins to two instruments.
    assert sum(task["shuffles"] for task in tasks) < 2 * len(quotes) + 20 * len(trades)


def test_skewed_bucket_is_split_across_tasks(spark, tmp_path):
    num_quotes = 40_000
    timestamp = make_timestamp("09:00")
    quotes = [(None, "XA", timestamp, OPEN, 10.0, 11.0 + i) for i in range(num_quotes)]
    executions, marketdata, refdata = make_report_inputs(
        spark, tmp_path, [(1, "CCC", "XA", timestamp, OPEN, 1, 10.5)], quotes
    )
    skew_join_conf = {
        BROADCAST_THRESHOLD_KEY: "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with scoped_settings(spark, skew_join_conf), recorded_tasks(spark) as tasks:
        result = bucket_width_sensitivity(
            executions, marketdata.repartition(8), refdata
        ).toArrow()
    assert_matches_definition(result, QUERY_NAME, str(tmp_path))
    assert max(task["shuffles"] for task in tasks) < num_quotes / 4


@pytest.mark.parametrize(
    "widths, threshold",
    [(BUCKET_WIDTHS_MS, "-1"), ((5000, 100, 1000), "10m"), ((1000,), "-1")],
)
def test_boundaries_ties_nulls_and_duplicates_match_sql_definition(
    spark, tmp_path, widths, threshold
):
    tie_offsets = [
        sign * milliseconds * MILLISECOND
        for milliseconds in (50, 500, 2500)
        for sign in (-1, 1)
    ]
    offsets = [timedelta(0), -MICROSECOND, MICROSECOND, *tie_offsets]
    boundaries = [
        make_timestamp("00:00:30"),
        make_timestamp("00:03:30"),
        make_timestamp("00:06:02.500"),
        make_timestamp("00:08:07.500"),
    ]
    cases = [
        (boundary, trade_offset, quote_offset)
        for boundary in boundaries
        for trade_offset in offsets
        for quote_offset in offsets
    ]
    trades, quotes = [], []
    for i, (boundary, trade_offset, quote_offset) in enumerate(cases):
        timestamp = boundary + 10 * i * MINUTE
        trades.append((i, "AAA", "XA", timestamp + trade_offset, OPEN, 1, 10.5))
        quotes.append((1, "XA", timestamp + quote_offset, OPEN, 10.0, 11.0 + i))
    for venue in ("XB", None):
        for timestamp in (make_timestamp("09:00"), None):
            trades += [
                (None, isin, venue, timestamp, OPEN, None, 10.5)
                for isin in ("BBB", "BBB", "CCC", None)
            ]
            quotes += [
                (listing, venue, timestamp, OPEN, bid, 11.0)
                for listing in (1, 2, None)
                for bid in (nan, None, 12.0)
            ]
    tables = make_report_inputs(spark, tmp_path, trades, quotes)
    expected = run_sql(load_definition(QUERY_NAME), str(tmp_path))
    width_mask = [width in widths for width in expected["width_ms"].to_pylist()]
    with scoped_settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        assert_same_rows(
            bucket_width_sensitivity(*tables, widths), expected.filter(width_mask)
        )


@pytest.mark.parametrize(
    "threshold, limit, join",
    [
        ("10m", 10**6, "BroadcastHashJoin"),
        ("-1", 10**6, "ShuffledHashJoin"),
        ("-1", 10, "SortMergeJoin"),
    ],
)
def test_lookup_uses_hash_join_only_when_partitions_are_small(
    spark, awkward_dir, threshold, limit, join
):
    tables = Tables(spark, awkward_dir)
    with scoped_settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        assert join in get_final_plan(
            lookup_join(
                tables.executions,
                hint_hash_join_if_small(tables.refdata, limit),
                ["isin"],
            )
        )
