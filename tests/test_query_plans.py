"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fillgauge import Tables
from fillgauge.audits.market_states import state_spells
from fillgauge.audits.tape_faults import spikes
from fillgauge.catalog import get_all_queries
from fillgauge.functions.times import SECOND
from fillgauge.loads.tape import compact_tape
from fillgauge.market.spreads import time_weighted_spread
from fillgauge.operators.graphs import find_roots
from fillgauge.operators.joins import (
    SALT,
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
)
from fillgauge.plans.backfill import filter_by_dates
from fillgauge.plans.scoring import score_trades, build_per_second_book
from fillgauge.session import ROWS_PER_TASK_CONF, scoped_settings
from fillgauge.sources.schemas import CLOSING_AUCTION, EXECUTIONS, MARKETDATA, REFDATA
from fillgauge.streaming.book import create_minute_table
from fillgauge.streaming.pruning import build_minute_filter, with_date_and_minute
from tests.awkward_tables import generate_edge_case_rows, write_table
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_timestamp,
    get_final_plan,
    make_df,
    recorded_tasks,
)
from tests.worked_example import OPEN

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, awkward_dir):
    with scoped_settings(spark, NO_BROADCAST_CONF):
        yield lambda name: get_final_plan(get_all_queries()[name](spark, awkward_dir))


def find_marketdata_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "marketdata.parquet" in line
    ]


def test_report_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("execution_quality_report")
    assert "EqualTo(phase,CONTINUOUS_TRADING)" in plan
    for scan in find_marketdata_scans(plan):
        assert (
            "EqualTo(market_state,CONTINUOUS_TRADING)" in scan
            and "best_bid_size" not in scan
        )


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("execution_quality_report", 2, 11),
        ("prevailing_quote_slippage", 1, 8),
        ("venue_daily_scorecard", 1, 5),
    ],
)
def test_marketdata_scan_and_shuffle_counts_are_bounded(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert (
        len(find_marketdata_scans(plan)) == scans
        and plan.count("- Exchange ") <= shuffles
    )


def test_backfill_date_filter_is_pushed_down(spark, awkward_dir):
    quotes = filter_by_dates(
        Tables(spark, awkward_dir).marketdata,
        "event_timestamp",
        [date(2024, 3, 5), date(2024, 3, 7)],
    )
    with scoped_settings(spark, NO_BROADCAST_CONF):
        (scan,) = find_marketdata_scans(get_final_plan(quotes))
    assert (
        "GreaterThanOrEqual(event_timestamp,2024-03-05" in scan
        and "LessThan(event_timestamp,2024-03-08" in scan
    )


def test_micro_batch_prunes_date_partitions_and_pushes_down_minute_filter(
    spark, tmp_path
):
    df = make_df(
        spark,
        "id bigint, time timestamp_ntz",
        [(1, make_timestamp("09:00")), (2, make_timestamp("09:00", "2024-01-03"))],
    )
    batch = with_date_and_minute(df, "time")
    table = create_minute_table(spark, str(tmp_path), ["id"])
    for _ in range(2):
        table.add(batch)
    with scoped_settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(table.read(build_minute_filter(batch.filter("id = 1"))))
    assert (
        len(re.findall(r"PartitionFilters: \[[^]]*<= 2024-01-02", plan))
        == plan.count("FileScan")
        == 2
    )
    assert plan.count("LessThanOrEqual(minute,") == 2


@pytest.mark.parametrize(
    "name", ["execution_quality_report", "prevailing_quote_slippage", "order_shortfall"]
)
def test_quotes_for_untraded_instruments_are_not_shuffled(
    spark, awkward_dir, tmp_path, name
):
    rows = generate_edge_case_rows()
    rows[REFDATA].append((99, "UNTRADED", "EUR", "TU", "XA"))
    rows[MARKETDATA] += [
        (99, "XA", make_timestamp("00:00") + second * SECOND, OPEN, 1.0, 2.0)
        for second in range(80_000)
    ]
    for schema in rows:
        write_table(tmp_path, schema, rows[schema])
    with scoped_settings(spark, NO_BROADCAST_CONF), recorded_tasks(spark) as tasks:
        get_all_queries()[name](spark, str(tmp_path)).toArrow()
    assert sum(task["shuffles"] for task in tasks) < 40_000


def test_only_traded_seconds_of_the_book_are_shuffled_twice(spark, sample_dir):
    executions, marketdata, refdata = Tables(spark, sample_dir).report_inputs
    with scoped_settings(spark, NO_BROADCAST_CONF), recorded_tasks(spark) as tasks:
        score_trades(executions, marketdata, refdata).toArrow()
    assert (
        sum(task["shuffles"] for task in tasks)
        < build_per_second_book(marketdata, refdata).count() + 3 * executions.count()
    )


@pytest.mark.parametrize(
    "name", ["quote_evidence_extract", "closing_auction_deviation"]
)
def test_quotes_skewed_on_one_timestamp_are_split_across_tasks(spark, tmp_path, name):
    rows = generate_edge_case_rows()
    num_duplicates = 60_000
    time = make_timestamp("10:00", "2024-03-05")
    rows[MARKETDATA] += [(1, "XA", time, OPEN, 10.0, 11.0)] * num_duplicates
    rows[EXECUTIONS] += [
        (-1, "AAA", "XA", time, phase, 1, 10.5) for phase in (OPEN, CLOSING_AUCTION)
    ]
    for schema in rows:
        write_table(tmp_path, schema, rows[schema])
    settings = NO_BROADCAST_CONF | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with scoped_settings(spark, settings), recorded_tasks(spark) as tasks:
        result = get_all_queries()[name](spark, str(tmp_path)).toArrow()
    assert_matches_definition(result, name, str(tmp_path))
    assert (
        sum(task["shuffles"] for task in tasks)
        > num_duplicates
        > 2 * max(task["shuffles"] for task in tasks)
    )


@pytest.mark.parametrize(
    "name", ["quote_evidence_extract", "closing_auction_deviation"]
)
def test_task_size_is_bounded_when_joining_large_marketdata(spark, tmp_path, name):
    rows = generate_edge_case_rows()
    rows[MARKETDATA] += [
        (1, "XA", make_timestamp("00:00") + step * SECOND, OPEN, 1.0, 2.0 + step)
        for step in range(80_000)
    ]
    rows[EXECUTIONS] += [
        (-1, "AAA", "XA", make_timestamp("22:00"), phase, 1, 10.5)
        for phase in (OPEN, CLOSING_AUCTION)
    ]
    for schema in rows:
        write_table(tmp_path, schema, rows[schema])
    with scoped_settings(
        spark, NO_BROADCAST_CONF | {ROWS_PER_TASK_CONF: "2000"}
    ), recorded_tasks(spark) as tasks:
        result = get_all_queries()[name](spark, str(tmp_path)).toArrow()
    assert_matches_definition(result, name, str(tmp_path))
    assert max(task["shuffles"] for task in tasks) < 10_000


def test_salted_join_matches_unsalted_join_on_null_and_duplicate_keys(spark):
    df = make_df(
        spark,
        "key string, value bigint",
        [(key, value) for key in (None, "", "a") for value in range(500)],
    )
    lookup = make_df(
        spark, "key string, label bigint", [(None, 1), ("a", 2), ("a", 3), ("b", 4)]
    )
    with scoped_settings(spark, NO_BROADCAST_CONF):
        salted = salted_lookup_join(df, lookup, ["key"])
        assert_same_rows(salted.drop(SALT), lookup_join(df, lookup, ["key"], "inner"))


def test_null_parents_do_not_cause_skew(spark):
    edges = spark.range(20_000).select(
        col("id").alias("node"), when(col("id") == 1, 0).alias("parent")
    )
    settings = NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    with scoped_settings(spark, settings), recorded_tasks(spark) as tasks:
        assert find_roots(edges).filter("depth = 0").count() == 19_999
    assert max(task["shuffles"] for task in tasks) < 10_000


@pytest.mark.parametrize(
    "name",
    [
        "clock_offset_scan",
        "execution_quality_report",
        "order_shortfall",
        "prevailing_quote_slippage",
        "quote_range_around_trades",
        "quote_spikes",
        "spread_decomposition",
        "time_weighted_spread",
        "trade_markouts",
        "trade_throughs",
    ],
)
def test_plan_scans_prices_once_and_avoids_unscalable_operators(plan_of, name):
    plan = plan_of(name)
    assert sum("best_bid_price" in scan for scan in find_marketdata_scans(plan)) == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)


@pytest.mark.parametrize("job", [compact_tape, state_spells])
def test_runs_are_merged_without_rescanning_marketdata(spark, awkward_dir, job):
    with scoped_settings(spark, NO_BROADCAST_CONF):
        assert (
            find_marketdata_scans(
                get_final_plan(job(Tables(spark, awkward_dir).marketdata))
            )
            == []
        )


@pytest.mark.parametrize("job", [spikes, time_weighted_spread])
def test_slice_shuffle_is_reused_for_interior_and_boundary_rows(
    spark, awkward_dir, job
):
    plan = get_final_plan(job(Tables(spark, awkward_dir).marketdata))
    assert (
        len(
            re.findall(r"- Exchange hashpartitioning\(_slice.*REPARTITION_BY_COL", plan)
        )
        == 1
    )


@pytest.mark.parametrize("name", ["worst_trades", "trade_review_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_hot_key_is_split_even_when_the_lookup_is_an_aggregate(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    totals = df.groupBy("key").agg(F.sum("id").alias("total"))
    with scoped_settings(spark, NO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in get_final_plan(lookup_join(df, totals, ["key"]))


def test_listings_are_broadcast_only_below_the_size_limit(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    with scoped_settings(spark, NO_BROADCAST_CONF):
        under_limit_plan, over_limit_plan = (
            get_final_plan(
                lookup_join(
                    tables.executions,
                    broadcast_if_small(tables.refdata, limit),
                    ["isin"],
                )
            )
            for limit in (10**6, 10)
        )
    assert (
        "BroadcastHashJoin" in under_limit_plan and "Broadcast" not in over_limit_plan
    )
