"""Test that each streaming job's final output matches its definition despite late data and restarts."""

import os

import pytest
from fillgauge.functions.times import MINUTE, SECOND
from fillgauge.session import scoped_settings
from fillgauge.sources.schemas import (
    EXECUTION_FEED,
    EXECUTIONS,
    MARKETDATA,
    PARENT_ORDERS,
    REFDATA,
)
from fillgauge.sources.stored import DELETED_COLUMN, KeyedTable
from fillgauge.streaming import book, bursts, fills, queries, quotes, slippage
from fillgauge.streaming.pruning import covering_ranges
from fillgauge.streaming.runtime import StreamOutput, read_stream
from tests.awkward_tables import generate_edge_case_rows, write_table
from tests.support import (
    assert_matches_definition,
    make_timestamp,
    recorded_tasks,
    collect_sorted_rows,
)
from tests.worked_example import OPEN

# Job name -> (job function, streaming input schemas, static lookup tables).
JOBS = {
    "stream_feed_dedup": (fills.pass_on_distinct_messages, [EXECUTION_FEED], []),
    "stream_latest_quote": (quotes.maintain_latest_quotes, [MARKETDATA], []),
    "stream_order_progress": (
        fills.maintain_order_progress,
        [EXECUTIONS],
        ["parent_orders"],
    ),
    "stream_second_book": (book.maintain_second_book, [MARKETDATA], ["refdata"]),
    "stream_trade_bursts": (bursts.maintain_trade_bursts, [EXECUTIONS], []),
    "stream_trade_slippage": (
        slippage.maintain_trade_scores,
        [EXECUTIONS, MARKETDATA],
        ["refdata"],
    ),
    "stream_venue_day_counts": (fills.maintain_venue_day_counts, [EXECUTIONS], []),
    "stream_wide_spread_alerts": (quotes.maintain_wide_spread_alerts, [MARKETDATA], []),
}


def test_running_query_merges_bursts_when_late_trade_fills_gap(spark, tmp_path):
    def process_batch(filename, *trade_times):
        trades = [
            (1, "AAA", "XA", make_timestamp(time), OPEN, 1, 10.0)
            for time in trade_times
        ]
        write_table(tmp_path / "staged", EXECUTIONS, trades, filename)
        (tmp_path / "in" / filename).hardlink_to(tmp_path / "staged" / filename)
        job.query.processAllAvailable()
        return collect_sorted_rows(job.read(), "start_time", "num_trades")

    (tmp_path / "in").mkdir()
    output = StreamOutput(str(tmp_path / "out"), interval="100 milliseconds")
    job = bursts.maintain_trade_bursts(
        read_stream(spark, str(tmp_path / "in"), EXECUTIONS), output
    )
    try:
        assert process_batch("first.parquet", "09:00:00", "09:01:00") == [
            (make_timestamp("09:00:00"), 1),
            (make_timestamp("09:01:00"), 1),
        ]
        assert process_batch("late.parquet", "09:00:30") == [
            (make_timestamp("09:00:00"), 3)
        ]
    finally:
        job.query.stop()


@pytest.mark.parametrize(
    "name",
    [
        "stream_order_progress",
        "stream_second_book",
        "stream_trade_bursts",
        "stream_trade_slippage",
    ],
)
def test_small_late_batch_avoids_full_day_scan(spark, tmp_path, name):
    def process_batch(filename, events):
        trades = [
            (event_id, f"I{listing_id}", "XA", time, OPEN, 1, 10.5, event_id)
            for event_id, listing_id, time in events
        ]
        write_table(tmp_path / "executions.parquet", EXECUTIONS, trades, filename)
        quote_rows = [
            (listing_id, "XA", time, OPEN, 10.0, 11.0) for _, listing_id, time in events
        ]
        write_table(tmp_path / "marketdata.parquet", MARKETDATA, quote_rows, filename)
        return getattr(queries, name)(spark, str(tmp_path), str(tmp_path / "out"))

    num_listings = 150
    day_events = [
        (
            event_id,
            event_id % num_listings,
            make_timestamp("00:00") + event_id // num_listings * MINUTE,
        )
        for event_id in range(1440 * num_listings)
    ]
    write_table(
        tmp_path,
        REFDATA,
        [
            (listing_id, f"I{listing_id}", "EUR", "T", "XA")
            for listing_id in range(num_listings)
        ],
    )
    for start_id in range(0, len(day_events), 10_000):
        orders = [(order_id,) for order_id in range(start_id, start_id + 10_000)]
        write_table(
            tmp_path / "parent_orders.parquet",
            PARENT_ORDERS,
            orders,
            f"{start_id}.parquet",
        )
    process_batch("day.parquet", day_events)
    late_events = [
        (event_id, listing_id, time + SECOND / 4)
        for event_id, listing_id, time in day_events[900:905]
    ]
    with recorded_tasks(spark) as tasks:
        result_df = process_batch("late.parquet", late_events)
    assert result_df.count() == len(day_events) + 5 * (name == "stream_trade_slippage")
    assert (
        sum(task["files"] for task in tasks) < len(day_events) / 4
        and sum(task["shuffles"] for task in tasks) < 200
    )


@pytest.mark.parametrize("earlier_batches", [0, 1])
def test_streaming_slippage_shuffles_seconds_without_trades_at_most_three_times(
    spark, tmp_path, earlier_batches
):
    def process_batch(day, num_seconds):
        times = [
            make_timestamp("00:00", day) + second * SECOND
            for second in range(num_seconds)
        ]
        quote_rows = [(1, "XA", time, OPEN, 10.0, 12.0) for time in times]
        trades = [(1, "A", "XA", times[0], OPEN, 1, 10.5)]
        write_table(
            tmp_path / "marketdata.parquet", MARKETDATA, quote_rows, f"{day}.parquet"
        )
        write_table(
            tmp_path / "executions.parquet", EXECUTIONS, trades, f"{day}.parquet"
        )
        with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return queries.stream_trade_slippage(
                spark, str(tmp_path), str(tmp_path / "out")
            )

    num_quotes = 20_000
    write_table(tmp_path, REFDATA, [(1, "A")])
    if earlier_batches:
        process_batch("2024-01-02", 1)
    with recorded_tasks(spark) as tasks:
        result_df = process_batch("2024-01-03", num_quotes)
    assert collect_sorted_rows(result_df, "slippage") == [(0.75,)] * (
        earlier_batches + 1
    )
    assert sum(task["shuffles"] for task in tasks) < 3.25 * num_quotes


@pytest.mark.parametrize(
    "first", [[], [EXECUTIONS], [MARKETDATA], [EXECUTIONS, MARKETDATA]]
)
def test_streaming_slippage_on_edge_cases_is_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, first
):
    def process_batch(filename, schemas):
        for schema in (EXECUTIONS, MARKETDATA):
            write_table(
                tmp_path / f"{schema.name}.parquet",
                schema,
                rows_by_schema[schema] if schema in schemas else [],
                filename,
            )
        return queries.stream_trade_slippage(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    rows_by_schema = generate_edge_case_rows()
    write_table(tmp_path, REFDATA, rows_by_schema[REFDATA])
    process_batch("first.parquet", first)
    result_df = process_batch("rest.parquet", {EXECUTIONS, MARKETDATA} - set(first))
    assert_matches_definition(result_df, "stream_trade_slippage", awkward_dir)


def test_tombstones_are_written_only_for_existing_alerts(spark, tmp_path):
    def process_batch(batch_name, listing_id, ask, num_quotes):
        rows = [
            (listing_id, "XA", make_timestamp("09:00"), OPEN, 10.0, ask)
        ] * num_quotes
        write_table(
            tmp_path / "marketdata.parquet", MARKETDATA, rows, f"{batch_name}.parquet"
        )
        return queries.stream_wide_spread_alerts(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()

    alert_counts = [
        process_batch("wide", 1, 10.1, 5),
        process_batch("narrow", 2, 10.0, 5),
        process_batch("late", 1, 10.0, 50),
    ]
    alerts_table = KeyedTable(
        spark,
        str(tmp_path / "out" / "wide_spread_alerts"),
        ["window_start", "listing_id"],
    )
    assert (
        alert_counts == [5, 5, 0]
        and collect_sorted_rows(
            alerts_table.read_with_deleted(), "listing_id", DELETED_COLUMN
        )
        == [(1, True)] * 5
    )


@pytest.mark.parametrize("size", [0, 3, 20_000])
def test_covering_ranges_limits_range_count_and_covers_all_values(spark, size):
    ranges = covering_ranges(
        spark.range(size).selectExpr("id * id * id - 5 as value"), "value"
    )
    assert len(ranges) <= 64 and (size != 3 or ranges == [(-5, -4), (3, 3)])
    assert all(
        any(low <= i**3 - 5 <= high for low, high in ranges) for i in range(size)
    )
