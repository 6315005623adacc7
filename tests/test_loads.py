from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fillgauge import Tables
from fillgauge.errors import SchemaError
from fillgauge.loads import corrections, feed, queries, tape
from fillgauge.loads.merge import last_message_table, merge_feed
from fillgauge.loads.vendor_quotes import load_vendor_quotes
from fillgauge.plans.scoring import score_trades
from fillgauge.sources import schemas, stored
from fillgauge.sources.stored import KeyedTable
from fillgauge.sources.tables import table_path
from tests.awkward_tables import make_arrow_table
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_timestamp,
    make_input_df,
    collect_sorted_rows,
)
from tests.worked_example import OPEN, TRADES


def test_feed_load_stores_trades_and_quarantine_and_can_be_rerun(
    spark, awkward_dir, tmp_path
):
    path = table_path(awkward_dir, schemas.EXECUTION_FEED)
    first = feed.load_feed(spark, path, str(tmp_path))
    accepted = first.accepted.toArrow()
    quarantined = first.quarantined.toArrow()
    second = feed.load_feed(spark, path, str(tmp_path))
    assert_same_rows(second.accepted, accepted)
    assert_same_rows(second.quarantined, quarantined)
    assert spark.read.parquet(str(tmp_path / "trades")).count() == len(accepted)
    assert set(collect_sorted_rows(second.quarantined, "reason")) == {
        ("no_id",),
        ("bad_time",),
    }
    assert all(
        Path(file).parent.name.startswith("date=")
        for file in second.accepted.inputFiles()
    )


def test_feed_of_the_wrong_type_is_refused(spark, tmp_path):
    mistyped = schemas.TableSchema(
        "execution_feed", {**schemas.EXECUTION_FEED.types, "price": "string"}
    )
    pq.write_table(make_arrow_table(mistyped, []), tmp_path / "feed.parquet")
    with pytest.raises(SchemaError, match="price is string, not double"):
        feed.load_feed(spark, str(tmp_path / "feed.parquet"), str(tmp_path))


def test_merging_the_same_feed_again_changes_no_trade(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    trades = corrections.trade_table(spark, str(tmp_path))
    trades.replace(tables.executions)
    first, second = (merge_feed(tables.execution_feed, str(tmp_path)) for _ in range(2))
    assert_same_rows(second, first.withColumn("outcome", lit("unchanged")))


@pytest.mark.parametrize(
    "job", [queries.apply_trade_corrections, queries.restate_corrected_slippage]
)
def test_run_stopped_before_its_last_write_ends_in_the_same_table(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    add = KeyedTable.add

    def stop_before_the_trades(table, rows):
        if table.key == ["trade_id"]:
            raise InterruptedError
        return add(table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "add", stop_before_the_trades)
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_definition(
        job(spark, awkward_dir, str(tmp_path)), job.__name__, awkward_dir
    )


def message(trade_id, price, received):
    return (
        trade_id,
        "AAA",
        "XA",
        "2024-01-02 09:00:00",
        OPEN,
        1,
        price,
        make_timestamp(received),
    )


def test_older_delivery_does_not_undo_a_newer_one(spark, tmp_path):
    trades = corrections.trade_table(spark, str(tmp_path))
    trades.replace(make_input_df(spark, schemas.EXECUTIONS, TRADES[:2]))
    newer = make_input_df(
        spark,
        schemas.EXECUTION_FEED,
        [message(1, 7.0, "12:00"), message(2, 7.0, "12:00")],
    )
    merge_feed(newer, str(tmp_path))
    late = make_input_df(
        spark,
        schemas.EXECUTION_FEED,
        [message(1, 6.0, "11:00"), message(2, 8.0, "13:00")],
    )
    merged = merge_feed(late, str(tmp_path))
    assert collect_sorted_rows(merged, "trade_id", "price", "outcome") == [
        (1, 7, "unchanged"),
        (2, 8, "updated"),
    ]


def test_merge_does_not_bring_back_a_cancelled_trade(spark, tmp_path):
    trades = corrections.trade_table(spark, str(tmp_path))
    trades.replace(make_input_df(spark, schemas.EXECUTIONS, TRADES[:2]))
    cancellation = make_input_df(
        spark, schemas.TRADE_CORRECTIONS, [(1, 1, "CANCEL", make_timestamp("10:00"))]
    )
    corrections.apply_corrections(cancellation, str(tmp_path))
    merged = merge_feed(
        make_input_df(spark, schemas.EXECUTION_FEED, [message(1, 7.0, "12:00")]),
        str(tmp_path),
    )
    assert collect_sorted_rows(merged, "trade_id") == [(2,)]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_merges_and_corrections_give_the_same_trades_in_either_order(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    jobs = [queries.upsert_feed_trades, queries.apply_trade_corrections]
    own_column = dict(zip(jobs, ["outcome", "num_amendments"]))
    stores = {
        str(tmp_path / "merge_first"): jobs,
        str(tmp_path / "corrections_first"): jobs[::-1],
    }
    for store, in_order in stores.items():
        for job in in_order:
            assert job(spark, data_dir, store).columns == [
                *schemas.EXECUTIONS.types,
                own_column[job],
            ]
    for table in (corrections.trade_table, corrections.set_aside_table):
        assert_same_rows(*[table(spark, store).read() for store in stores])


def test_merge_keeps_amendments_and_applies_those_that_came_before_their_trade(
    spark, tmp_path
):
    folder = str(tmp_path)
    noon = make_timestamp("12:00")
    corrections.trade_table(spark, folder).replace(
        make_input_df(spark, schemas.EXECUTIONS, TRADES[:1])
    )
    early = [
        (1, 1, "AMEND", noon, None, 5.0),
        (2, 2, "AMEND", noon, 9),
        (3, 3, "CANCEL", noon),
    ]
    corrections.apply_corrections(
        make_input_df(spark, schemas.TRADE_CORRECTIONS, early), folder
    )
    messages = make_input_df(
        spark,
        schemas.EXECUTION_FEED,
        [message(trade_id, 7.0, "13:00") for trade_id in (1, 2, 3)],
    )
    merged = merge_feed(messages, folder)
    assert collect_sorted_rows(merged, "trade_id", "quantity", "price", "outcome") == [
        (1, 1, 5, "updated"),
        (2, 9, 7, "inserted"),
    ]
    assert corrections.set_aside_table(spark, folder).read().count() == 0


def test_merge_writes_little_more_than_the_trades_that_change(
    spark, sample_dir, tmp_path
):
    changed = (
        queries.upsert_feed_trades(spark, sample_dir, str(tmp_path))
        .filter("outcome != 'unchanged'")
        .count()
    )
    written = spark.read.parquet(
        corrections.trade_table(spark, str(tmp_path)).versions.latest().folder
    ).count()
    assert 0 < changed <= written <= 1.1 * changed


def test_merge_stopped_before_it_records_its_messages_can_be_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    add = KeyedTable.add

    def stop_before_the_messages(table, rows):
        if "message" in rows.columns:
            raise InterruptedError
        return add(table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "add", stop_before_the_messages)
        queries.upsert_feed_trades(spark, awkward_dir, str(tmp_path))
    resumed, unbroken = (
        queries.upsert_feed_trades(spark, awkward_dir, store)
        for store in (str(tmp_path), None)
    )
    assert_same_rows(resumed.drop("outcome"), unbroken.drop("outcome"))


def test_deliveries_do_not_pile_up_versions(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    monkeypatch.setattr(stored, "MAX_VERSIONS", 2)
    corrections.trade_table(spark, folder).replace(
        make_input_df(spark, schemas.EXECUTIONS, TRADES[:1])
    )
    for step in (1, 2, 3):
        amendment = make_input_df(
            spark,
            schemas.TRADE_CORRECTIONS,
            [(step, 1, "AMEND", make_timestamp("12:00"), step)],
        )
        corrections.apply_corrections(amendment, folder)
        merged = merge_feed(
            make_input_df(
                spark, schemas.EXECUTION_FEED, [message(1, step / 2, f"1{step}:00")]
            ),
            folder,
        )
    assert collect_sorted_rows(merged, "quantity", "price", "outcome") == [
        (3, 1.5, "updated")
    ]
    for table in (
        corrections.trade_table,
        corrections.ledger_table,
        corrections.set_aside_table,
        last_message_table,
    ):
        assert len(table(spark, folder).versions.live()) <= 2


def make_overlapping_batches(all_corrections):
    """The later corrections first, then the earlier ones together with some repeats."""
    return [
        all_corrections.filter(col("corrected_at") >= "2024-03-07"),
        all_corrections.filter(col("corrected_at") < "2024-03-09"),
    ]


def test_corrections_may_come_split_reordered_and_repeated(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    folder = str(tmp_path)
    corrections.trade_table(spark, folder).replace(tables.executions)
    for delivery in make_overlapping_batches(tables.trade_corrections):
        current = corrections.apply_corrections(delivery, folder)
    assert_matches_definition(current, "apply_trade_corrections", awkward_dir)


def test_unusable_corrections_are_set_aside_until_their_trade_is_booked(
    spark, tmp_path
):
    folder = str(tmp_path)
    noon = make_timestamp("12:00:00")
    rows = [
        (1, 1, "amend", noon, 5),
        (2, 2, "AMEND", noon, 5),
        (3, None, "CANCEL", noon),
        (4, 1, "CANCEL", noon),
    ]
    delivery = make_input_df(spark, schemas.TRADE_CORRECTIONS, rows + rows[:1])
    trades = corrections.trade_table(spark, folder)
    set_aside = corrections.set_aside_table(spark, folder)
    trades.replace(make_input_df(spark, schemas.EXECUTIONS, TRADES[:1]))
    assert collect_sorted_rows(corrections.apply_corrections(delivery, folder)) == []
    problems = [(1, "unknown_type"), (2, "unknown_trade"), (3, "unknown_trade")]
    assert collect_sorted_rows(set_aside.read(), "correction_id", "problem") == problems

    trades.add(make_input_df(spark, schemas.EXECUTIONS, TRADES[1:2]))
    assert collect_sorted_rows(
        corrections.apply_corrections(delivery, folder), "trade_id", "quantity"
    ) == [(2, 5)]
    assert collect_sorted_rows(set_aside.read(), "correction_id") == [(1,), (3,)]


def test_restating_in_parts_leaves_other_scores_alone(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    folder = str(tmp_path)
    corrections.store_scores(score_trades(*tables.report_inputs), folder)
    before = corrections.score_table(spark, folder).read()
    for delivery in make_overlapping_batches(tables.trade_corrections):
        restated = corrections.restate_scores(delivery, folder)
    assert_matches_definition(restated, "restate_corrected_slippage", awkward_dir)

    untouched = before.join(restated, "trade_id", "left_anti").select(
        "trade_id", "slippage"
    )
    amended = restated.filter(~col("cancelled")).select("trade_id", "new_slippage")
    stored = corrections.score_table(spark, folder).read()
    assert_same_rows(stored.select("trade_id", "slippage"), untouched.union(amended))


def test_compacted_tape_accounts_for_every_quote(spark, awkward_dir, tmp_path):
    marketdata = Tables(spark, awkward_dir).marketdata
    in_runs = (
        tape.store_compact_tape(marketdata, str(tmp_path))
        .agg(F.sum("num_quotes"))
        .first()[0]
    )
    set_aside = spark.read.parquet(str(tmp_path / "quotes_set_aside")).count()
    assert set_aside > 0 and in_runs + set_aside == marketdata.count()


def write_vendor_file(folder, times, **extra):
    quotes = make_arrow_table(
        schemas.MARKETDATA, [(number,) for number in range(len(times))]
    )
    columns = (
        {name.upper(): quotes[name] for name in quotes.column_names}
        | {"EVENT_TIMESTAMP": times}
        | extra
    )
    pq.write_table(pa.table(columns), folder / "vendor.parquet")
    return str(folder / "vendor.parquet")


@pytest.mark.parametrize(
    "time_type", [pa.int64(), pa.timestamp("ns"), pa.timestamp("ns", "UTC")]
)
def test_nanoseconds_are_rounded_before_they_are_cut(spark, tmp_path, time_type):
    start = 1_704_186_000 * 10**9
    nanos = [
        start + 2_500_000_000,
        start + 2_500_000_001,
        start + 1_499_999_999,
        -500_000_001,
        -500_000_000,
        None,
    ]
    loaded = load_vendor_quotes(
        spark, write_vendor_file(tmp_path, pa.array(nanos, time_type)), str(tmp_path)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(loaded, "listing_id", "event_timestamp", "time")
    ] == [
        (make_timestamp("09:00:02.500"), make_timestamp("09:00:02")),
        (make_timestamp("09:00:02.500"), make_timestamp("09:00:03")),
        (make_timestamp("09:00:01.499999"), make_timestamp("09:00:01")),
        (
            make_timestamp("23:59:59.499999", "1969-12-31"),
            make_timestamp("23:59:59", "1969-12-31"),
        ),
        (make_timestamp("23:59:59.500", "1969-12-31"), datetime(1970, 1, 1)),
        (None, None),
    ]


def test_vendor_names_that_clash_are_refused(spark, tmp_path):
    with pytest.raises(SchemaError, match="clash"):
        load_vendor_quotes(
            spark, write_vendor_file(tmp_path, [1], Listing_Id=[1]), str(tmp_path)
        )


def test_vendor_times_must_be_nanoseconds(spark, tmp_path):
    with pytest.raises(SchemaError, match="nanoseconds"):
        load_vendor_quotes(spark, write_vendor_file(tmp_path, [1.5]), str(tmp_path))
