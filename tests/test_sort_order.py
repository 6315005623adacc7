"""Test output sort order, including across files, using trades whose IDs, keys and timestamps each sort differently."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from fillgauge.plans import queries, stages
from fillgauge.session import scoped_settings
from fillgauge.sources.schemas import EXECUTIONS, MARKETDATA, REFDATA
from tests.awkward_tables import write_table
from tests.support import make_timestamp
from tests.test_export import read_file_rows
from tests.worked_example import OPEN


@pytest.fixture
def shuffled_dir(spark, tmp_path):
    rng = random.Random(5)
    listings = [
        (listing_id, f"I{listing_id % 3}", "EUR", "T", f"X{listing_id}")
        for listing_id in range(6)
    ]
    trades = []
    for trade_id in rng.sample(range(100, 1000), 600):
        _, isin, _, _, venue = rng.choice(listings)
        time = make_timestamp("09:00") + timedelta(
            days=rng.randrange(9), seconds=rng.randrange(3)
        )
        trades.append((trade_id, isin, venue, time, OPEN, 1, 10.0))
    quotes = [
        (listing_id, venue, make_timestamp("09:00"), OPEN, 9.0, 11.0)
        for listing_id, *_, venue in listings
    ]
    for schema, rows in (
        (EXECUTIONS, trades),
        (MARKETDATA, quotes),
        (REFDATA, listings),
    ):
        write_table(tmp_path, schema, rows)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield str(tmp_path)


def assert_sorted(rows, *columns):
    keys = [tuple(row[name] for name in columns) for row in rows]
    assert len(keys) > 50 and keys == sorted(keys)


def test_summary_is_sorted_by_venue_and_then_date(spark, shuffled_dir):
    assert_sorted(stages.order_summary(spark, shuffled_dir).collect(), "venue", "date")
    assert_sorted(
        queries.execution_profile(spark, shuffled_dir).collect(), "venue", "date"
    )


def test_report_is_sorted_by_key_then_time_then_id(spark, shuffled_dir):
    assert_sorted(
        stages.order_report(spark, shuffled_dir).collect(),
        "isin_venue",
        "tradetime",
        "trade_id",
    )


def test_export_is_globally_sorted_across_files(spark, shuffled_dir):
    queries.execution_quality_export(spark, shuffled_dir, f"{shuffled_dir}/out")
    for name, columns in {
        "report": ("isin_venue", "tradetime", "trade_id"),
        "profile": ("venue", "date"),
    }.items():
        output_dir = Path(shuffled_dir, "out", name)
        assert len(list(output_dir.glob("*.csv"))) > 3
        assert_sorted(read_file_rows(output_dir), *columns)
