from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from fillgauge import Tables, execution_quality_report
from fillgauge.errors import SchemaError
from fillgauge.loads.zoned_times import load_zoned_times
from fillgauge.sources import schemas
from tests.awkward_tables import make_arrow_table
from tests.support import (
    make_timestamp,
    recorded_tasks,
    make_input_df,
    collect_sorted_rows,
)
from tests.worked_example import OPEN, REFDATA

DAY_FIRST_PATTERN = "dd/MM/yyyy HH:mm:ss.SSSSSS xx"
TRADE_TIME = "2024-01-02T09:00:00Z"
QUOTE_TIME = "02/01/2024 04:00:00.100000 -0500"


@pytest.fixture
def load(spark, tmp_path):
    def run_load(trade_times, quote_times, pattern=DAY_FIRST_PATTERN):
        trades = [
            (trade_id, "AAA", "XA", time, OPEN, 1, 10.5)
            for trade_id, time in enumerate(trade_times)
        ]
        quotes = [(1, "XA", time, OPEN, 10.0, 12.0) for time in quote_times]
        paths = []
        for schema, rows in (
            (schemas.EXECUTIONS, trades),
            (schemas.MARKETDATA, quotes),
        ):
            raw_types = {
                name: "string" if dtype == "timestamp_ntz" else dtype
                for name, dtype in schema.types.items()
            }
            paths.append(str(tmp_path / f"raw_{schema.name}.parquet"))
            pq.write_table(
                make_arrow_table(schemas.TableSchema(schema.name, raw_types), rows),
                paths[-1],
            )
        return load_zoned_times(
            spark, *paths, str(tmp_path / "out"), quote_time_pattern=pattern
        )

    return run_load


def test_converts_timestamps_to_utc_and_preserves_local_dates(load):
    berlin_dst_gap_time = "2024-03-31T02:30:01.500000Z"
    loaded = load(
        ["2024-01-03T01:00:02.500000+05:30", berlin_dst_gap_time, None],
        ["01/01/2024 23:59:59.700000 -0500"],
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            loaded.times(), "source", "id", "utc_time", "time", "date"
        )
    ] == [
        (make_timestamp("19:30:02.500"), make_timestamp("19:30:02"), date(2024, 1, 3)),
        (
            make_timestamp("02:30:01.500", "2024-03-31"),
            make_timestamp("02:30:02", "2024-03-31"),
            date(2024, 3, 31),
        ),
        (None, None, None),
        (make_timestamp("04:59:59.700"), make_timestamp("05:00:00"), date(2024, 1, 1)),
    ]


def test_output_tables_are_valid_report_inputs(spark, load, tmp_path):
    load(["2024-01-02T14:30:00.200000+05:30"], ["02/01/2024 04:00:00.100000 -0500"])
    tables = Tables(spark, str(tmp_path / "out"))
    assert set(schemas.EXECUTIONS.types) < set(tables.executions.columns)
    report = execution_quality_report(
        tables.executions,
        tables.marketdata,
        make_input_df(spark, schemas.REFDATA, REFDATA),
    )
    assert collect_sorted_rows(report, "time", "slippage") == [
        (make_timestamp("09:00:00"), 0.75)
    ]


def test_fails_when_only_one_input_has_timezones(load, tmp_path):
    with pytest.raises(SchemaError, match="Trade times are timestamp_ntz"):
        load(["2024-01-02 09:00:00"], ["02/01/2024 04:00:00.100000 -0500"])
    assert not (tmp_path / "out").exists()


def test_all_null_timestamps_pass_timezone_consistency_check(load):
    assert load([None], ["02/01/2024 04:00:00.100000 -0500"]).times().count() == 2


def test_naive_timestamps_are_treated_as_utc(load):
    loaded = load(["2024-01-02 09:00:00"], ["02/01/2024 09:00"], "dd/MM/yyyy HH:mm")
    assert (
        collect_sorted_rows(loaded.times(), "utc_time")
        == [(make_timestamp("09:00:00"),)] * 2
    )


# Synthetic malformed timestamps.
@pytest.mark.parametrize(
    "trade_time, quote_time",
    [
        ("2024-02-30T09:00:00Z", None),
        ("2024-01-02 09:00:00", None),
        (None, "13/13/2024 04:00:00.100000 -0500"),
    ],
)
def test_malformed_timestamp_fails_and_writes_nothing(
    load, tmp_path, trade_time, quote_time
):
    with pytest.raises(PySparkException, match="Malformed|could not be parsed"):
        load(["2024-01-02T09:00:00Z", trade_time], [quote_time])
    assert not (tmp_path / "out").exists()


def test_each_input_is_scanned_once(spark, load):
    num_rows = 30_000
    with recorded_tasks(spark) as tasks:
        loaded = load([TRADE_TIME] * num_rows, [QUOTE_TIME] * num_rows)
    assert loaded.times().count() == 2 * num_rows
    assert sum(task["files"] for task in tasks) < 2.25 * num_rows


def test_preserves_rows_with_null_blank_or_duplicate_timestamps(load):
    loaded = load([], [None, "", " ", QUOTE_TIME, QUOTE_TIME])
    assert loaded.executions.isEmpty()
    assert collect_sorted_rows(loaded.times(), "id", "raw_time", "utc_time") == [
        *[(1, raw_time, None) for raw_time in (None, "", " ")],
        *[(1, QUOTE_TIME, make_timestamp("09:00:00.100"))] * 2,
    ]


def test_malformed_first_timestamp_is_not_reported_as_missing_timezone(load, tmp_path):
    with pytest.raises(PySparkException, match="Malformed time: soon"):
        # Synthetic malformed timestamp.
        load(["soon", TRADE_TIME], [QUOTE_TIME])
    assert not (tmp_path / "out").exists()


def test_reload_replaces_both_tables_or_neither(spark, load, tmp_path):
    def get_row_counts():
        tables = Tables(spark, str(tmp_path / "out"))
        return tables.executions.count(), tables.marketdata.count()

    load([TRADE_TIME], [QUOTE_TIME])
    with pytest.raises(PySparkException, match="could not be parsed"):
        # Synthetic malformed timestamp.
        load([TRADE_TIME] * 2, [QUOTE_TIME, "soon"])
    assert get_row_counts() == (1, 1)
    load([TRADE_TIME] * 2, [QUOTE_TIME] * 3)
    assert get_row_counts() == (2, 3) and not list(tmp_path.rglob("*unfinished*"))
