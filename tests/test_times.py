import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from fillgauge.functions import times
from fillgauge.functions.times import MICROSECOND, MILLISECOND, MINUTE, SECOND
from fillgauge.session import scoped_settings
from tests.support import make_timestamp, make_df, collect_sorted_rows

EPOCH = datetime(1970, 1, 1)
BASE_TIMESTAMPS = [
    datetime(1500, 1, 1),
    EPOCH,
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 10, 27, 3),
    datetime(9000, 1, 1),
]


@pytest.mark.parametrize("width", [100 * MILLISECOND, SECOND, 5 * SECOND, MINUTE])
def test_round_time_matches_exact_half_even_rounding(spark, width):
    offsets = [
        width * half_steps / 2 + delta_micros * MICROSECOND
        for half_steps in range(-8, 9)
        for delta_micros in (-1, 0, 1)
    ]
    df = make_df(
        spark,
        "t timestamp_ntz",
        [(base + offset,) for base in BASE_TIMESTAMPS for offset in offsets],
    )
    for time, rounded in zip(
        *df.select("t", times.round_time("t", width)).toArrow().to_pydict().values()
    ):
        assert rounded == EPOCH + width * round(
            Fraction((time - EPOCH) // MICROSECOND, width // MICROSECOND)
        )


def test_floor_ceil_bucket_index_and_micros_between(spark):
    rng, width = random.Random(1), 5 * MINUTE
    offsets = [
        timedelta(0),
        *[rng.randint(-(10**9), 10**9) * MICROSECOND for _ in range(30)],
    ]
    df = make_df(
        spark,
        "a timestamp_ntz, t timestamp_ntz",
        [(base, base + offset) for base in BASE_TIMESTAMPS for offset in offsets],
    )
    columns = {
        "floor": times.floor_time("t", width),
        "ceiling": times.ceil_time("t", width),
        "slot": times.intraday_bucket_index("t", width),
        "micros": times.micros_between("a", "t"),
    }
    for row in df.withColumns(columns).toArrow().to_pylist():
        time = row["t"]
        assert row["floor"] == time - (time - EPOCH) % width
        assert row["ceiling"] == time + (EPOCH - time) % width
        assert row["slot"] == time.hour * 12 + time.minute // 5
        assert row["micros"] == (time - row["a"]) // MICROSECOND


def test_width_must_evenly_divide_a_day(spark):
    with pytest.raises(ValueError, match="divide a day"):
        times.round_time("t", 7 * SECOND)


def test_parse_timestamp_accepts_iso_strings_and_custom_patterns(spark):
    iso_df = make_df(
        spark,
        "text string",
        [("2024-01-02T09:00:01.1234569",), (" 2024-01-02 09:00 ",), ("",), (None,)],
    )
    assert collect_sorted_rows(
        iso_df.select(times.parse_timestamp("text").alias("t"))
    ) == [
        (None,),
        (None,),
        (make_timestamp("09:00:00"),),
        (make_timestamp("09:00:01.123456"),),
    ]
    day_first_df = make_df(spark, "text string", [("02/01/2024 09:30",)])
    assert day_first_df.select(
        times.parse_timestamp("text", "dd/MM/yyyy HH:mm")
    ).first()[0] == make_timestamp("09:30:00")


# Synthetic malformed timestamps.
@pytest.mark.parametrize(
    "text", ["N/A", "2024-02-30 09:00:00", "2024-01-02T09:00:00+01:00"]
)
def test_parse_timestamp_rejects_malformed_input_with_ansi_disabled(spark, text):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        parsed_df = make_df(spark, "text string", [(text,)]).select(
            times.parse_timestamp("text")
        )
        with pytest.raises(PySparkException, match="Malformed"):
            parsed_df.collect()


def test_zoned_parsing_normalizes_offset_formats_to_same_instant(spark):
    suffixes = [
        "T09:00:00Z",
        "T09:00Z",
        " 10:00:00.000+01:00",
        "T14:30+0530",
        "T04:00:00-05",
        " 10:00:00 +01:00",
    ]
    df = make_df(
        spark, "text string", [(f"2024-01-02{suffix}",) for suffix in suffixes]
    )
    utc_time = times.to_utc_ntz(times.parse_timestamp("text", zoned=True))
    assert collect_sorted_rows(df.select(utc_time.alias("t"))) == [
        (make_timestamp("09:00:00"),)
    ] * len(suffixes)


def test_zoned_parsing_rejects_timestamp_without_timezone(spark):
    with pytest.raises(PySparkException, match="Malformed"):
        make_df(spark, "text string", [("2024-01-02 09:00",)]).select(
            times.parse_timestamp("text", zoned=True)
        ).collect()
