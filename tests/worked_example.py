"""Synthetic test data: 13 trades, 13 quotes and the hand-calculated expected report."""

from math import inf

from fillgauge.sources.schemas import CONTINUOUS_TRADING as OPEN
from tests.support import make_timestamp

REFDATA = [
    (1, "AAA", "EUR", "TA", "XA"),
    (2, "BBB", "EUR", "TB", "XB"),
    (3, "CCC", "CHF", "TC", "XC"),
]
QUOTES = [
    (1, "XA", make_timestamp("09:00:01.200"), OPEN, 99.0, 101.0),
    (1, "XA", make_timestamp("09:00:01.500"), OPEN, 100.0, 103.0),
    (1, "XA", make_timestamp("09:00:02.100"), "AUCTION", 101.5, 101.75),
    (1, "XA", make_timestamp("09:00:02.500"), OPEN, 99.5, 102.0),
    (1, "XA", make_timestamp("09:00:03.000"), OPEN, 101.0, 103.0),
    (1, "XA", make_timestamp("09:00:06.000"), OPEN, 50.0, 51.0),
    (1, "XA", make_timestamp("09:00:10.000"), OPEN, 104.0, 104.0),
    (1, "XA", make_timestamp("09:00:19.000"), OPEN, 105.0, 106.0),
    (1, "XA", make_timestamp("09:00:30.100"), OPEN, 108.0, 109.0),
    (1, "XA", make_timestamp("09:00:30.200"), OPEN, 106.0, 107.0),
    (2, "XB", make_timestamp("09:00:02.000"), OPEN, 10.0, 11.0),
    (3, "XC", make_timestamp("09:00:02.000"), "AUCTION", 20.0, 21.0),
    (9, "XA", make_timestamp("09:00:02.000"), OPEN, 1.0, 2.0),
]
TRADES = [
    (1, "AAA", "XA", make_timestamp("09:00:02.300"), OPEN, 10, 101.5),
    (2, "AAA", "XA", make_timestamp("09:00:02.500"), OPEN, -5, 101.5),
    (3, "AAA", "XA", make_timestamp("09:00:10.000"), OPEN, 1, 103.0),
    (4, "AAA", "XA", make_timestamp("09:00:10.100"), OPEN, 1, 105.0),
    (5, "AAA", "XA", make_timestamp("09:00:10.200"), OPEN, 0, 104.0),
    (6, "AAA", "XA", make_timestamp("09:00:20.000"), OPEN, 1, 105.5),
    (7, "AAA", "XA", make_timestamp("09:00:30.000"), OPEN, -1, 109.0),
    (8, "BBB", "XB", make_timestamp("09:00:02.000"), OPEN, None, 10.5),
    (9, "AAA", "XOFF", make_timestamp("09:00:02.000"), OPEN, 1, 101.0),
    (10, "CCC", "XC", make_timestamp("09:00:02.000"), OPEN, 1, 20.5),
    (11, "AAA", "XA", make_timestamp("09:00:06.000"), "AUCTION", 1, 50.5),
    (12, "ZZZ", "XA", make_timestamp("09:00:02.000"), OPEN, 1, 1.5),
    (13, "BBB", "XB", make_timestamp("23:59:59.700"), OPEN, 1, 10.0),
]

_SECOND_2_METRICS = (
    make_timestamp("09:00:02"),
    100,
    102,
    99,
    101,
    101,
    103,
    101,
    100,
    102,
)
_SECOND_10_METRICS = (
    make_timestamp("09:00:10"),
    104,
    104,
    101,
    105,
    103,
    106,
    104,
    102,
    105.5,
)
NO_QUOTE_METRICS = (None,) * 10

# Expected rows: trade ID, side, timestamp rounded to the second, and the ten metrics.
REPORT = [
    (1, 1, *_SECOND_2_METRICS, 0.25),
    (2, 2, *_SECOND_2_METRICS, 0.75),
    (3, 1, *_SECOND_10_METRICS, None),
    (4, 1, *_SECOND_10_METRICS, -inf),
    (5, 1, *_SECOND_10_METRICS, None),
    (6, 1, make_timestamp("09:00:20"), *NO_QUOTE_METRICS),
    (
        7,
        2,
        make_timestamp("09:00:30"),
        108,
        107,
        105,
        None,
        106,
        None,
        107.5,
        105.5,
        None,
        -1,
    ),
    (
        8,
        1,
        make_timestamp("09:00:02"),
        10,
        11,
        None,
        None,
        None,
        None,
        10.5,
        None,
        None,
        0.5,
    ),
    (13, 1, make_timestamp("00:00:00", "2024-01-03"), *NO_QUOTE_METRICS),
]
