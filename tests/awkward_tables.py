"""Edge-case input tables. All values, including the corrupted text, are synthetic test data."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fillgauge.sources import schemas

CONTINUOUS = schemas.CONTINUOUS_TRADING
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\rand\r\nlf",
    "back\\slash\\",
    "#é漢🙂",
    '""',
]
OTHER_STATES = [
    "CLOSING_AUCTION",
    "CLOSING_AUCTION",
    "HALTED",
    "continuous_trading",
    CONTINUOUS + " ",
    None,
]
MALFORMED_TIMES = [
    None,
    "",
    "N/A",
    "2024-03-05",
    "2024-02-30 10:00:00",
    "2024-03-05 24:00:00",
    "2024-03-05 10:00:60",
    " 2024-03-05 10:00:00",
    "2024-03-05 10:00:00\n",
    "2024-03-05 10:00:00.",
    "2024-03-05T10:00:00Z",
    "2024-03-05 10:00:00.1234567890",
]

# Timestamps cluster around hour boundaries, midnight, the Unix epoch and a Europe/Berlin DST gap.
BASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2024, 3, 5, 10),
    datetime(2024, 3, 5, 11),
    datetime(2024, 3, 6),
    datetime(2024, 3, 7),
    datetime(2024, 3, 8, 9, 5),
    datetime(2024, 3, 31, 2),
    datetime(2024, 3, 31, 3),
]

# (listing id, ISIN, venue). Ids and ISINs are duplicated, and (A_B, C) collides with (A, B_C) as a concatenated key.
LISTINGS = [
    (1, "AAA", "XA"),
    (1, "AAA", "XA"),
    (2, "AAA", "XB"),
    (3, "AAA", "XA"),
    (4, "BBB", "XB"),
    (4, "CCC", "XB"),
    (5, "A_B", "C"),
    (6, "A", "B_C"),
    (0, "AAA", "XC"),
    (None, "DDD", "XA"),
    (7, None, "XA"),
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases, probability=0.04):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def time(self) -> datetime:
        step, max_steps = self.random.choice(
            [(250_000, 60), (500_000, 200), (1, 20_000_000), (30_000_000, 60)]
        )
        return self.random.choice(BASE_TIMESTAMPS) + timedelta(
            microseconds=step * self.random.randint(-max_steps, max_steps)
        )

    def price(self) -> float:
        return self.mostly(100 + self.random.randint(-6, 6) / 8, [50.0, 110.0], 0.02)

    def listing(self):
        return self.random.choice(LISTINGS + LISTINGS[:1] * 4 + [(99, "ZZZ", "XA")])

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 15) + rows[:1] * 12
        self.random.shuffle(rows)
        return rows

    def quote(self):
        listing_id, _, venue = self.listing()
        bid = self.price() - 0.5
        ask = bid + self.random.choice([-1, 0, 1, 2, 4, 8, 8, 12]) / 8
        return (
            listing_id,
            self.mostly(venue, [None, "XB", "xa"]),
            self.mostly(self.time(), [None]),
            self.mostly(CONTINUOUS, OTHER_STATES, 0.15),
            self.mostly(bid, EDGE_CASE_NUMBERS),
            self.mostly(ask, EDGE_CASE_NUMBERS),
            self.mostly(self.random.randint(1, 3) * 100, [None, 0, -100]),
            self.mostly(self.random.randint(1, 3) * 100, [None, 0]),
        )

    def hourly_quotes(self):
        """Generate hourly quotes with two-factor returns that form correlation chains, plus a flat-price listing."""
        factor_returns = [
            (self.random.gauss(0, 0.01), self.random.gauss(0, 0.01)) for _ in range(40)
        ]
        rows = []
        for listing_id in self.random.sample(range(100, 200), 14):
            angle = self.random.uniform(0, 2 * math.pi)
            mid = 50.0
            for hour, (factor_a, factor_b) in enumerate(factor_returns):
                mid *= math.exp(factor_a * math.cos(angle) + factor_b * math.sin(angle))
                time = datetime(2024, 3, 6) + timedelta(hours=hour)
                if self.random.random() < 0.9:
                    rows.append(
                        (
                            listing_id,
                            "XH",
                            time,
                            CONTINUOUS,
                            mid - 0.01,
                            mid + 0.01,
                            100,
                            100,
                        )
                    )
                rows.append(
                    (
                        200,
                        "XH",
                        time + timedelta(minutes=listing_id % 50),
                        CONTINUOUS,
                        10.0,
                        10.5,
                        100,
                        100,
                    )
                )
        return rows

    def execution(self, trade_id):
        _, isin, venue = self.listing()
        phase = self.mostly(CONTINUOUS, OTHER_STATES, 0.2)
        return (
            (
                trade_id
                if phase == CONTINUOUS
                else self.mostly(trade_id, [None, 1, 2, 3], 0.2)
            ),
            isin,
            self.mostly(venue, [None, "XOFF", "XOFF", "XB"], 0.12),
            self.mostly(self.time(), [None]),
            phase,
            self.mostly(
                self.random.choice([-1, 1]) * self.random.randint(1, 30), [None, 0]
            ),
            self.mostly(self.price(), EDGE_CASE_NUMBERS),
            self.mostly(self.random.randint(0, 420), [None, 5], 0.15),
            self.mostly(None, EDGE_CASE_STRINGS, 0.2),
        )

    def message(self, execution):
        trade_id, isin, venue, time, phase, quantity, price = execution[:7]
        time = time or self.time()
        time_str = time.isoformat(self.random.choice(" T")) + (
            self.mostly("", ["9", "999"], 0.3) * bool(time.microsecond)
        )
        return (
            self.mostly(trade_id, [None, 1, 9000, 9001]),
            self.mostly(isin, [None, "aaa"]),
            self.mostly(venue, [None, "XA "]),
            self.mostly(time_str, MALFORMED_TIMES, 0.1),
            self.mostly(phase, OTHER_STATES),
            self.mostly(quantity, [None, 7]),
            self.mostly(price, EDGE_CASE_NUMBERS, 0.1),
            time
            + timedelta(
                milliseconds=self.random.choice([-5, 3, 3, 3, 60_000, 60_000.001, 5e6])
            ),
        )

    def correction(self, correction_id):
        return (
            correction_id,
            self.mostly(self.random.randint(0, 150), [None, 9000, 1, 1, 1, 1], 0.3),
            self.mostly("AMEND", ["CANCEL", "CANCEL", "amend", None], 0.08),
            self.random.choice(BASE_TIMESTAMPS)
            + timedelta(seconds=self.random.randint(0, 3)),
            self.mostly(None, [-9, 0, 12], 0.4),
            self.mostly(None, [99.5, 100.25, *EDGE_CASE_NUMBERS], 0.4),
            self.mostly(None, EDGE_CASE_STRINGS, 0.2),
        )

    def order(self, order_id):
        _, isin, venue = self.listing()
        replaced_id_overrides = {
            10: 10,
            11: 12,
            12: 13,
            13: 11,
            14: 11,
            15: 16,
            16: 15,
            100: None,
        }
        replaced_id = (
            order_id - 1 if 100 < order_id < 240 else self.mostly(None, range(450), 0.4)
        )
        return (
            order_id,
            replaced_id_overrides.get(order_id, replaced_id),
            self.mostly(self.random.randint(0, 4), [None]),
            self.random.choice(["SWEEP", "PASSIVE", "sweep", None]),
            isin,
            self.mostly(venue, [None, "XOFF"]),
            self.mostly(self.time(), [None]),
            self.mostly(self.random.randint(-60, 60), [None, 0]),
        )

    def tables(self):
        fills = [self.execution(trade_id) for trade_id in range(1500)]
        executions = [row for row in fills if row[4] == CONTINUOUS]
        executions += self.with_copies([row for row in fills if row[4] != CONTINUOUS])
        currencies = {"AAA": "EUR", "BBB": "CHF", "CCC": None, "A": "SEK"}
        refdata = [
            (key, isin, currencies.get(isin, "GBP"), f"{isin}, {venue}", venue)
            for key, isin, venue in LISTINGS
        ]
        rates = [
            (
                currency,
                date(2024, 3, day),
                self.mostly(self.random.uniform(0.5, 2), EDGE_CASE_NUMBERS, 0.3),
            )
            for currency in ("CHF", "GBP", "EUR")
            for day in (1, 5, 5, 7, 8, 8)
        ]
        return {
            schemas.EXECUTIONS: executions,
            schemas.MARKETDATA: self.with_copies(
                [self.quote() for _ in range(6000)] + self.hourly_quotes()
            ),
            schemas.REFDATA: refdata
            + [(8, "BBB", "GBP", "", None), (None, None, None, None, None)],
            schemas.EXECUTION_FEED: self.with_copies(
                [self.message(row) for row in self.random.choices(fills, k=2500)]
            ),
            schemas.TRADE_CORRECTIONS: self.with_copies(
                [self.correction(i) for i in range(400)]
            ),
            schemas.PARENT_ORDERS: [self.order(order_id) for order_id in range(400)],
            schemas.FX_RATES: rates,
        }


def make_arrow_table(schema: schemas.TableSchema, rows: list[tuple]) -> pa.Table:
    """Build a typed Arrow table from tuples, filling missing trailing columns with nulls."""
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in schema.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.types, row)) for row in rows], arrow_schema
    )


def write_table(
    folder: Path,
    schema: schemas.TableSchema,
    rows: list[tuple],
    file_name: str | None = None,
) -> str:
    path = folder / (file_name or f"{schema.name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def generate_edge_case_rows(seed: int = 7) -> dict[schemas.TableSchema, list[tuple]]:
    return _EdgeCaseGenerator(seed).tables()


def write_edge_case_tables(folder: Path, seed: int = 7, keep_rows: bool = True) -> str:
    for schema, rows in generate_edge_case_rows(seed).items():
        write_table(folder, schema, rows if keep_rows else [])
    return str(folder)
