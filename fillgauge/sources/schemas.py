"""Input table schemas and schema validation."""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from fillgauge.errors import SchemaError

# Values of an execution's ``phase`` and of a quote's ``market_state``.
CONTINUOUS_TRADING = "CONTINUOUS_TRADING"
CLOSING_AUCTION = "CLOSING_AUCTION"


@dataclass(frozen=True, eq=False)
class TableSchema:
    """Schema of an input table, with columns required by every job and optional columns used by some."""

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of every column."""
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())


EXECUTIONS = TableSchema(
    "executions",
    required={
        "trade_id": "bigint",
        "isin": "string",
        "venue": "string",
        "tradetime": "timestamp_ntz",
        "phase": "string",
        "quantity": "bigint",
        "price": "double",
    },
    optional={"order_id": "bigint", "remark": "string"},
)
MARKETDATA = TableSchema(
    "marketdata",
    required={
        "listing_id": "bigint",
        "primary_mic": "string",
        "event_timestamp": "timestamp_ntz",
        "market_state": "string",
        "best_bid_price": "double",
        "best_ask_price": "double",
    },
    optional={"best_bid_size": "bigint", "best_ask_size": "bigint"},
)
EXECUTIONS_WEEK3 = replace(EXECUTIONS, name="executions_week3", optional={})
MARKETDATA_WEEK3 = replace(MARKETDATA, name="marketdata_week3")
REFDATA = TableSchema(
    "refdata",
    required={
        "id": "bigint",
        "isin": "string",
        "currency": "string",
        "primary_ticker": "string",
        "primary_mic": "string",
    },
)
EXECUTION_FEED = TableSchema(
    "execution_feed",
    required={
        **EXECUTIONS.required,
        "tradetime": "string",
        "received_at": "timestamp_ntz",
    },
)
TRADE_CORRECTIONS = TableSchema(
    "trade_corrections",
    required={
        "correction_id": "bigint",
        "trade_id": "bigint",
        "correction_type": "string",
        "corrected_at": "timestamp_ntz",
        "new_quantity": "bigint",
        "new_price": "double",
    },
    optional={"reason": "string"},
)
PARENT_ORDERS = TableSchema(
    "parent_orders",
    required={
        "order_id": "bigint",
        "replaces_order_id": "bigint",
        "account_id": "bigint",
        "strategy": "string",
        "isin": "string",
        "venue": "string",
        "arrival_time": "timestamp_ntz",
        "order_quantity": "bigint",
    },
)
FX_RATES = TableSchema(
    "fx_rates",
    required={"currency": "string", "rate_date": "date", "eur_per_unit": "double"},
)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``SchemaError`` if this produces duplicates."""
    names = [name.lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(
            f"Column names clash once lower-cased: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, table_name: str, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` listing any ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def require_types(df: DataFrame, schema: TableSchema) -> None:
    """Raise ``SchemaError`` if a required column is missing or does not exactly match its declared type."""
    require_columns(df, schema.name, schema.required)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {sql_type}"
        for name, sql_type in schema.required.items()
        if actual_types[name] != sql_type
    ]
    if mismatches:
        raise SchemaError(
            f"{schema.name} has columns of the wrong type: {'; '.join(mismatches)}"
        )
