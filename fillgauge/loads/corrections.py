"""Apply trade amendments and cancellations, which may arrive duplicated and out of order.

Each batch is recorded in a ledger, and a trade is always corrected from its full ledger history. The
result is therefore independent of batching, arrival order and redelivery. Small batches are
broadcast, so the stored trades are scanned but not shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from fillgauge.functions.trading import finite_slippage
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import lookup_join
from fillgauge.plans.trades import TRADE_IDENTITY
from fillgauge.scratch import materialize
from fillgauge.sources.stored import DELETED_COLUMN, KeyedTable

AMEND, CANCEL = "AMEND", "CANCEL"
NUM_AMENDMENTS = "num_amendments"
CORRECTION_ORDER = ["corrected_at", "correction_id"]
# Maps each amendable trade column to the correction column that overrides it when non-null.
AMENDMENT_COLUMN_MAP = {"quantity": "new_quantity", "price": "new_price"}


def trade_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of booked trades, which feed merges and corrections update by trade id."""
    return KeyedTable(spark, f"{folder}/booked_trades", key=["trade_id"])


def score_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of slippage scores."""
    return KeyedTable(spark, f"{folder}/scores", key=["trade_id"])


def ledger_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ledger of all valid corrections received."""
    return KeyedTable(spark, f"{folder}/corrections", key=["correction_id"])


def set_aside_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the quarantine table of corrections that could not be applied, with the reason in ``problem``."""
    return KeyedTable(spark, f"{folder}/corrections_set_aside", key=["correction_id"])


def _has_known_type() -> Column:
    return coalesce(col("correction_type").isin(AMEND, CANCEL), lit(False))


def _distinct_trade_ids(df: DataFrame) -> DataFrame:
    return filter_not_null(df, "trade_id").select("trade_id").distinct()


def get_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return deduplicated corrections with a trade id and a known type. Redeliveries are exact duplicates."""
    valid_corrections = filter_not_null(corrections, "trade_id").filter(
        _has_known_type()
    )
    return valid_corrections.select(
        "trade_id", "correction_type", *CORRECTION_ORDER, *AMENDMENT_COLUMN_MAP.values()
    ).distinct()


def aggregate_corrections(valid_corrections: DataFrame) -> DataFrame:
    """Return each trade's cancellation flag, amendment count, and latest non-null new quantity and price."""
    sort_key = struct(*CORRECTION_ORDER)
    return valid_corrections.groupBy("trade_id").agg(
        bool_or(col("correction_type") == CANCEL).alias(DELETED_COLUMN),
        count_if(col("correction_type") == AMEND).alias(NUM_AMENDMENTS),
        *[
            max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
            for name in AMENDMENT_COLUMN_MAP.values()
        ],
    )


def with_recorded_corrections(
    df: DataFrame, trade_ids: DataFrame, folder: str
) -> DataFrame:
    """Apply the ledger's corrections to ``df``. Every trade id in ``df`` must be in ``trade_ids``."""
    ledger = ledger_table(df.sparkSession, folder)
    if not ledger.exists():
        return df
    net_corrections = materialize(
        aggregate_corrections(ledger.read(among=trade_ids)), "corrections"
    )
    joined = lookup_join(
        df.drop(NUM_AMENDMENTS),
        net_corrections.withColumnRenamed(DELETED_COLUMN, "is_cancelled"),
        ["trade_id"],
    )
    updated_columns = {
        name: coalesce(new_name, name)
        for name, new_name in {
            **AMENDMENT_COLUMN_MAP,
            DELETED_COLUMN: "is_cancelled",
        }.items()
    }
    return joined.withColumns(updated_columns).drop(
        *AMENDMENT_COLUMN_MAP.values(), "is_cancelled"
    )


def _record_and_apply_corrections(
    table: KeyedTable, corrections: DataFrame, folder: str
) -> DataFrame:
    """Upsert valid corrections into the ledger and return the corrected ``table`` rows for the affected trades."""
    valid_corrections = materialize(get_valid_corrections(corrections), "corrections")
    ledger_table(corrections.sparkSession, folder).merge(valid_corrections)
    trade_ids = _distinct_trade_ids(valid_corrections)
    return with_recorded_corrections(
        table.read_with_deleted(among=trade_ids), trade_ids, folder
    )


def apply_corrections(corrections: DataFrame, folder: str) -> DataFrame:
    """Amend and delete trades in the :func:`trade_table`, and return its rows with ``num_amendments``.

    Cancellations are permanent, and only the corrected trades are written. Corrections with an unknown
    type or trade are quarantined in the :func:`set_aside_table`. Those for an unknown trade are released
    when a merge inserts that trade, or when they are redelivered after it is booked.
    """
    spark = corrections.sparkSession
    trades = trade_table(spark, folder)
    matched_trades = trades.read_with_deleted(among=_distinct_trade_ids(corrections))
    booked_ids = _distinct_trade_ids(matched_trades).withColumn("is_booked", lit(True))
    quarantine_reason = when(~_has_known_type(), "unknown_type").when(
        col("is_booked").isNull(), "unknown_trade"
    )
    checked_corrections = lookup_join(
        corrections.distinct(), booked_ids, ["trade_id"]
    ).withColumn("problem", quarantine_reason)
    set_aside_table(spark, folder).merge(
        checked_corrections.drop("is_booked").withColumn(
            DELETED_COLUMN, col("problem").isNull()
        )
    )

    trades.merge(_record_and_apply_corrections(trades, corrections, folder))
    return trades.read().withColumn(NUM_AMENDMENTS, coalesce(NUM_AMENDMENTS, lit(0)))


def clear_pending_corrections(booked_ids: DataFrame, folder: str) -> None:
    """Delete the ``unknown_trade`` corrections for these booked trades from the :func:`set_aside_table`."""
    quarantine = set_aside_table(booked_ids.sparkSession, folder)
    if quarantine.exists():
        pending_corrections = quarantine.read(among=booked_ids).filter(
            col("problem") == "unknown_trade"
        )
        quarantine.merge(pending_corrections.withColumn(DELETED_COLUMN, lit(True)))


def store_scores(scored_trades: DataFrame, folder: str) -> None:
    """Overwrite the :func:`score_table`, storing each score's bid and ask so restatement needs no quote data."""
    scores = scored_trades.select(
        *TRADE_IDENTITY, *AMENDMENT_COLUMN_MAP, "best_bid", "best_ask", "slippage"
    )
    score_table(scores.sparkSession, folder).replace(
        scores.withColumn("booked_slippage", col("slippage"))
    )


def restate_scores(corrections: DataFrame, folder: str) -> DataFrame:
    """Rescore amended trades and delete cancelled trades in the :func:`score_table`, leaving other rows unchanged.

    Returns every trade corrected so far, with its original and current slippage.
    """
    scores = score_table(corrections.sparkSession, folder)
    corrected_scores = _record_and_apply_corrections(scores, corrections, folder)
    scores.merge(
        corrected_scores.withColumn(
            "slippage", when(~col(DELETED_COLUMN), finite_slippage())
        )
    )
    return filter_not_null(scores.read_with_deleted(), NUM_AMENDMENTS).select(
        *TRADE_IDENTITY,
        col(DELETED_COLUMN).alias("cancelled"),
        col("booked_slippage").alias("old_slippage"),
        col("slippage").alias("new_slippage"),
    )
