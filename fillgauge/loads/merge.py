"""Upsert the latest venue messages into the trade table.

The merge and correction jobs share one table. A trade always reflects its latest message with all
corrections applied, so the two jobs can run in either order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, struct, when

from fillgauge.functions.numbers import nan_to_null
from fillgauge.loads.corrections import (
    NUM_AMENDMENTS,
    clear_pending_corrections,
    trade_table,
    with_recorded_corrections,
)
from fillgauge.loads.feed import (
    DEDUP_ORDER,
    REPORTED_COLUMNS,
    get_latest_messages,
    parse_messages,
)
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.scratch import materialize
from fillgauge.sources.stored import DELETED_COLUMN, KeyedTable

_TRADE_KEY = ["trade_id"]


def last_message_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each trade's last merged sort key, stored separately to avoid rewriting unchanged trades."""
    return KeyedTable(spark, f"{folder}/last_messages", key=_TRADE_KEY)


def _get_new_messages(feed: DataFrame, last_messages: KeyedTable) -> DataFrame:
    """Return each trade's latest ``message``, unless it or a later one has already been merged."""
    latest = get_latest_messages(parse_messages(feed)).select(
        *_TRADE_KEY, struct(*DEDUP_ORDER).alias("message")
    )
    latest = materialize(latest, "messages")
    if not last_messages.exists():
        return latest
    previous = last_messages.read(among=latest.select(*_TRADE_KEY)).withColumnRenamed(
        "message", "earlier"
    )
    new_messages = latest.join(previous, _TRADE_KEY, "left").filter(
        "earlier is null or message > earlier"
    )
    return materialize(new_messages.drop("earlier"), "messages")


def _comparison_values() -> Column:
    """Return a struct of the columns used for change detection."""
    return struct(*REPORTED_COLUMNS, DELETED_COLUMN)


def _apply_messages(df: DataFrame, new_messages: DataFrame, folder: str) -> DataFrame:
    """Update each row from its ``message``, which must be in ``new_messages``, then apply recorded corrections."""
    updated = df.withColumns({name: col("message")[name] for name in REPORTED_COLUMNS})
    return with_recorded_corrections(
        updated.drop("message"), new_messages.select(*_TRADE_KEY), folder
    )


def _filter_effective_updates(
    target: DataFrame, new_messages: DataFrame, folder: str
) -> DataFrame:
    """Return messages that insert a trade or change any of its rows. ``_differs`` is null for inserts."""
    matched = _apply_messages(
        lookup_join(target, new_messages, _TRADE_KEY, "inner"), new_messages, folder
    )
    change_flags = matched.groupBy(*_TRADE_KEY).agg(
        bool_or(~col("before").eqNullSafe(_comparison_values())).alias("_differs")
    )
    return new_messages.join(change_flags, _TRADE_KEY, "left").filter(
        "_differs is null or _differs"
    )


def _build_upsert_rows(
    trades: KeyedTable, new_messages: DataFrame, folder: str
) -> DataFrame:
    """Return all rows of each new or changed trade, with their ``outcome``.

    Change detection runs once for the whole batch, as a separate job. Under a union, Spark would allocate
    tasks by compressed size and give a branch containing only trade IDs a single task.
    """
    target = trades.read_with_deleted().withColumn("before", _comparison_values())
    upserts = materialize(
        _filter_effective_updates(target, new_messages, folder), "messages"
    )
    updates = lookup_join(target, upserts.filter("_differs"), _TRADE_KEY, "inner")
    inserts = upserts.filter("_differs is null").withColumn(DELETED_COLUMN, lit(False))
    corrected = _apply_messages(
        union_by_name(updates, inserts).drop("_differs"), upserts, folder
    )

    before = col("before")
    old, new = (
        values.withField("price", nan_to_null(values["price"]))
        for values in (before, _comparison_values())
    )
    outcome = (
        when(before.isNull(), "inserted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return corrected.withColumn("outcome", outcome).drop("before")


def merge_feed(feed: DataFrame, folder: str) -> DataFrame:
    """Upsert the feed into the folder's :func:`trade_table` and return the table with each row's ``outcome``.

    All rows of a matched trade are updated with the reported values, including nulls; other columns are
    preserved. Unmatched trades are inserted. Recorded corrections still apply, including those that arrived
    before their trade. NaN prices are returned as null.

    Only changed trades are written. An interrupted merge is safe to retry, and replaying the same or an
    older batch leaves trades unchanged.
    """
    trades = trade_table(feed.sparkSession, folder)
    last_messages = last_message_table(feed.sparkSession, folder)
    new_messages = _get_new_messages(feed, last_messages)
    changes = materialize(_build_upsert_rows(trades, new_messages, folder), "changes")
    trades.merge(changes.drop("outcome"))
    clear_pending_corrections(
        changes.filter("outcome = 'inserted'").select(*_TRADE_KEY), folder
    )
    # Mark messages as merged last, so a retry after a partial failure reprocesses them.
    last_messages.merge(new_messages)

    unchanged = lookup_join(
        trades.read(), changes.select(*_TRADE_KEY).distinct(), _TRADE_KEY, "left_anti"
    )
    current = union_by_name(unchanged, changes.filter(~col(DELETED_COLUMN))).fillna(
        {"outcome": "unchanged"}
    )
    return current.withColumn("price", nan_to_null("price")).drop(
        DELETED_COLUMN, NUM_AMENDMENTS
    )
