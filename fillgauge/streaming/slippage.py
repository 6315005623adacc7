"""Streaming slippage scores that are updated when late quotes arrive.

A stream-stream join would have to keep every raw quote in state and could not retract a score. Instead,
quotes are aggregated into the one-second book, and each micro-batch is joined to stored tables:
new trades to the book, and updated quote buckets to the scores.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from fillgauge.functions.times import round_time
from fillgauge.functions.trading import finite_slippage
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.plans.book import best_prices
from fillgauge.plans.quotes import get_keyed_quotes
from fillgauge.plans.scoring import ISIN_VENUE_KEY
from fillgauge.plans.trades import TRADE_IDENTITY, filter_by_phase
from fillgauge.scratch import cached
from fillgauge.sources.stored import MAX_VERSIONS, KeyedTable
from fillgauge.streaming.book import (
    upsert_quote_buckets,
    create_minute_table,
    merge_stored_quotes,
)
from fillgauge.streaming.pruning import build_minute_filter, with_date_and_minute
from fillgauge.streaming.runtime import StreamingTable, StreamOutput, start

_BUCKET_KEY_COLUMNS = ["time", *ISIN_VENUE_KEY]
_PRICE_COLUMNS = ["best_bid", "best_ask"]
_FILL_COLUMNS = ["trade_id", "tradetime", "quantity", "price"]
# Trade ids can be null or duplicated, so scores use the trade's row id and batch id as a surrogate key.
_ARRIVAL_COLUMNS = ["arrival_row", "arrival_batch"]


def _preaggregate_batch(batch_df: DataFrame) -> DataFrame:
    """Aggregate quotes into buckets and keep every trade, with a non-null ``arrival_row``, in a single pass."""
    numbered = batch_df.withColumn(
        "arrival_row", when(col("is_trade"), monotonically_increasing_id())
    )
    grouped = numbered.groupBy(*_BUCKET_KEY_COLUMNS, *_FILL_COLUMNS, "arrival_row")
    num_quotes = count_if(col("is_trade").isNull()).alias("num_quotes")
    return with_date_and_minute(grouped.agg(*best_prices(), num_quotes), "time")


@contextmanager
def _upsert_and_get_buckets(
    book: KeyedTable, news: DataFrame, batch_id: int
) -> Iterator[DataFrame]:
    """Upsert a batch's quotes into ``book`` and yield the one-second buckets to join its trades to.

    ``news`` is the cached output of :func:`_preaggregate_batch`.
    """
    is_trade = col("arrival_row").isNotNull()
    if book.exists():
        # Treat each trade as a bucket with no quotes, so a single read of the book covers trades and quotes.
        with cached(
            merge_stored_quotes(
                book, news.withColumn("num_trades", is_trade.cast("int"))
            )
        ) as buckets:
            upsert_quote_buckets(book, buckets.drop("num_trades"), batch_id)
            yield buckets.filter("num_trades > 0")
    else:
        # The first batch may contain a large backlog. Its buckets need no further aggregation and are already cached.
        buckets = merge_stored_quotes(book, news.filter(~is_trade), distinct=True)
        upsert_quote_buckets(book, buckets, batch_id)
        yield buckets


def _find_revised_trades(scores: DataFrame, quote_buckets: DataFrame) -> DataFrame:
    """Return stored trades whose bid is raised or ask is lowered by a batch's quotes, with the updated prices."""
    new_prices = quote_buckets.select(
        *_BUCKET_KEY_COLUMNS, struct(*_PRICE_COLUMNS).alias("new")
    )
    bid = greatest("best_bid", "new.best_bid")
    ask = least("best_ask", "new.best_ask")
    is_unchanged = bid.eqNullSafe(col("best_bid")) & ask.eqNullSafe(col("best_ask"))
    changed = lookup_join(scores, new_prices, _BUCKET_KEY_COLUMNS, "inner").filter(
        ~is_unchanged
    )
    return changed.withColumns({"best_bid": bid, "best_ask": ask}).drop("new")


def maintain_trade_scores(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    output: StreamOutput,
) -> StreamingTable:
    """Maintain one row per continuous trade, with its slippage and the bid and ask of its one-second bucket.

    Trades without a matching quote are included.
    """
    spark = executions.sparkSession
    book = create_minute_table(spark, f"{output.folder}/book", _BUCKET_KEY_COLUMNS)
    scores = create_minute_table(spark, f"{output.folder}/scores", _ARRIVAL_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if scores.has_batch(batch_id):
            return
        with cached(_preaggregate_batch(batch_df)) as updates, _upsert_and_get_buckets(
            book, updates, batch_id
        ) as buckets:
            is_trade = col("arrival_row").isNotNull()
            arrival_batch = lit(batch_id).cast("long").alias("arrival_batch")
            trades = updates.filter(is_trade).select(
                *_BUCKET_KEY_COLUMNS,
                *_FILL_COLUMNS,
                "arrival_row",
                arrival_batch,
                "date",
                "minute",
            )

            enriched = lookup_join(
                trades,
                buckets.select(*_BUCKET_KEY_COLUMNS, *_PRICE_COLUMNS),
                _BUCKET_KEY_COLUMNS,
            )
            if scores.exists():
                new_quotes = updates.filter(~is_trade)
                affected = scores.read(
                    build_minute_filter(new_quotes),
                    among=new_quotes.select(*_BUCKET_KEY_COLUMNS),
                )
                enriched = union_by_name(
                    enriched, _find_revised_trades(affected, new_quotes)
                )
            scores.add(
                enriched.withColumn("slippage", finite_slippage()).hint(
                    "rebalance", "date"
                ),
                batch_id,
            )
        scores.compact(MAX_VERSIONS)

    trades_and_quotes = union_by_name(
        filter_by_phase(executions).withColumns(
            {"time": round_time("tradetime"), "is_trade": lit(True)}
        ),
        get_keyed_quotes(marketdata, refdata),
    ).select(
        *_BUCKET_KEY_COLUMNS,
        *_FILL_COLUMNS,
        "is_trade",
        "best_bid_price",
        "best_ask_price",
    )
    query = start(
        spark, trades_and_quotes.writeStream.foreachBatch(process_batch), output
    )
    return StreamingTable(
        query,
        lambda: scores.read().select(*TRADE_IDENTITY, *_PRICE_COLUMNS, "slippage"),
    )
