"""The per-second order book, incrementally updated from the quote stream.

A late quote can update any one-second bucket, so Spark's state store would grow without bound.
The stored table holds the state instead, and each micro-batch reads only the buckets it affects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fillgauge.operators.joins import union_by_name
from fillgauge.plans.book import best_prices
from fillgauge.plans.quotes import get_keyed_quotes
from fillgauge.scratch import cached
from fillgauge.sources.stored import MAX_VERSIONS, KeyedTable
from fillgauge.streaming.pruning import build_minute_filter, with_date_and_minute
from fillgauge.streaming.runtime import StreamingTable, StreamOutput, start


def create_minute_table(
    spark: SparkSession, path: str, key_columns: Sequence[str]
) -> KeyedTable:
    """Create a table for :func:`with_date_and_minute` output, partitioned by date and sorted by minute for pruning."""
    return KeyedTable(
        spark, path, key_columns, partition_by=["date"], sort_by=["minute"]
    )


def merge_stored_quotes(
    book: KeyedTable, buckets: DataFrame, distinct: bool = False
) -> DataFrame:
    """Merge a batch's buckets with the matching stored buckets, keeping the best prices and summing ``num_`` columns.

    ``num_new`` counts the batch's quotes. Set ``distinct`` for unique keys to skip aggregation until the table exists.
    """
    new_buckets = buckets.withColumn("num_new", col("num_quotes"))
    group_columns = [*book.key, "date", "minute"]
    count_columns = [name for name in new_buckets.columns if name.startswith("num_")]
    dfs = [new_buckets]
    if book.exists():
        dfs.append(
            book.read(build_minute_filter(buckets), among=buckets.select(*book.key))
        )
    elif distinct:
        return new_buckets.select(
            *group_columns, "best_bid", "best_ask", *count_columns
        )
    return (
        union_by_name(*dfs)
        .groupBy(*group_columns)
        .agg(
            F.max("best_bid").alias("best_bid"),
            F.min("best_ask").alias("best_ask"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
    )


def upsert_quote_buckets(
    book: KeyedTable, merged_buckets: DataFrame, batch_id: int
) -> None:
    """Upsert the buckets from :func:`merge_stored_quotes` that have new quotes. Committed batches are skipped."""
    if not book.has_batch(batch_id):
        book.add(
            merged_buckets.filter("num_new > 0")
            .drop("num_new")
            .hint("rebalance", "date"),
            batch_id,
        )
    book.compact(MAX_VERSIONS)


def maintain_second_book(
    marketdata: DataFrame, refdata: DataFrame, output: StreamOutput
) -> StreamingTable:
    """Start a stream that maintains the best bid, best ask and quote count per instrument, venue and second."""
    spark = marketdata.sparkSession
    book = create_minute_table(
        spark, f"{output.folder}/second_book", ["isin_venue", "time"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_book = batch_df.groupBy(*book.key).agg(
            *best_prices(), count("*").alias("num_quotes")
        )
        with cached(with_date_and_minute(batch_book, "time")) as buckets:
            upsert_quote_buckets(book, merge_stored_quotes(book, buckets), batch_id)

    quotes = get_keyed_quotes(marketdata, refdata).select(
        *book.key, "best_bid_price", "best_ask_price"
    )
    query = start(spark, quotes.writeStream.foreachBatch(process_batch), output)
    return StreamingTable(query, lambda: book.read().drop("date", "minute"))
