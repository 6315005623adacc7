"""Load raw venue fill messages and reconcile them with booked trades."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from fillgauge.functions.numbers import nan_to_null
from fillgauge.functions.times import calendar_date
from fillgauge.operators.columns import filter_not_null
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.scratch import materialize
from fillgauge.sources.published import write_parquet
from fillgauge.sources.schemas import EXECUTION_FEED, require_types
from fillgauge.sources.tables import scan_parquet

# Fill attributes reported by the venue.
REPORTED_COLUMNS = ["isin", "venue", "tradetime", "phase", "quantity", "price"]
# Deduplication keeps the message that sorts last by these columns for each trade.
DEDUP_ORDER = [
    "received_at",
    "price",
    "quantity",
    "tradetime",
    "isin",
    "venue",
    "phase",
]
# Lineage columns distinguish identical messages and are stable across retries.
LINEAGE_COLUMNS = ["source_file", "source_row"]
MESSAGE_COLUMNS = [
    "trade_id",
    "isin",
    "venue",
    "raw_tradetime",
    *REPORTED_COLUMNS[2:],
    "received_at",
]

# yyyy-MM-dd HH:mm:ss with a space or T, and an optional fraction of one to nine digits.
_FEED_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,9})?\z"


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse ``tradetime``, setting invalid values to null and keeping the original in ``raw_tradetime``."""
    raw = col("raw_tradetime")
    parsed = when(raw.rlike(_FEED_TIME_PATTERN), raw.try_cast("timestamp_ntz"))
    renamed = feed.withColumnRenamed("tradetime", "raw_tradetime")
    return renamed.withColumns({"tradetime": parsed, "price": nan_to_null("price")})


def rejection_reason() -> Column:
    """Return the rejection reason for a parsed message, or null if it is valid."""
    return when(col("trade_id").isNull(), "no_id").when(
        col("tradetime").isNull(), "bad_time"
    )


def get_latest_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest valid message for each trade, including any ``extra_columns``."""
    valid_messages = messages.filter(rejection_reason().isNull())
    latest = valid_messages.groupBy("trade_id").agg(
        F.max(struct(*DEDUP_ORDER, *extra_columns)).alias("message")
    )
    return latest.select("trade_id", "message.*")


@dataclass(frozen=True)
class FeedLoadResult:
    """Messages from one load, split by outcome. Each message is in exactly one DataFrame."""

    accepted: DataFrame
    quarantined: DataFrame
    superseded: DataFrame

    def statuses(self) -> DataFrame:
        """Return every message with its ``status``: accepted, superseded, or its quarantine reason."""
        return union_by_name(
            self.accepted.withColumn("status", lit("accepted")),
            self.quarantined.withColumnRenamed("reason", "status"),
            self.superseded.withColumn("status", lit("superseded")),
        ).select(*MESSAGE_COLUMNS, "status")


def load_feed(spark: SparkSession, feed_path: str, output_dir: str) -> FeedLoadResult:
    """Write each trade's latest message to ``trades``, partitioned by date, and invalid messages to ``quarantine``.

    Rows include their source file and row index. The load is idempotent: a rerun overwrites both tables.
    """
    feed = scan_parquet(spark, feed_path, EXECUTION_FEED)
    require_types(feed, EXECUTION_FEED)
    lineage = dict(
        zip(LINEAGE_COLUMNS, (col("_metadata.file_path"), col("_metadata.row_index")))
    )
    messages = materialize(
        parse_messages(feed.withColumns(lineage)).select(
            *MESSAGE_COLUMNS, *LINEAGE_COLUMNS
        ),
        "messages",
    )

    latest = get_latest_messages(messages, "raw_tradetime", *LINEAGE_COLUMNS).select(
        *messages.columns
    )
    with_date = latest.withColumn("date", calendar_date("tradetime")).hint(
        "rebalance", "date"
    )
    accepted = write_parquet(with_date, f"{output_dir}/trades", ["date"])
    rejected = filter_not_null(
        messages.withColumn("reason", rejection_reason()), "reason"
    )
    quarantined = write_parquet(rejected, f"{output_dir}/quarantine")

    # Only trades with multiple messages can have superseded ones, so skip the comparison for the rest.
    valid_messages = messages.filter(rejection_reason().isNull())
    duplicate_ids = valid_messages.groupBy("trade_id").count().filter("count > 1")
    accepted_lineage = accepted.join(duplicate_ids, "trade_id", "left_semi").select(
        "trade_id", struct(*LINEAGE_COLUMNS).alias("winner")
    )
    superseded = lookup_join(
        valid_messages, accepted_lineage, ["trade_id"], "inner"
    ).filter(struct(*LINEAGE_COLUMNS) != col("winner"))
    return FeedLoadResult(accepted, quarantined, superseded.drop("winner"))


def find_breaks(executions: DataFrame, feed: DataFrame) -> DataFrame:
    """Reconcile booked trades with the latest venue messages and return one classified break per mismatched trade ID."""
    booked = (
        filter_not_null(executions, "trade_id")
        .withColumn("price", nan_to_null("price"))
        .groupBy("trade_id")
        .agg(
            count("*").alias("bookings"),
            F.max(struct(*REPORTED_COLUMNS)).alias("booked"),
        )
    )
    differing_columns = concat_ws(
        ",",
        *[
            when(~col(name).eqNullSafe(col("booked")[name]), name)
            for name in REPORTED_COLUMNS
        ],
    )
    break_type = (
        when(col("bookings") > 1, "booked_twice")
        .when(col("bookings").isNull(), "not_booked")
        .when(col("tradetime").isNull(), "not_reported")
        .when(differing_columns != "", "differs")
    )
    joined = booked.join(get_latest_messages(parse_messages(feed)), "trade_id", "full")
    return filter_not_null(
        joined.withColumn("break_type", break_type), "break_type"
    ).select(
        "trade_id",
        "break_type",
        when(col("break_type") == "differs", differing_columns).alias(
            "differing_columns"
        ),
    )
