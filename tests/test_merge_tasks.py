"""Test that a large feed merge is distributed across Spark tasks."""

from pyspark.sql.functions import col, when

from fillgauge.loads.corrections import trade_table
from fillgauge.loads.merge import merge_feed
from fillgauge.session import scoped_settings
from tests.support import recorded_tasks, collect_sorted_rows

EIGHT_TASKS_NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def test_feed_merge_avoids_task_skew(spark, tmp_path):
    num_trades = 40_000
    fills = spark.range(num_trades, numPartitions=8).selectExpr(
        "id as trade_id",
        "md5(string(id)) as isin",
        "'XA' as venue",
        "timestamp_ntz'2024-01-02 09:00:00' as tradetime",
        "'OFF_BOOK' as phase",
        "xxhash64(id) as quantity",
        "sqrt(id) as price",
    )
    trade_table(spark, str(tmp_path)).replace(fills.filter("trade_id % 100 != 0"))
    feed_price = when(col("trade_id") % 100 == 1, -1.0).otherwise(col("price"))
    trade_time = col("tradetime")
    feed = fills.withColumns(
        {
            "price": feed_price,
            "received_at": trade_time,
            "tradetime": trade_time.cast("string"),
        }
    )
    with scoped_settings(spark, EIGHT_TASKS_NO_BROADCAST_CONF), recorded_tasks(
        spark
    ) as tasks:
        outcome_counts = collect_sorted_rows(
            merge_feed(feed, str(tmp_path)).groupBy("outcome").count()
        )
    assert outcome_counts == [
        ("inserted", 400),
        ("unchanged", 39_200),
        ("updated", 400),
    ]
    assert max(task["shuffles"] for task in tasks) < num_trades / 2
