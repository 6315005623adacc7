"""Load and maintenance jobs that run on a directory of input tables.

Tables are written to ``output_dir``, or to scratch space if it is omitted. Incremental jobs initialise
their table from the executions on the first run and merge into it on subsequent runs.
"""

from pyspark.sql import DataFrame, SparkSession

from fillgauge.loads import corrections, feed, history, merge, tape
from fillgauge.plans.scoring import score_trades
from fillgauge.scratch import create_scratch_folder
from fillgauge.sources.schemas import EXECUTION_FEED
from fillgauge.sources.tables import Tables, table_path


def _init_trade_table(tables: Tables, folder: str) -> None:
    trades = corrections.trade_table(tables.spark, folder)
    if not trades.exists():
        trades.replace(tables.executions)


def load_execution_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load venue messages into a typed trade table and a quarantine table, and return each message's status."""
    folder = output_dir or create_scratch_folder(spark, "feed")
    return feed.load_feed(
        spark, table_path(data_dir, EXECUTION_FEED), folder
    ).statuses()


def upsert_feed_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise the trade table if needed and upsert the latest venue messages into it."""
    tables = Tables(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark, "merge")
    _init_trade_table(tables, folder)
    return merge.merge_feed(tables.execution_feed, folder)


def reconcile_feed_with_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation breaks between venue messages and booked trades."""
    tables = Tables(spark, data_dir)
    return feed.find_breaks(tables.executions, tables.execution_feed)


def apply_trade_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise the trade table if needed, apply amendments and cancellations, and return the active trades."""
    tables = Tables(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark, "corrections")
    _init_trade_table(tables, folder)
    return corrections.apply_corrections(tables.trade_corrections, folder)


def restate_corrected_slippage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the slippage scores, restate them after corrections, and return the old and new scores."""
    tables = Tables(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark, "restatement")
    if not corrections.score_table(spark, folder).exists():
        corrections.store_scores(score_trades(*tables.report_inputs), folder)
    return corrections.restate_scores(tables.trade_corrections, folder)


def trade_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return every version of each trade with its validity interval."""
    tables = Tables(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark, "history")
    return history.store_version_history(
        tables.executions, tables.trade_corrections, folder
    )


def prepare_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return continuous-trading quotes with their one-second bucket, instrument and join key."""
    tables = Tables(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark, "quotes")
    return tape.store_prepared_quotes(tables.marketdata, tables.refdata, folder)


def quote_evidence_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the raw quotes used to derive the report's prices."""
    tables = Tables(spark, data_dir)
    folder = output_dir or create_scratch_folder(spark, "evidence")
    return tape.store_quote_evidence(*tables.report_inputs, folder)


def compact_quote_tape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the tape with consecutive unchanged quotes collapsed into runs."""
    return tape.store_compact_tape(
        Tables(spark, data_dir).marketdata,
        output_dir or create_scratch_folder(spark, "tape"),
    )
