"""End-to-end batch job that builds a CSV report from three Parquet inputs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fillgauge.plans.book import DEFAULT_SERIES_KEY
from fillgauge.plans.checks import (
    require_no_column_conflicts,
    require_same_time_type,
    require_unique_trades,
)
from fillgauge.plans.profile import (
    compute_run_counts,
    compute_statistics_from_counts,
    summarize_run_counts,
)
from fillgauge.plans.quotes import filter_by_market_state, get_quoted_keys
from fillgauge.plans.report import ADDED_COLUMNS, execution_quality_report, sort_report
from fillgauge.plans.trades import filter_by_phase
from fillgauge.scratch import materialize
from fillgauge.sources.csv_files import read_csv, write_csv
from fillgauge.sources.figures import write_metrics
from fillgauge.sources.schemas import (
    CONTINUOUS_TRADING,
    EXECUTIONS,
    MARKETDATA,
    REFDATA,
)
from fillgauge.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """Outputs of an export run. Both DataFrames are read back from the written files."""

    report_folder: str
    report: DataFrame
    profile: DataFrame
    statistics: dict[str, int]


def export_report(
    spark: SparkSession,
    executions_path: str,
    marketdata_path: str,
    refdata_path: str,
    output_dir: str,
    *,
    phase: str = CONTINUOUS_TRADING,
    exact_neighbours: bool = False,
    trade_time_pattern: str | None = None,
    quote_time_pattern: str | None = None,
) -> ExportResult:
    """Profile and validate the trades, score them against their quotes and write the sorted report.

    Writes ``statistics`` as JSON, and ``profile`` (trades per venue and day) and ``report`` as CSV, to
    ``output_dir``, overwriting the previous run's output. Nothing is written if validation fails.

    String timestamps are parsed as ISO 8601 unless a Spark datetime pattern is given. Trade and quote times must
    both be timezone-aware or both naive; timezone-aware times use the session time zone for dates and output.
    """
    executions = read_table(
        spark, executions_path, EXECUTIONS, trade_time_pattern, check_times=True
    )
    require_no_column_conflicts(executions, ADDED_COLUMNS)
    require_unique_trades(filter_by_phase(executions, phase))
    marketdata = read_table(
        spark, marketdata_path, MARKETDATA, quote_time_pattern, check_times=True
    )
    require_same_time_type(executions, marketdata)
    refdata = read_table(spark, refdata_path, REFDATA)

    quoted_keys = materialize(
        get_quoted_keys(
            filter_by_market_state(marketdata), refdata, DEFAULT_SERIES_KEY
        ),
        "keys",
    )
    run_counts = materialize(compute_run_counts(executions, phase), "census")
    statistics = (
        compute_statistics_from_counts(executions, run_counts, quoted_keys)
        .first()
        .asDict()
    )
    log.info("Run statistics for phase %s: %s", phase, statistics)

    profile_path = f"{output_dir}/profile"
    report_path = f"{output_dir}/report"
    report = execution_quality_report(
        executions,
        marketdata,
        refdata,
        phase=phase,
        exact_neighbours=exact_neighbours,
        keys=quoted_keys,
    )
    write_csv(sort_report(report), report_path)
    write_csv(summarize_run_counts(run_counts), profile_path)
    write_metrics(spark, statistics, f"{output_dir}/statistics")
    log.info(
        "The report is in %s, and trades per venue and day are in %s",
        report_path,
        profile_path,
    )
    return ExportResult(
        report_path,
        read_csv(spark, report_path),
        read_csv(spark, profile_path),
        statistics,
    )
