from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, to_date, when

from fillgauge import Tables
from fillgauge.plans.backfill import (
    backfill_report,
    get_completed_dates,
    daily_report_table,
)
from tests.support import assert_matches_definition, assert_same_rows


def test_failed_backfill_resumes_without_reprocessing_completed_dates(
    spark, awkward_dir, tmp_path
):
    executions, marketdata, refdata = Tables(spark, awkward_dir).report_inputs
    table = daily_report_table(spark, str(tmp_path))
    is_last_date = to_date("tradetime") == date(2024, 3, 31)
    failing_executions = executions.withColumn(
        "remark", when(is_last_date, raise_error("stop")).otherwise(col("remark"))
    )

    with pytest.raises(PySparkException, match="stop"):
        backfill_report(failing_executions, marketdata, refdata, table)
    completed_dates = get_completed_dates(table)
    trade_dates = {
        day
        for (day,) in executions.select(to_date("tradetime"))
        .dropna()
        .distinct()
        .collect()
    }
    assert (
        completed_dates == {day for day in trade_dates if day < date(2024, 3, 31)}
        and len(completed_dates) > 4
    )

    resumed_dates = backfill_report(executions, marketdata, refdata, table)
    assert resumed_dates == [date(2024, 3, 31)]
    assert backfill_report(executions, marketdata, refdata, table) == []
    assert_matches_definition(table.read(), "daily_report_backfill", awkward_dir)


def test_reprocessing_overwrites_only_target_date_even_with_empty_result(
    spark, awkward_dir, tmp_path
):
    executions, marketdata, refdata = Tables(spark, awkward_dir).report_inputs
    table = daily_report_table(spark, str(tmp_path))
    day = date(2024, 3, 5)
    assert (
        len(
            backfill_report(
                executions,
                marketdata,
                refdata,
                table,
                first_date=day,
                last_date=date(2024, 3, 6),
            )
        )
        == 2
    )
    original_report = table.read()
    assert original_report.filter(col("date") == day).count() > 0

    filtered_executions = executions.filter(to_date("tradetime") != day)
    assert backfill_report(
        filtered_executions,
        marketdata,
        refdata,
        table,
        first_date=day,
        last_date=day,
        redo=True,
    ) == [day]
    assert_same_rows(table.read(), original_report.filter(col("date") != day))
    assert day in get_completed_dates(table)
