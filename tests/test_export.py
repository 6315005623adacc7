import csv
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from fillgauge import Tables, export_report
from fillgauge.cli import main
from fillgauge.errors import DuplicateTradesError, SchemaError
from fillgauge.plans import stages
from fillgauge.plans.report import METRIC_COLUMNS
from fillgauge.session import NANOS_AS_LONG_CONF, scoped_settings
from fillgauge.sources import schemas
from fillgauge.sources.csv_files import read_csv
from fillgauge.sources.figures import read_metrics
from tests.awkward_tables import make_arrow_table
from tests.support import make_timestamp, recorded_tasks, collect_sorted_rows
from tests.worked_example import QUOTES, REFDATA, REPORT, TRADES


def write_inputs(data_dir, trades=TRADES, reshape=lambda table: table):
    paths = []
    for schema, rows in (
        (schemas.EXECUTIONS, trades),
        (schemas.MARKETDATA, QUOTES),
        (schemas.REFDATA, REFDATA),
    ):
        paths.append(str(data_dir / f"{schema.name}.parquet"))
        pq.write_table(reshape(make_arrow_table(schema, rows)), paths[-1])
    return paths


def cast_timestamps_to_string(table):
    fields = [
        field.with_type(pa.string()) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def read_file_rows(csv_dir):
    rows = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_export_writes_sorted_report_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    result = export_report(spark, *write_inputs(tmp_path, TRADES[::-1]), output_dir)
    rows = read_file_rows(result.report_folder)
    assert [int(row["trade_id"]) for row in rows] == [1, 2, 3, 4, 5, 6, 7, 8, 13]
    assert [row["slippage"] for row in rows[:4]] == ["0.25", "0.75", "", "-Infinity"]
    assert list(result.statistics.values()) == [13, 4, 12, 2, 2]
    assert read_metrics(spark, f"{output_dir}/statistics") == result.statistics
    assert collect_sorted_rows(result.profile, "venue", "num_trades") == [
        ("XA", 9),
        ("XB", 2),
        ("XC", 1),
        ("XOFF", 1),
    ]

    export_report(spark, *write_inputs(tmp_path, TRADES[:1]), output_dir)
    assert collect_sorted_rows(read_csv(spark, f"{output_dir}/report"), "trade_id") == [
        (1,)
    ]
    raw_report = spark.read.csv(f"{output_dir}/report", header=True)
    assert raw_report.columns == list(rows[0]) and collect_sorted_rows(
        raw_report, "trade_id"
    ) == [("1",)]


def make_timestamp_converter(convert, *columns):
    def convert_columns(table):
        for name in set(columns) & set(table.column_names):
            table = table.set_column(
                table.column_names.index(name), name, convert(table[name])
            )
        return table

    return convert_columns


def in_berlin(times):
    return pc.assume_timezone(times, "Europe/Berlin")


TIMESTAMP_COLUMNS = "tradetime", "event_timestamp"
# Maps each timestamp format to its (timezone-naive, timezone-aware) converters.
TIMESTAMP_FORMATS = {
    "microseconds": (lambda times: times, in_berlin),
    "nanoseconds": (
        lambda times: times.cast("timestamp[ns]"),
        lambda times: in_berlin(times.cast("timestamp[ns]")),
    ),
    "text": (
        lambda times: times.cast("string"),
        lambda times: pc.strftime(in_berlin(times), "%Y-%m-%dT%H:%M:%S%Ez"),
    ),
}


@pytest.mark.parametrize("form", TIMESTAMP_FORMATS)
@pytest.mark.parametrize("columns", [TIMESTAMP_COLUMNS, TIMESTAMP_COLUMNS[::-1]])
def test_rejects_mixed_naive_and_timezone_aware_inputs(spark, tmp_path, form, columns):
    to_naive, to_aware = (
        make_timestamp_converter(convert, name)
        for convert, name in zip(TIMESTAMP_FORMATS[form], columns)
    )
    paths = write_inputs(tmp_path, reshape=lambda table: to_naive(to_aware(table)))
    with pytest.raises(SchemaError, match="Trade times are"):
        export_report(spark, *paths, str(tmp_path / "out"))
    with pytest.raises(SchemaError, match="Trade times are"):
        stages.check_time_types(spark, str(tmp_path))


@pytest.mark.parametrize("form", TIMESTAMP_FORMATS)
def test_timezone_aware_inputs_produce_same_scores(spark, tmp_path, form):
    paths = write_inputs(
        tmp_path,
        reshape=make_timestamp_converter(
            TIMESTAMP_FORMATS[form][1], *TIMESTAMP_COLUMNS
        ),
    )
    report = export_report(spark, *paths, str(tmp_path / "out")).report
    ntz_report = report.withColumn("time", col("time").cast("timestamp_ntz"))
    assert (
        collect_sorted_rows(ntz_report, "trade_id", "side", "time", *METRIC_COLUMNS)
        == REPORT
    )


def test_reads_nanosecond_timestamps_without_session_config(spark, tmp_path):
    write_inputs(
        tmp_path,
        reshape=make_timestamp_converter(
            TIMESTAMP_FORMATS["nanoseconds"][0], *TIMESTAMP_COLUMNS
        ),
    )
    with scoped_settings(spark, {NANOS_AS_LONG_CONF: "false"}):
        assert collect_sorted_rows(
            Tables(spark, str(tmp_path)).executions, "tradetime"
        ) == sorted(row[3:4] for row in TRADES)


def test_export_scans_marketdata_twice_and_skips_it_if_trade_validation_fails(
    spark, tmp_path
):
    def replicate_quotes(table):
        return (
            pa.concat_tables([table] * 1000)
            if "market_state" in table.column_names
            else table
        )

    with recorded_tasks(spark) as successful_run_tasks:
        export_report(
            spark,
            *write_inputs(tmp_path, reshape=replicate_quotes),
            str(tmp_path / "out"),
        )
    with recorded_tasks(spark) as failed_run_tasks, pytest.raises(DuplicateTradesError):
        export_report(
            spark,
            *write_inputs(tmp_path, TRADES * 2, replicate_quotes),
            str(tmp_path / "out"),
        )
    assert [
        sum(task["files"] for task in tasks) // (1000 * len(QUOTES))
        for tasks in (successful_run_tasks, failed_run_tasks)
    ] == [2, 0]


def test_uppercase_column_names_and_string_timestamps_produce_same_report(
    spark, tmp_path
):
    def reshape(table):
        return cast_timestamps_to_string(table).rename_columns(
            [name.upper() for name in table.column_names]
        )

    report = export_report(
        spark, *write_inputs(tmp_path, reshape=reshape), str(tmp_path / "out")
    ).report
    assert (
        collect_sorted_rows(report, "trade_id", "side", "time", *METRIC_COLUMNS)
        == REPORT
    )


def test_nanosecond_timestamp_rounding_matches_full_precision(spark, tmp_path):
    def to_nanoseconds_with_offset(table):
        pdf = table.to_pandas(coerce_temporal_nanoseconds=True)
        if "tradetime" in pdf:
            pdf["tradetime"] += pd.Timedelta(nanoseconds=1)
        timestamp_columns = pdf.select_dtypes("datetime").columns
        fields = [
            (
                field.with_type(pa.timestamp("ns"))
                if field.name in timestamp_columns
                else field
            )
            for field in table.schema
        ]
        return pa.Table.from_pandas(pdf, pa.schema(fields))

    report = export_report(
        spark,
        *write_inputs(tmp_path, TRADES[:2], to_nanoseconds_with_offset),
        str(tmp_path / "out"),
    ).report
    assert collect_sorted_rows(report, "tradetime", "time", "best_ask") == [
        (make_timestamp("09:00:02.300"), make_timestamp("09:00:02"), 102),
        (make_timestamp("09:00:02.500001"), make_timestamp("09:00:03"), 103),
    ]


@pytest.mark.parametrize("column", ["tradetime", "event_timestamp"])
def test_malformed_timestamp_raises_even_if_row_would_be_filtered_out(
    spark, tmp_path, column
):
    def inject_malformed_timestamp(table):
        if column not in table.column_names:
            return cast_timestamps_to_string(table)
        # Append a synthetic row with a malformed timestamp and nulls in all other columns.
        cast_table = cast_timestamps_to_string(table)
        return pa.concat_tables(
            [
                cast_table,
                pa.Table.from_pylist([{column: "2024-01-02 25:61"}], cast_table.schema),
            ]
        )

    with pytest.raises(PySparkException, match="Malformed time"):
        export_report(
            spark,
            *write_inputs(tmp_path, reshape=inject_malformed_timestamp),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_duplicate_trade_raises_and_writes_no_output(spark, tmp_path):
    with pytest.raises(DuplicateTradesError):
        export_report(
            spark, *write_inputs(tmp_path, TRADES + TRADES[:1]), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_schema_error_names_missing_column(spark, tmp_path):
    paths = write_inputs(
        tmp_path,
        reshape=lambda table: table.select(
            [c for c in table.column_names if c != "price"]
        ),
    )
    with pytest.raises(SchemaError, match="executions lacks required columns: price"):
        export_report(spark, *paths, str(tmp_path / "out"))


def build_report_command(data_dir, trades):
    executions, marketdata, refdata = write_inputs(data_dir, trades)
    input_args = [
        "--executions",
        executions,
        "--marketdata",
        marketdata,
        "--refdata",
        refdata,
    ]
    return ["report", *input_args, "--output", str(data_dir / "out")]


def test_cli_prints_report_directory(spark, tmp_path, capsys):
    main(build_report_command(tmp_path, TRADES))
    assert len(read_file_rows(capsys.readouterr().out.strip())) == len(REPORT)


def test_cli_accepts_timestamp_patterns(spark, tmp_path, capsys):
    command = build_report_command(tmp_path, TRADES)
    write_inputs(
        tmp_path,
        reshape=make_timestamp_converter(
            lambda times: pc.strftime(times, "%d.%m.%Y %H:%M:%S"), *TIMESTAMP_COLUMNS
        ),
    )
    pattern = "dd.MM.yyyy HH:mm:ss.SSSSSS"
    main([*command, "--trade-time-pattern", pattern, "--quote-time-pattern", pattern])
    report = read_csv(spark, capsys.readouterr().out.strip())
    assert (
        collect_sorted_rows(report, "trade_id", "side", "time", *METRIC_COLUMNS)
        == REPORT
    )


def test_cli_reports_validation_failure(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(build_report_command(tmp_path, TRADES + TRADES[:1]))
    assert exc_info.value.code == 1
    assert "more than once" in capsys.readouterr().err


def test_cli_writes_query_result(spark, tmp_path, capsys):
    write_inputs(tmp_path)
    main(
        [
            "query",
            "count_venues",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
            "--csv",
        ]
    )
    assert read_file_rows(capsys.readouterr().out.strip()) == [{"num_venues": "4"}]
