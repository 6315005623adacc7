"""Test helpers for comparing tables and running SQL definitions against a data directory."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fillgauge.definitions import load_definition, build_standalone_sql
from fillgauge.sources.schemas import TableSchema
from tests.awkward_tables import make_arrow_table


def make_timestamp(time_of_day: str, day: str = "2024-01-02") -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> list:
    def get_value_key(value):
        if value is None:
            return 0, 0
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (2, round(value, 6))
        return 2, value

    return [get_value_key(value) for value in row]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns in the same order, and the same rows in any order."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        return sorted(
            zip(*[table[name].to_pylist() for name in columns]), key=_sort_key
        )

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        matches = all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row)
        )
        assert (
            matches
        ), f"\nfound  {dict(zip(columns, actual_row))}\nwanted {dict(zip(columns, expected_row))}"


def assert_matches_definition(
    actual: DataFrame, name: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    assert_same_rows(actual, run_sql(load_definition(name), data_dir), tolerance)


def make_input_df(
    spark: SparkSession, schema: TableSchema, rows: list[tuple]
) -> DataFrame:
    """Create an input DataFrame from tuples, padding missing trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.ddl)


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """A small table from tuples and a schema such as ``"key string, value double"``."""
    return make_input_df(
        spark,
        TableSchema("rows", dict(column.split() for column in ddl.split(", "))),
        rows,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_sort_key,
    )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def clipped(values: np.ndarray) -> np.ndarray:
    """Return the values left after iterative 3-sigma clipping (brute-force reference)."""
    inliers = np.array(
        [
            value
            for value in values
            if abs(value - values.mean()) <= 3 * values.std() + 1e-6
        ]
    )
    return inliers if len(inliers) == len(values) else clipped(inliers)


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Run SQL and return a pandas DataFrame. The SQL may reference definitions in a ``-- uses:`` line."""
    return run_sql(build_standalone_sql(sql), data_dir).to_pandas()


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[dict]]:
    """Record the ``stage`` of each task run in the block and its row counts read from ``files`` and ``shuffles``."""
    jvm_context = spark.sparkContext._jsc.sc()
    tasks = []

    def get_stage_attempts() -> set[tuple[int, int]]:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_list = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(300)
        )
        return {
            (stage.stageId(), stage.attemptId())
            for stage in map(stage_list.apply, range(stage_list.size()))
        }

    last_stage = max(get_stage_attempts(), default=(-1, 0))
    yield tasks
    for stage in (stage for stage in get_stage_attempts() if stage > last_stage):
        task_list = jvm_context.statusStore().taskList(*stage, 10_000)
        for task in (
            task
            for task in map(task_list.apply, range(task_list.size()))
            if task.taskMetrics().isDefined()
        ):
            metrics = task.taskMetrics().get()
            records_read = (
                metrics.inputMetrics().recordsRead(),
                metrics.shuffleReadMetrics().recordsRead(),
            )
            tasks.append(
                {"stage": stage, **dict(zip(("files", "shuffles"), records_read))}
            )
