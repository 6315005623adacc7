"""Test that grouping a large quote table into consecutive runs is distributed across tasks."""

import pytest

from fillgauge.catalog import get_all_queries
from fillgauge.functions.times import SECOND
from fillgauge.session import ROWS_PER_TASK_CONF, scoped_settings
from fillgauge.sources.schemas import MARKETDATA
from tests.awkward_tables import generate_edge_case_rows, write_table
from tests.support import assert_matches_definition, make_timestamp, recorded_tasks
from tests.worked_example import OPEN


@pytest.mark.parametrize("name", ["market_state_spells", "compact_quote_tape"])
def test_task_size_is_bounded_for_large_marketdata_with_many_duplicates(
    spark, tmp_path, name
):
    quotes = generate_edge_case_rows()[MARKETDATA]
    states = [OPEN, "HALTED"]
    quotes += [
        (
            1,
            "XA",
            make_timestamp("00:00") + step * SECOND,
            states[step // 1000 % 2],
            1.0,
            2.0,
        )
        for step in range(80_000)
    ]
    quotes += [
        (1, "XA", make_timestamp("10:00", "2024-03-05"), state, 1.0, 2.0)
        for state in states
    ] * 20_000
    write_table(tmp_path, MARKETDATA, quotes)
    with scoped_settings(spark, {ROWS_PER_TASK_CONF: "2000"}), recorded_tasks(
        spark
    ) as tasks:
        result = get_all_queries()[name](spark, str(tmp_path)).toArrow()
    assert_matches_definition(result, name, str(tmp_path))
    assert max(task["shuffles"] for task in tasks) < 8_000
