"""Test that results can be recomputed after simulated executor loss removes all shuffle output and cached blocks."""

import pytest

from fillgauge.catalog import get_all_queries
from tests.support import assert_matches_definition


@pytest.mark.parametrize(
    "name", ["comovement_groups", "order_twap_benchmark", "slippage_by_size_decile"]
)
def test_result_is_recomputed_from_shared_storage(spark, awkward_dir, name):
    result = get_all_queries()[name](spark, awkward_dir)
    result.toArrow()

    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist()
    assert_matches_definition(result, name, awkward_dir)
