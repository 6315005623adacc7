"""Find strongly correlated series without generating a row for every pair.

Series are hash-partitioned into blocks of limited size. Each task processes a tile (a pair of blocks) and
computes all its correlations with a few matrix products, emitting only the pairs that meet the thresholds.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_BLOCK_SERIES = 512
MAX_BLOCK_CELLS = 4_000_000

# Pickle this module's helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_correlated_pairs(
    observations: DataFrame,
    *,
    min_common: int,
    min_correlation: float,
    connecting_only: bool = False,
    max_block_series: int = MAX_BLOCK_SERIES,
) -> DataFrame:
    """Return the series pairs ``a < b`` whose Pearson correlation over their common times is at least ``min_correlation``.

    ``observations`` must have bigint ``series`` and ``time`` columns and a finite ``value``, with one row per
    series and time. It is read twice, so materialize it if it is expensive to compute. The result includes
    ``num_common`` and ``correlation``. Pairs where either series is constant over the common times are excluded.

    With ``connecting_only``, each tile emits only a spanning forest of its pairs. This preserves the
    connected components while avoiding a row for every pair in a large component.
    """
    num_series, num_times = observations.agg(
        approx_count_distinct("series"), approx_count_distinct("time")
    ).first()
    series_per_block = max(
        1, min(max_block_series, MAX_BLOCK_CELLS // max(num_times, 1))
    )
    num_blocks = max(1, math.ceil(num_series / series_per_block))

    def correlate_tile(blocks: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        matrix = tile.pivot(index="series", columns="time", values="value")
        block_by_series = tile.groupby("series")["block"].first()
        left, right = (matrix[block_by_series == block] for block in blocks)
        num_common, correlation = _pairwise_correlations(
            left.to_numpy(), right.to_numpy()
        )
        meets_thresholds = (num_common >= min_common) & (correlation >= min_correlation)
        i, j = np.nonzero(
            np.triu(meets_thresholds, 1) if blocks[0] == blocks[1] else meets_thresholds
        )
        a, b = np.sort([left.index[i], right.index[j]], axis=0)
        pairs = pd.DataFrame(
            {
                "a": a,
                "b": b,
                "num_common": num_common[i, j],
                "correlation": correlation[i, j],
            }
        )
        return pairs[_spanning_forest(a, b)] if connecting_only else pairs

    replicated = observations.select(
        "series",
        "time",
        "value",
        pmod(xxhash64("series"), lit(num_blocks)).alias("block"),
        explode(sequence(lit(0), lit(num_blocks - 1))).alias("partner"),
    )
    tile_keys = {
        "row": least("block", "partner"),
        "column": greatest("block", "partner"),
    }
    # Tiles are compute-heavy for their size in bytes, so set the partition count explicitly to prevent coalescing.
    tiles = (
        replicated.withColumns(tile_keys)
        .drop("partner")
        .repartition(math.comb(num_blocks + 1, 2), *tile_keys)
    )
    return tiles.groupBy(*tile_keys).applyInPandas(
        correlate_tile, "a long, b long, num_common long, correlation double"
    )


def _pairwise_correlations(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and correlation of pairwise-complete observations for each row of ``x`` with each row of ``y``."""
    has_x = np.isfinite(x).astype(float)
    has_y = np.isfinite(y).astype(float)
    x, y = (
        np.nan_to_num(values - np.nanmedian(values, axis=1, keepdims=True))
        for values in (x, y)
    )
    num_common = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / num_common
        sum_sq_dev_y = sum_sq_y - sum_y**2 / num_common
        correlation = (x @ y.T - sum_x * sum_y / num_common) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    # For a constant series the squared deviations are only rounding error, at most this fraction of the sum of squares.
    tolerance = 4 * np.finfo(float).eps * num_common
    has_variance = (sum_sq_dev_x > tolerance * sum_sq_x) & (
        sum_sq_dev_y > tolerance * sum_sq_y
    )
    return num_common.astype("int64"), np.where(
        has_variance, correlation.clip(-1, 1), np.nan
    )


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects a spanning forest of the edges ``(a, b)``.

    In each iteration, every component with a lower-numbered neighbour merges into its lowest-numbered one.
    """
    nodes, endpoints = np.unique([a, b], return_inverse=True)
    component = np.arange(len(nodes))
    in_forest = np.zeros(len(a), dtype=bool)
    edges = np.arange(len(a))
    while len(edges):
        low, high = np.sort(component[endpoints.reshape(2, -1)[:, edges]], axis=0)
        crossing = np.flatnonzero(low < high)
        lowest_first = crossing[np.argsort(low[crossing], kind="stable")]
        selected = lowest_first[np.unique(high[lowest_first], return_index=True)[1]]
        component[high[selected]], in_forest[edges[selected]], edges = (
            low[selected],
            True,
            edges[crossing],
        )
        while (component[component] != component).any():
            component = component[component]
    return in_forest
