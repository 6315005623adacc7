"""Venue effects on slippage, controlling for instrument mix.

The model is ``slippage = mean + venue effect + instrument effect`` with a ridge penalty. Given the
venue effects, each optimal instrument effect has a closed form, so the instrument effects can be eliminated.
The reduced linear system has one unknown per venue and is solved by conjugate gradients. Each iteration
runs one aggregation over the (instrument, venue) cells and collects only one value per venue to the driver.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit

from fillgauge.errors import SchemaError
from fillgauge.operators.columns import filter_not_null
from fillgauge.plans.scoring import clip_scores
from fillgauge.scratch import cached

_TOLERANCE = 1e-7
# Several times the number of market identifier codes (MICs) in use. Higher cardinality indicates invalid venue data.
_MAX_VENUES = 10_000
_RESULT_SCHEMA = pa.schema(
    {
        "venue": pa.string(),
        "num_scored": pa.int64(),
        "raw_effect": pa.float64(),
        "adjusted_effect": pa.float64(),
    }
)


def estimate_adjusted_effects(trades: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return each venue's trade count, raw effect (venue mean minus overall mean) and adjusted effect.

    ``trades`` should be scored against the consolidated quotes of all venues, so that they share one benchmark.
    """
    cells = (
        filter_not_null(clip_scores(trades), "venue")
        .groupBy("isin", "venue")
        .agg(count("*").alias("trades"), F.sum("slippage").alias("total"))
        .repartition("isin")
    )
    with cached(cells):
        residual_cols = {
            f"{name}_left": _instrument_residual(col(name), penalty)
            for name in ("trades", "total")
        }
        sums = [F.sum(name).alias(name) for name in ("trades", "total", *residual_cols)]
        venues = (
            cells.withColumns(residual_cols)
            .groupBy("venue")
            .agg(*sums)
            .limit(_MAX_VENUES + 1)
            .toPandas()
        )
        if len(venues) > _MAX_VENUES:
            raise SchemaError(
                f"The trades name over {_MAX_VENUES} venues; clean the venue column first"
            )
        overall_mean = venues["total"].sum() / max(venues["trades"].sum(), 1)

        def matvec(effects: np.ndarray) -> np.ndarray:
            effect_map = from_json(
                lit(json.dumps(dict(zip(venues["venue"], effects)))),
                "map<string, double>",
            )
            residuals = cells.withColumn(
                "left",
                _instrument_residual(col("trades") * effect_map[col("venue")], penalty),
            )
            totals = dict(residuals.groupBy("venue").agg(F.sum("left")).collect())
            return venues["venue"].map(totals).to_numpy() + penalty * effects

        rhs = (venues["total_left"] - overall_mean * venues["trades_left"]).to_numpy(
            float
        )
        preconditioner = venues["trades"].to_numpy(float) + penalty
        # All eigenvalues are at least the penalty, so this residual bound keeps every effect within the tolerance.
        adjusted_effects = _solve_conjugate_gradient(
            matvec, rhs, preconditioner, max_residual=penalty * _TOLERANCE
        )

    raw_effects = venues["total"] / venues["trades"] - overall_mean
    effects = pa.table(
        [venues["venue"], venues["trades"], raw_effects, adjusted_effects],
        schema=_RESULT_SCHEMA,
    )
    return trades.sparkSession.createDataFrame(effects)


def _instrument_residual(value: Column, penalty: float) -> Column:
    """Return a cell's ``value`` minus its ridge-penalised instrument effect, weighted by trade count."""
    instrument_window = Window.partitionBy("isin")
    effect = F.sum(value).over(instrument_window) / (
        F.sum("trades").over(instrument_window) + penalty
    )
    return value - col("trades") * effect


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients with a diagonal ``preconditioner``.

    In exact arithmetic this takes at most one iteration per unknown; floating-point error can require more.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    for _ in range(10 * len(rhs) + 1):
        if np.linalg.norm(residual) <= max_residual:
            return solution
        product = matvec(direction)
        rho = residual @ (residual / preconditioner)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / preconditioner
            + direction * (residual @ (residual / preconditioner)) / rho
        )
    raise ArithmeticError("The venue effects did not converge")
