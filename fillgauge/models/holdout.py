"""Helpers for date-based train/test splits, model persistence and holdout evaluation."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from fillgauge.functions.times import calendar_date
from fillgauge.sources.figures import write_metrics
from fillgauge.sources.published import publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Holdout predictions, with evaluation metrics for the model and a baseline."""

    predictions: DataFrame
    quality: dict[str, float | None]


def split_by_date(
    df: DataFrame, time_col: str, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set before ``holdout_start`` and a holdout set from that date onwards."""
    return df.filter(calendar_date(time_col) < holdout_start), df.filter(
        calendar_date(time_col) >= holdout_start
    )


def save_model(spark: SparkSession, model: MLWritable, folder: str) -> None:
    """Replace the saved model in ``folder``. The previous model remains usable if the save is interrupted."""
    publish(spark, saved_model_path(folder), model.save)


def saved_model_path(folder: str) -> str:
    """Return the path of the current model in ``folder``."""
    return f"{folder}/model"


def report(
    predictions: DataFrame, metrics: dict[str, float | None], folder: str
) -> BacktestResult:
    """Log the holdout metrics, write them to ``quality`` in ``folder``, and return the backtest result."""
    log.info("Held-out quality of the model in %s: %s", folder, metrics)
    write_metrics(predictions.sparkSession, metrics, f"{folder}/quality")
    return BacktestResult(predictions, metrics)
