"""Summary metrics for a job, stored as JSON alongside its tables."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from fillgauge.files import SharedPath
from fillgauge.sources.published import publish

_FILE_NAME = "figures.json"


def write_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], path: str
) -> None:
    """Publish ``metrics`` as JSON, replacing any previous output."""

    def write_json(folder: str) -> None:
        (SharedPath(spark, folder) / _FILE_NAME).create(
            json.dumps(dict(metrics), indent=2)
        )

    publish(spark, path, write_json)


def read_metrics(spark: SparkSession, path: str) -> dict[str, float | None]:
    """Read the metrics last published by :func:`write_metrics`."""
    return json.loads((SharedPath(spark, path) / _FILE_NAME).read_text())
