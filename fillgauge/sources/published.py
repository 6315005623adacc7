"""Outputs that are fully replaced on each run, at a fixed path that any reader can open.

A run writes to a staging folder and then renames it into place, so an interrupted write leaves the previous
output intact. Nothing is deleted: the previous output is archived in a sibling ``_history`` folder,
which readers skip because of its leading underscore. Concurrent writers to one output are not supported.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fillgauge.files import SharedPath, TemporaryFolder
from fillgauge.operators.columns import column_named

HISTORY_DIR = "_history"
_SCHEMA_FILE = "_schema.json"


def publish(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    schema: StructType | None = None,
) -> None:
    """Call ``write_fn`` on a staging folder, then move it to ``path``. Fail if ``path`` holds unrelated data."""
    output_dir = SharedPath(spark, path)
    if output_dir.child_names() and not (output_dir / _SCHEMA_FILE).exists():
        raise FileExistsError(f"{path} holds files that are not an earlier output")
    parent, _, name = output_dir.qualified().rpartition("/")
    history_dir = SharedPath(spark, f"{parent}/{HISTORY_DIR}/{name}")
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_dir = history_dir / f"unfinished-{run_id}"
    write_fn(str(staging_dir))
    (staging_dir / _SCHEMA_FILE).create((schema or StructType()).json())
    if output_dir.exists():
        output_dir.move_to(history_dir / f"replaced-{run_id}")
    staging_dir.move_to(output_dir)


def read_published_schema(spark: SparkSession, path: str) -> StructType:
    """Return the schema of the table last published at ``path``."""
    return StructType.fromJson(
        json.loads((SharedPath(spark, path) / _SCHEMA_FILE).read_text())
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``rows`` as Parquet, replacing any previous output, and return a DataFrame backed by the new files."""
    spark = rows.sparkSession
    publish(spark, path, rows.write.partitionBy(*partition_by).parquet, rows.schema)
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .select(*map(column_named, rows.columns))
    )


def write_parquet_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> list[DataFrame]:
    """Write each table as Parquet to ``output_dir/<name>``, publishing only after all writes succeed.

    Files are staged in a hidden temporary folder so they can be renamed into place. That folder is
    inside ``output_dir`` or, if it does not exist yet, its nearest existing ancestor.
    """
    staging_dir = TemporaryFolder(
        spark,
        f"{SharedPath(spark, output_dir).nearest_existing()}/_unfinished-{uuid4().hex}",
    )

    def move_files(source: SharedPath, path: str) -> None:
        target = SharedPath(spark, path)
        target.make_folder()
        for file_name in set(source.child_names()) - {_SCHEMA_FILE}:
            (source / file_name).move_to(target / file_name)

    try:
        for name, rows in tables.items():
            write_parquet(rows, str(staging_dir / name))
        for name, rows in tables.items():
            publish(
                spark,
                f"{output_dir}/{name}",
                partial(move_files, staging_dir / name),
                rows.schema,
            )
    finally:
        staging_dir.discard()
    return [
        spark.read.schema(rows.schema).parquet(f"{output_dir}/{name}")
        for name, rows in tables.items()
    ]
