from datetime import date
from itertools import cycle
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from fillgauge.files import SharedPath
from fillgauge.scratch import materialize, release, get_scratch_root
from fillgauge.session import scoped_settings
from fillgauge.sources.csv_files import read_csv, write_csv
from fillgauge.sources.published import HISTORY_DIR, write_parquet
from fillgauge.sources.stored import DELETED_COLUMN, KeyedTable, AtomicParquetTable
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, make_timestamp, make_df, collect_sorted_rows


def test_uncommitted_write_leaves_previous_version_readable(spark, tmp_path):
    table = AtomicParquetTable(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version = table.replace(spark.range(3))
    spark.range(100).write.parquet(str(tmp_path / "_versions/table_version=2"))
    assert table.read().count() == 3

    table.replace(spark.range(5))
    assert table.read().count() == 5
    assert table.versions.superseded() == [
        first_version.folder,
        str(tmp_path / "_versions/table_version=2"),
    ]
    assert Path(first_version.folder).exists() and (tmp_path / "notes.txt").exists()


def test_partitioned_table_preserves_column_order_and_null_dates(spark, tmp_path):
    df = make_df(spark, "date date, value bigint", [(date(2024, 1, 2), 1), (None, 2)])
    table = AtomicParquetTable(spark, str(tmp_path), partition_by=["date"])
    assert (Path(table.replace(df).folder) / "date=2024-01-02").is_dir()
    assert_same_rows(table.read(), df)


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, tmp_path):
    def make_batch(*pairs):
        return make_df(spark, "key string, value bigint", list(pairs))

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_batch(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.add(make_batch(("a", 6), (None, 7), ("d", 8), ("d", 8)), batch_id=0)
    table.add(
        make_batch(("b", 3), ("a", 9)).withColumn(DELETED_COLUMN, col("key") == "b"),
        batch_id=1,
    )
    expected = [(None, 7), ("a", 9), ("c", 5), ("d", 8), ("d", 8)]
    assert collect_sorted_rows(table.read()) == expected

    table.compact()
    assert len(table.versions.live()) == 1
    assert collect_sorted_rows(table.read()) == expected
    assert table.has_batch(1) and not table.has_batch(2)


def test_compaction_skips_large_base_version_and_preserves_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    base_version = table.replace(spark.range(50_000).withColumn("step", lit(0)))
    for step in range(1, 6):
        updates_df = spark.range(step, step + 2, numPartitions=1).withColumn(
            "step", lit(step)
        )
        table.add(updates_df.withColumn(DELETED_COLUMN, col("id") == 2))
        table.compact(max_versions=3)
        assert (
            table.versions.live()[0] == base_version and len(table.versions.live()) <= 3
        )
    assert collect_sorted_rows(table.read(col("id") < 8)) == [
        (0, 0),
        (1, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 0),
    ]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge-case strings.
    whitespace = ["\r", "ends\r", "\n", " ", "\t"]
    strings = [
        *EDGE_CASE_STRINGS[1:],
        *whitespace,
        None,
        '"',
        '\\"',
        "null",
        "\N{BYTE ORDER MARK}mark",
        "nul\0",
        "x" * 20_000,
    ]
    numbers = [0.1 + 0.2, -inf, inf, nan, 5e-324, 1.7976931348623157e308, None]
    berlin_dst_gap_time = make_timestamp("02:30:00.000001", "2024-03-31")
    rows = [
        (text, number, berlin_dst_gap_time, text)
        for text, number in zip(strings, cycle(numbers))
    ]
    df = make_df(
        spark,
        "first string, number double, time timestamp_ntz, last string",
        [*rows, (None,) * 4],
    )
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out")), df, tolerance=0)


def test_write_parquet_exposes_only_last_successful_run_and_archives_previous_runs(
    spark, tmp_path
):
    path = str(tmp_path / "out")
    write_parquet(spark.range(3), path)
    write_parquet(spark.range(10, 12), path)
    with pytest.raises(PySparkException, match="stop"):
        write_parquet(spark.range(5).filter(raise_error("stop").isNull()), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [(10,), (11,)]
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 2
    )
    (archived_dir,) = (tmp_path / HISTORY_DIR / "out").glob("replaced-*")
    assert spark.read.parquet(str(archived_dir)).count() == 3


def test_write_parquet_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(3), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_table_versions_are_hidden_from_direct_parquet_reads(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for _ in range(2):
        table.add(spark.range(3))
    assert spark.read.schema("id bigint").parquet(str(tmp_path)).count() == 0


def test_writer_caches_version_listing_and_detects_external_commits(
    spark, tmp_path, monkeypatch
):
    table, other_writer = (AtomicParquetTable(spark, str(tmp_path)) for _ in range(2))
    table.add(spark.range(1))
    with monkeypatch.context() as patch:
        patch.delattr(SharedPath, "child_names")
        table.add(spark.range(1))
        assert table.read().count() == 2
    other_writer.add(spark.range(1))
    assert table.read().count() == 3


def test_release_deletes_materialized_files_and_rejects_other_dataframes(
    spark, awkward_dir
):
    df = materialize(spark.range(3), "test")
    data_file = SharedPath.of_uri(spark, df.inputFiles()[0])
    release(df)
    assert not data_file.exists()
    with pytest.raises(KeyError):
        release(spark.read.parquet(f"{awkward_dir}/refdata.parquet"))


def test_materialize_writes_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark) in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_scratch_root(fake_spark) == "hdfs:///shared"


def test_scoped_settings_are_restored_after_exception(spark):
    with pytest.raises(KeyError), scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.made.up": "1"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.made.up", None) is None
