"""Tests for table sinks: overwrite and merge semantics, and recovery from interrupted writes."""

from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake import workspace
from nestlake.operators.latest import latest_per_key
from nestlake.sinks import catalog, folders, merging
from nestlake.sinks.batches import BatchTable
from nestlake.sinks.lake import Lake
from nestlake.sinks.merging import MergeTable
from nestlake.sinks.snapshots import SnapshotTable
from tests.support.builders import make_df, write_files
from tests.support.compare import assert_rows

SCHEMA = StructType().add("name", "string").add("season", "integer")
TIMESTAMPED_SCHEMA = (
    StructType().add("key", "string").add("at", "timestamp_ntz").add("value", "long")
)
MONDAY, TUESDAY, FRIDAY = (datetime(2016, 5, day) for day in (2, 3, 6))


def get_latest_records(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["key"], ["at", "value"])


def test_snapshot_replaces_only_specified_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "season")
    assert_rows(table.read(), [])
    table.replace(
        make_df(spark, [("kept", 2014), ("old", 2015), ("gone", None)], SCHEMA)
    )
    initial_df = table.read()
    unaffected_files = table.read([2014]).inputFiles()

    table.replace(make_df(spark, [("new", 2015)], SCHEMA), [2015, None])
    reopened = SnapshotTable(spark, str(tmp_path), SCHEMA, "season")
    assert_rows(reopened.read(), [("kept", 2014), ("new", 2015)])
    assert reopened.read([2014]).inputFiles() == unaffected_files
    assert initial_df.count() == 3
    superseded_partitions = {
        Path(directory).name for directory in reopened.superseded_folders()
    }
    assert superseded_partitions == {"season=2015", "season=__HIVE_DEFAULT_PARTITION__"}


def test_rejected_write_leaves_snapshot_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "season")
    table.replace(make_df(spark, [("old", 2015)], SCHEMA))
    with pytest.raises(ValueError, match="season=2016"):
        table.replace(make_df(spark, [("new", 2015), ("stray", 2016)], SCHEMA), [2015])
    assert table.version == 1
    assert_rows(table.read(), [("old", 2015)])


def test_finds_latest_version_for_any_number_of_snapshots(spark, tmp_path):
    for version in range(1, 20):
        write_files(tmp_path, {f"snapshots/{version:010}.json": {}})
        assert SnapshotTable(spark, str(tmp_path), SCHEMA, "season").version == version


def test_merge_rewrites_only_partitions_with_updated_keys(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), TIMESTAMPED_SCHEMA, ["key"], "at", period_days=1
    )
    table.merge(
        make_df(
            spark,
            [("moves", MONDAY, 1), ("beside", MONDAY, 2), ("rests", TUESDAY, 3)],
            TIMESTAMPED_SCHEMA,
        ),
        get_latest_records,
    )
    initial_files = set(table.read().inputFiles())

    reopened = MergeTable(
        spark, str(tmp_path), TIMESTAMPED_SCHEMA, ["key"], "at", period_days=365
    )
    affected_partitions = reopened.merge(
        make_df(spark, [("moves", FRIDAY, 4)], TIMESTAMPED_SCHEMA), get_latest_records
    )
    assert_rows(
        reopened.read(affected_partitions),
        [("beside", MONDAY, 2), ("moves", FRIDAY, 4)],
    )
    assert_rows(
        reopened.read(),
        [("beside", MONDAY, 2), ("moves", FRIDAY, 4), ("rests", TUESDAY, 3)],
    )
    assert len(initial_files & set(reopened.read().inputFiles())) == 1


def test_single_row_merge_into_large_table_reads_and_writes_few_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "ENTRIES_PER_BUCKET", 20)
    rows = [(f"key {i}", MONDAY + timedelta(days=i // 10), 0) for i in range(200)]
    table = MergeTable(
        spark, str(tmp_path), TIMESTAMPED_SCHEMA, ["key"], "at", period_days=1
    )
    for batch in (rows[:15], rows[15:]):
        table.merge(make_df(spark, batch, TIMESTAMPED_SCHEMA), get_latest_records)
    initial_files = set(tmp_path.rglob("*.parquet"))
    files_read = set()
    original_read = SnapshotTable.read

    def spy_read(*args) -> DataFrame:
        files_read.update(original_read(*args).inputFiles())
        return original_read(*args)

    updated_row = ("key 7", MONDAY + timedelta(days=99), 1)
    with monkeypatch.context() as patch:
        patch.setattr(SnapshotTable, "read", spy_read)
        table.merge(
            make_df(spark, [updated_row], TIMESTAMPED_SCHEMA), get_latest_records
        )
    assert (
        len(initial_files) >= 40
        and len(files_read) == 2
        and len(set(tmp_path.rglob("*.parquet")) - initial_files) == 3
    )
    assert_rows(table.read(), [*rows[:7], updated_row, *rows[8:]])


def test_file_count_stays_bounded_across_merges(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), TIMESTAMPED_SCHEMA, ["key"], "at", period_days=1
    )
    path_counts = []
    table.merge(
        make_df(
            spark, [("changes", MONDAY, 0), ("rests", FRIDAY, 0)], TIMESTAMPED_SCHEMA
        ),
        get_latest_records,
    )
    for value in range(1, 8):
        table.merge(
            make_df(spark, [("changes", MONDAY, value)], TIMESTAMPED_SCHEMA),
            get_latest_records,
        )
        path_counts.append(len(list(tmp_path.rglob("*"))))
    assert len(set(path_counts[3:])) == 1
    assert_rows(table.read(), [("changes", MONDAY, 7), ("rests", FRIDAY, 0)])


@pytest.mark.parametrize("exists", [False, True])
def test_create_folder_allows_retry_after_failure_and_detects_concurrent_write(
    spark, tmp_path, monkeypatch, exists
):
    def prepare_output_dir(name: str) -> str:
        if exists:
            write_files(
                tmp_path / name,
                {"_temporary/0/_temporary/attempt/part-0": "left by a crash"},
            )
        return str(tmp_path / name)

    with pytest.raises(Exception, match="stopped by the test"):
        folders.create_folder(
            spark.range(3).filter("raise_error('stopped by the test') IS NULL"),
            prepare_output_dir("crashed"),
        )
    assert (
        folders.create_folder(spark.range(3), prepare_output_dir("crashed")).count()
        == 3
    )

    conflict_dir = prepare_output_dir("contested")
    original_init = folders.ScratchFolder.__init__

    def init_after_concurrent_write(*args) -> None:
        spark.range(5).write.parquet(conflict_dir, mode="append")
        original_init(*args)

    monkeypatch.setattr(folders.ScratchFolder, "__init__", init_after_concurrent_write)
    with pytest.raises(FileExistsError):
        folders.create_folder(spark.range(3), conflict_dir)
    assert spark.read.parquet(conflict_dir).count() == 5
    assert {path.name for path in tmp_path.iterdir()} == {"crashed", "contested"}


@pytest.mark.parametrize("managed", [False, True])
def test_convert_table_interrupted_after_drop_completes_on_retry(
    spark, monkeypatch, managed
):
    def drop_and_raise(*args) -> None:
        original_drop(*args)
        raise InterruptedError

    table = Lake(spark, file_format="orc").table("scores", "rows")
    original_drop = catalog.drop_table
    table = (
        catalog.Table(table.database, table.name, file_format="orc")
        if managed
        else table
    )
    rows = [("a", 2015), ("a", 2015), (None, None)]
    catalog.overwrite_table(make_df(spark, rows, SCHEMA), table, ["season"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "drop_table", drop_and_raise)
        catalog.convert_table(spark, table, "parquet")
    for _ in range(2):
        catalog.convert_table(spark, table, "parquet")
    assert (
        catalog.stored_format(spark, table),
        catalog.partition_columns(spark, table),
    ) == ("parquet", ["season"])
    assert_rows(catalog.read_table(spark, table), rows)


def test_convert_table_rejects_lossy_conversion(spark):
    table = Lake(spark).table("scores", "rows")
    catalog.overwrite_table(make_df(spark, [(" padded ", 2015)], SCHEMA), table)
    with pytest.raises(RuntimeError, match="unchanged"):
        catalog.convert_table(spark, table, "csv")
    assert_rows(catalog.read_table(spark, table), [(" padded ", 2015)])


def test_merge_is_idempotent_per_batch_id(spark, tmp_path):
    def sum_values(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key", "at").agg(F.sum("value").alias("value"))

    table = MergeTable(
        spark, str(tmp_path), TIMESTAMPED_SCHEMA, ["key"], "at", period_days=1
    )
    for batch_id in (0, 0, 1, 0):
        table.merge(
            make_df(spark, [("a", MONDAY, 1)], TIMESTAMPED_SCHEMA), sum_values, batch_id
        )
    assert_rows(table.read(), [("a", MONDAY, 2)])


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), SCHEMA, ["season"])
    assert_rows(table.read(), [])
    for batch_id, name in ((0, "first"), (1, "second"), (1, "second")):
        table.append(make_df(spark, [(name, 2015)], SCHEMA), batch_id)
    assert_rows(table.read(), [("first", 2015), ("second", 2015)])
    assert_rows(table.read_latest(["season"]), [("second", 2015)])


def test_dropped_external_table_can_be_reattached(spark):
    table = Lake(spark).table("scores", "rows")
    catalog.overwrite_table(
        make_df(spark, [("a", 2015), ("b", None)], SCHEMA), table, ["season"]
    )
    catalog.drop_table(spark, table)
    catalog.attach_table(spark, table)
    assert catalog.partition_columns(spark, table) == ["season"]
    assert_rows(catalog.read_table(spark, table), [("a", 2015), ("b", None)])


def test_staging_tables_are_written_to_shared_folder(spark):
    staged_df = workspace.stage(spark.range(3))
    assert all(
        spark.conf.get(workspace.SHARED_FOLDER_SETTING) in file
        for file in staged_df.inputFiles()
    )


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
