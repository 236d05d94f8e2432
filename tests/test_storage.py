"""Test that table writes are atomic and committed files are never deleted."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.storage import scratch
from callhouse.storage.folders import Folder
from callhouse.storage.table import Table
from callhouse.storage.versions import (
    ConcurrentWriteError,
    latest_version,
    publish_version,
)
from callhouse.storage.warehouse import FACT, TABLE_SCHEMAS
from tests.support import make_fact_row, make_dataframe

ID_SCHEMA = schemas.struct(id=schemas.LONG)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "numbers"), ID_SCHEMA)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_missing_table_reads_as_empty_with_schema(open_table):
    assert open_table().version == 0
    assert open_table().read().schema == ID_SCHEMA
    assert ids(open_table().read()) == []


def test_readers_have_snapshot_isolation(spark, open_table):
    assert open_table().append(spark.range(2)) == 2
    snapshot = open_table().read()
    open_table().replace(snapshot.selectExpr("id + 10 AS id"))
    assert ids(snapshot) == [0, 1]
    assert ids(open_table().read()) == [10, 11]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_is_rolled_back(spark, open_table, tmp_path, write):
    open_table().append(spark.range(2))
    paths_before = set(tmp_path.rglob("*"))
    failing_df = spark.range(100).select(
        F.expr("if(id = 99, raise_error('lost'), id) AS id")
    )
    with pytest.raises(Exception, match="lost"):
        write(open_table(), failing_df)
    assert ids(open_table().read()) == [0, 1]
    assert set(tmp_path.rglob("*")) == paths_before


def test_second_concurrent_writer_fails(spark, open_table):
    first, second = open_table(), open_table()
    first.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second.append(spark.range(5))
    assert ids(open_table().read()) == [0]


def test_empty_append_commits_only_a_new_watermark(spark, open_table):
    table = open_table()
    table.create()
    table.append(spark.range(0))
    assert table.version == 1
    table.append(spark.range(0), batch=4)
    assert (open_table().mark("batch"), open_table().folders) == (4, [])


def test_incremental_read_returns_full_table_after_replace(spark, open_table):
    table = open_table()
    table.append(spark.range(2))
    start_version = table.version
    table.append(spark.range(5, 8))
    increment = table.since(start_version)
    assert (ids(increment.rows), increment.count, increment.is_whole_table) == (
        [5, 6, 7],
        3,
        False,
    )

    table.replace(spark.range(1))
    assert table.since(start_version).is_whole_table
    assert table.since(table.version).count == 0


def test_compaction_merges_only_small_appends(spark, open_table, monkeypatch):
    monkeypatch.setattr("callhouse.storage.table.SMALL_PART_ROWS", 3)
    for batch_id, bounds in enumerate([(0, 3), (3, 4), (4, 5), (5, 6)]):
        open_table().append(spark.range(*bounds), batch=batch_id)
    large_folder, *_ = open_table().folders
    open_table().compact()

    table = open_table()
    assert (ids(table.read()), table.count(), len(table.folders)) == (
        list(range(6)),
        6,
        2,
    )
    assert large_folder in table.folders and table.since(4).is_whole_table
    assert table.mark("batch") == 3


def test_deleting_rows_rewrites_only_affected_folders(spark, open_table):
    for df in (spark.range(3), spark.range(3, 6)):
        open_table().append(df)
    affected, unaffected = open_table().folders
    open_table().take_out(F.col("id") < 2)
    assert ids(open_table().read()) == [2, 3, 4, 5]
    assert unaffected in open_table().folders and affected not in open_table().folders


def test_latest_version_uses_logarithmic_probes_without_listing(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for version in range(1, 131):
        publish_version(folder, version, {"n": version})
        folder_spy = Mock(spec=["has", "read_text"], wraps=folder)
        assert latest_version(folder_spy) == (version, {"n": version})
        assert folder_spy.has.call_count <= 2 * version.bit_length() + 1


def test_registered_external_files_are_never_modified(spark, open_table, tmp_path):
    source_dir = tmp_path / "original"
    spark.range(3).write.parquet(str(source_dir))
    contents_before = {path: path.read_bytes() for path in source_dir.iterdir()}

    table = open_table()
    table.adopt(str(source_dir))
    table.append(spark.range(3, 4))
    assert (ids(table.read()), table.count()) == ([0, 1, 2, 3], 4)
    with pytest.raises(ValueError):
        table.adopt(str(source_dir))
    table.replace(spark.range(0))
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == contents_before


def test_registering_files_with_wrong_schema_reports_missing_columns(
    warehouse, awkward_dir
):
    with pytest.raises(ValueError, match="is_conversion"):
        warehouse.adopt(FACT, f"{awkward_dir}/silver_call_records.parquet")


def test_truncated_table_keeps_schema_for_external_readers(spark, open_table):
    open_table().replace(spark.range(0))
    assert spark.read.parquet(*open_table().folders).columns == ["id"]


def test_copied_table_is_self_contained(spark, open_table, tmp_path):
    open_table().append(spark.range(2))
    copy = Table(
        spark,
        str(shutil.copytree(tmp_path / "numbers", tmp_path / "backup")),
        ID_SCHEMA,
    )
    assert ids(copy.read()) == [0, 1]
    assert all("/backup/" in folder for folder in copy.folders)


def test_create_missing_preserves_existing_tables(spark, warehouse):
    warehouse.table(FACT).append(make_dataframe(spark, FACT, [make_fact_row("C1")]))
    for _ in range(2):
        warehouse.create_missing()
    assert {warehouse.table(name).version for name in TABLE_SCHEMAS} == {1}
    assert warehouse.read(FACT).count() == 1


def test_sql_parameters_prevent_injection(spark, warehouse):
    name = "x' OR '1' = '1"
    rows = [make_fact_row("C1", agent_name=name), make_fact_row("C2")]
    warehouse.table(FACT).append(make_dataframe(spark, FACT, rows))
    actual = warehouse.sql(
        f"SELECT call_id FROM {FACT} WHERE agent_name = :name", {"name": name}
    )
    assert actual.collect() == [("C1",)]


def test_staged_data_is_written_to_checkpoint_dir_and_removed_on_exit(spark):
    root = Path(scratch.checkpoint_root(spark).removeprefix("file:"))
    with scratch.staged(spark.range(3)) as staged_df:
        assert ids(staged_df) == [0, 1, 2]
        assert len(list(root.glob("stage-*"))) == 1
    assert not list(root.glob("stage-*"))


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "Folder", lambda _, path: Folder(spark, path))
    session = make_mock_session("yarn", str(tmp_path))
    scratch.checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(make_mock_session("yarn", None))
