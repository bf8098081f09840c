"""Tests for stored tables and the shared workspace folder."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from saleslens.sources.tables import KeyedTable, StoredTable
from saleslens.workspace import CHECKPOINT_DIR, new_folder, pin, get_shared_folder
from tests.compare import assert_rows


def make_key_value_df(spark, *rows):
    values = ", ".join(f"(int({key or 'NULL'}), {value})" for key, value in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS rows(key, value)")


def test_reading_missing_table_raises(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, (1, 10)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("key", "value + 1 AS value"))
    assert_rows(snapshot_df, [(1, 10)])
    assert_rows(StoredTable(spark, str(tmp_path)).read(), [(1, 11)])
    [unused_folder] = table.unused_folders()
    assert_rows(spark.read.parquet(unused_folder), [(1, 10)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by="key")
    table.replace(make_key_value_df(spark, (1, 10)))
    failing_df = spark.range(8).selectExpr(
        "1 key", "if(id = 7, raise_error('disk full'), 0) value"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace_partitions(failing_df)
    assert_rows(StoredTable(spark, str(tmp_path), partition_by="key").read(), [(1, 10)])


def test_only_written_and_listed_partitions_are_overwritten(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by="key")
    table.replace(make_key_value_df(spark, (None, 0), (1, 10), (2, 20), (3, 30)))
    untouched_files = table.read([3]).inputFiles()
    table.replace_partitions(
        make_key_value_df(spark, (None, 1), (1, 11), (4, 40)), partitions=[2]
    )
    assert_rows(table.read(), [(None, 1), (1, 11), (3, 30), (4, 40)])
    assert_rows(table.read([None, 2]), [(None, 1)])
    assert table.read([3]).inputFiles() == untouched_files


def test_compaction_preserves_appended_rows_and_idempotency_token(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_folders=2)
    for batch_id in range(1, 6):
        table.append(make_key_value_df(spark, (1, batch_id)), token=f"batch {batch_id}")
    reopened = StoredTable(spark, str(tmp_path))
    assert_rows(reopened.read(), [(1, batch_id) for batch_id in range(1, 6)])
    assert len({path.rsplit("/", 1)[0] for path in reopened.read().inputFiles()}) <= 2
    assert reopened.has_applied("batch 5") and not reopened.has_applied("batch 6")


def test_upsert_keeps_last_written_row_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_folders=2)
    for rows in ([(None, 9), (1, 9), (2, 9)], [(1, 5)], [(None, 4)], [(1, 3)]):
        table.upsert(make_key_value_df(spark, *rows))
    assert_rows(table.current(), [(None, 4), (1, 3), (2, 9)])
    assert_rows(table.current(where="key = 1"), [(1, 3)])


def test_upsert_does_not_replace_newer_row_with_older(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], newest_by=["value"])
    table.upsert(make_key_value_df(spark, (1, 9), (2, 1)))
    table.upsert(make_key_value_df(spark, (1, 5), (2, 5)))
    assert_rows(table.current(), [(1, 9), (2, 5)])


def test_pin_writes_to_session_checkpoint_dir(spark, tmp_path):
    original_folder = get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR, tmp_path.as_uri())
    checkpointed_df = pin(session.range(10, numPartitions=2))
    spark.sparkContext.setCheckpointDir(original_folder)
    assert len(list(tmp_path.glob("*/rdd-*/part-*"))) == 2
    assert checkpointed_df.count() == 10


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folders_are_unique_and_under_cluster_checkpoint_dir():
    spark = make_fake_cluster_session({CHECKPOINT_DIR: "hdfs:///shared/"})
    assert new_folder(spark, "x").startswith("hdfs:///shared/saleslens/x-")
    assert new_folder(spark, "x") != new_folder(spark, "x")


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(make_fake_cluster_session({}))


LOCAL_PROGRAM = """
from pathlib import Path
from unittest.mock import Mock
from saleslens.workspace import new_folder

context = Mock(master="local", getCheckpointDir=Mock(return_value=None))
context.setCheckpointDir = lambda path: context.getCheckpointDir.configure_mock(return_value=path)
for settings in ({{"spark.checkpoint.dir": {named!r}}}, {{}}):
    folder = Path(new_folder(Mock(conf=settings, sparkContext=context), "x"))
    folder.mkdir(parents=True)
    print(folder)
"""


def test_exit_cleanup_removes_temp_folder_but_keeps_configured_folder(tmp_path):
    stdout = subprocess.check_output(
        [sys.executable, "-c", LOCAL_PROGRAM.format(named=str(tmp_path / "named"))],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "TMPDIR": str(tmp_path)},
        text=True,
    )
    configured_folder, temp_folder = map(Path, stdout.splitlines())
    assert configured_folder.is_dir() and temp_folder.is_relative_to(tmp_path)
    assert os.listdir(tmp_path) == ["named"]
