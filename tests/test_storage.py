"""Tests for atomic, idempotent table writes and recovery from write failures and catalog loss."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.making import make_df
from tillflow.session import default_settings
from tillflow.storage import batch_files, catalog, folder
from tillflow.storage.batch import Batch
from tillflow.storage.folder import Folder
from tillflow.storage.keyed import KeyedTable, build_additive_update
from tillflow.storage.partitioned import PartitionedTable, partition_by_key_range
from tillflow.storage.reading import read_table, discover_tables
from tillflow.storage.scratch import (
    IterationWorkspace,
    Workspace,
    get_checkpoint_folder,
)
from tillflow.storage.tables import (
    DeltaLakeTable,
    ParquetTable,
    open_table,
    replace_table,
)

TABLE_SCHEMA = "k string, n bigint"


def rows(spark, *values):
    return make_df(spark, TABLE_SCHEMA, *values).coalesce(1)


def make_failing_df(spark):
    """Return a DataFrame where one task fails after the other has written its rows."""
    return spark.range(0, 2, 1, 2).selectExpr(
        "'x' AS k", "IF(id = 1, raise_error('no'), id) AS n"
    )


def list_table_entries(spark, table) -> list[str]:
    root = Path(catalog.default_folder(spark, table).path.removeprefix("file:"))
    return sorted(
        entry.name for entry in root.iterdir() if entry.name != "_description"
    )


def keyed(spark, table, columns: str = TABLE_SCHEMA) -> KeyedTable:
    return KeyedTable(spark, table, columns, ["k"], partition_by_key_range(spark, "k"))


def test_append_is_idempotent_per_writer(spark, table):
    target = ParquetTable(spark, table, TABLE_SCHEMA)
    for batch in (Batch("a/b-1", 0), Batch("a/b-1", 0), Batch("other", 0)):
        target.append(rows(spark, ("x", 1)), batch)
    assert_rows(read_table(spark, table), ("x", 1), ("x", 1))
    assert list(target.last_batches()) == ["a/b-1", "other"]


def test_failed_writes_preserve_data_and_leave_no_staging_files(spark, table):
    target = ParquetTable(spark, table, TABLE_SCHEMA)
    target.append(rows(spark, ("old", 1)), Batch("w", 0))
    for write in (target.append, target.replace):
        with pytest.raises(PySparkException):
            write(make_failing_df(spark), Batch("w", 1))
    assert_rows(read_table(spark, table), ("old", 1))
    assert len(list_table_entries(spark, table)) == 1
    assert not target.has(Batch("w", 1))


def test_retried_batch_is_skipped_after_replace(spark, table):
    target = ParquetTable(spark, table, TABLE_SCHEMA)
    for batch_id in (9, 10):
        target.append(rows(spark, ("x", batch_id)), Batch("w", batch_id))
    old_snapshot = target.read()
    for _ in range(2):
        target.replace(target.read().withColumn("n", F.col("n") + 1))
    target.append(rows(spark, ("x", 10)), Batch("w", 10))
    assert_rows(read_table(spark, table), ("x", 11), ("x", 12))
    assert_rows(old_snapshot, ("x", 9), ("x", 10))


def test_replace_does_not_lose_concurrent_append(spark, table, monkeypatch):
    target = ParquetTable(spark, table, TABLE_SCHEMA)
    original_write = batch_files.write_files

    def write_with_concurrent_append(*args):
        monkeypatch.undo()
        original_write(*args)
        ParquetTable(spark, table, TABLE_SCHEMA).append(
            rows(spark, ("late", 1)), Batch("other")
        )

    monkeypatch.setattr(batch_files, "write_files", write_with_concurrent_append)
    with pytest.raises(RuntimeError, match="during its replacement"):
        target.replace(rows(spark))
    assert_rows(read_table(spark, table), ("late", 1))


def test_cleanup_removes_only_snapshots_from_current_run(spark, table, monkeypatch):
    replace_table(table, rows(spark, ("earlier run", 1)))
    monkeypatch.setattr(folder, "_own_paths", set())
    for i in range(4):
        replace_table(table, rows(spark, ("this run", i)))
    assert [int(name.split("-")[1]) for name in list_table_entries(spark, table)] == [
        0,
        1,
        4,
        5,
    ]


def test_folder_refuses_to_delete_unowned_paths(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(ValueError, match="left alone"):
        Folder(spark, str(tmp_path)).discard("precious")
    assert (tmp_path / "precious").exists()


def test_catalog_entry_is_restored_from_table_folder(spark, table, monkeypatch):
    target = ParquetTable(spark, table, TABLE_SCHEMA)
    monkeypatch.setattr(target, "_announce", lambda path: None)
    target.replace(rows(spark, ("unannounced", 1)))
    for drop_table in (False, True):
        if drop_table:
            spark.sql(f"DROP TABLE {table}")
        ParquetTable(spark, table, TABLE_SCHEMA)
        assert_rows(read_table(spark, table), ("unannounced", 1))


def test_schema_evolution_adds_columns_without_rewriting_files(spark, table):
    ParquetTable(spark, table, TABLE_SCHEMA).append(
        rows(spark, ("old", 1)), Batch("w", 0)
    )
    original_files = read_table(spark, table).inputFiles()
    evolved_df = rows(spark, ("new", 2)).withColumn("note", F.lit("!"))
    ParquetTable(spark, table, evolved_df.schema).append(evolved_df, Batch("w", 1))
    assert_rows(read_table(spark, table), ("old", 1, None), ("new", 2, "!"))
    assert set(original_files) < set(spark.table(table).inputFiles())


def test_rejects_table_created_by_incompatible_writer(spark, table):
    rows(spark, ("theirs", 1)).write.saveAsTable(table)
    for table_factory in (ParquetTable, keyed):
        with pytest.raises(ValueError, match="another kind of writer"):
            table_factory(spark, table, TABLE_SCHEMA)
    assert_rows(read_table(spark, table), ("theirs", 1))


def test_delta_table_is_written_through_spark(spark, table, monkeypatch):
    monkeypatch.setattr(catalog, "uses_delta", lambda _: True)
    target = open_table(spark, table, TABLE_SCHEMA)
    assert isinstance(target, DeltaLakeTable)
    target.append(rows(spark, ("x", 1)), Batch("w", 0))
    assert_rows(spark.table(table), ("x", 1))
    target.replace(rows(spark, ("y", 2)))
    assert_rows(spark.table(table), ("y", 2))


def test_unaffected_partitions_are_neither_read_nor_rewritten(spark, table):
    def make_range_df(start: int, end: int):
        return spark.range(start, end).selectExpr("string(id) AS k", "1L AS n")

    target = keyed(spark, table)
    target.put(make_range_df(100_000, 150_000), Batch("w", 0))
    [affected_partition] = target.partitions_of(make_range_df(120_000, 125_000))
    files = (Path(unquote(urlparse(uri).path)) for uri in target.read().inputFiles())
    other_files = [
        path for path in files if f"_partition={affected_partition}" not in path.parts
    ]
    assert len(other_files) == 4
    for path in other_files:
        path.write_text("Damaged on purpose: any attempt to read this file fails.")

    target.merge(
        make_range_df(120_000, 125_000), Batch("w", 1), build_additive_update("n")
    )
    result = target.lookup(make_range_df(122_000, 126_000).select("k"))
    assert_rows(result.groupBy("n").count(), (2, 3000), (1, 1000))
    assert all(path.read_text().startswith("Damaged") for path in other_files)


def test_merges_match_reference_dict(spark, table):
    target, expected, rng = keyed(spark, table), {}, random.Random(2)
    keys = [None, "", "a0001", "a0002", "b0001", "c0001"]
    for batch_id in range(4):
        changes = {key: rng.choice([-1, 1]) for key in rng.sample(keys, 3)}
        for batch in (Batch("w", batch_id), Batch("w", batch_id), Batch("w", 0)):
            target.merge(
                rows(spark, *changes.items()), batch, build_additive_update("n")
            )
        expected |= {key: expected.get(key, 0) + n for key, n in changes.items()}
        assert_rows(read_table(spark, table), *expected.items())
        assert_rows(spark.table(table), *expected.items())


def test_put_replaces_all_rows_for_key(spark, table):
    target = keyed(spark, table, f"{TABLE_SCHEMA}, _own int")
    initial = rows(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1), ("gone", None))
    updates = rows(spark, ("a", 3), ("b", None))
    for batch_id, changes in enumerate((initial, updates)):
        target.put(
            changes.withColumn("_own", F.lit(batch_id)),
            Batch("w", batch_id),
            "n IS NULL",
        )
    assert_rows(spark.sql(f"SELECT * FROM {table}"), ("a", 3), ("c", 1))
    assert_rows(target.lookup(make_df(spark, "k string", ("a",), ("b",))), ("a", 3, 1))


def test_revise_rewrites_only_changed_partitions(spark, table):
    target = keyed(spark, table)
    target.put(
        rows(spark, ("the same", None), ("changed", 1), (None, 1)), Batch("w", 0)
    )
    files = target.read().inputFiles()
    new_rows = [("the same", None), ("changed", 2), ("new", 1)]
    target.revise(target.read(), rows(spark, *new_rows), Batch("w", 1))
    assert_rows(read_table(spark, table), *new_rows)
    assert len(set(files) & set(target.read().inputFiles())) == 1


@pytest.mark.parametrize("moves", range(1, 7))
def test_merge_is_atomic_on_crash_between_moves(spark, table, monkeypatch, moves):
    old_rows, new_rows = ([("a0001", n), ("b0001", n)] for n in (1, 2))
    target = keyed(spark, table)
    original_move = Folder.move
    remaining_moves = iter(range(moves))
    target.put(rows(spark, *old_rows), Batch("w", 0))

    def move_until_crash(*args):
        assert next(remaining_moves, None) is not None, "crash"
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="crash"):
        patch.setattr(folder, "_own_paths", set())
        patch.setattr(Folder, "move", move_until_crash)
        target.merge(rows(spark, *old_rows), Batch("w", 1), build_additive_update("n"))
    assert_rows(read_table(spark, table), *(new_rows if moves > 1 else old_rows))
    keyed(spark, table).merge(
        rows(spark, *old_rows), Batch("w", 1), build_additive_update("n")
    )
    assert_rows(spark.table(table), *new_rows)


@pytest.mark.parametrize("moves", range(1, 5))
def test_single_file_rewrite_is_atomic_on_crash(spark, table, monkeypatch, moves):
    old_rows = [("a0001", 1), ("a0002", 1)]
    new_rows = [("a0001", 2), ("a0002", 1), ("a0003", 1)]
    target = keyed(spark, table)
    original_move = Folder.move
    remaining_moves = iter(range(moves))
    monkeypatch.setattr("tillflow.storage.partitioned.SMALL_FILE_BYTES", 0)
    with default_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        target.append(rows(spark, *old_rows), Batch("w", 0))

    def increment_first_row(df):
        return df.withColumn("n", F.expr("IF(k = 'a0001', n + 1, n)"))

    def amend(target_table: PartitionedTable) -> None:
        partitions = target_table.partitions()
        inserts = rows(spark, new_rows[-1])
        file = (
            target_table.read_with_files(partitions)
            .filter("k = 'a0001'")
            .first()["_file"]
        )
        target_table.amend(
            partitions, [file], increment_first_row, inserts, Batch("w", 1)
        )

    def move_until_crash(*args):
        assert next(remaining_moves, None) is not None, "crash"
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="crash"):
        patch.setattr(folder, "_own_paths", set())
        patch.setattr(Folder, "move", move_until_crash)
        amend(target)
    assert_rows(read_table(spark, table), *(new_rows if moves > 1 else old_rows))
    amend(keyed(spark, table))
    assert_rows(spark.table(table), *new_rows)


def test_discovers_empty_tables_with_their_columns(spark, tmp_path, table):
    spark.sql(f"CREATE DATABASE {table} LOCATION '{tmp_path}'")
    (tmp_path / "no_table").mkdir()
    ParquetTable(spark, f"{table}.appended", TABLE_SCHEMA)
    PartitionedTable(
        spark,
        f"{table}.merged",
        f"{TABLE_SCHEMA}, _own int",
        partition_by_key_range(spark, "k"),
    )
    tables = discover_tables(spark, str(tmp_path))
    assert list(tables) == ["appended", "merged"]
    assert all(df.columns == ["k", "n"] and df.isEmpty() for df in tables.values())


def test_workspace_is_cleaned_up_on_context_exit(spark):
    entries_before = get_checkpoint_folder(spark).names()
    with Workspace(spark) as workspace:
        assert_rows(workspace.store(workspace.store(rows(spark, ("x", 1)))), ("x", 1))
    assert get_checkpoint_folder(spark).names() == entries_before


def test_iteration_workspace_keeps_only_latest_state_in_checkpoint_folder(spark):
    workspace = IterationWorkspace(spark)
    entries_before = set(get_checkpoint_folder(spark).names())
    state = workspace.store(rows(spark, ("x", 1)))
    state = workspace.store(state.withColumn("n", F.col("n") + 1))
    assert_rows(state, ("x", 2))
    assert (
        get_checkpoint_folder(spark).path
        == f"file:{spark.conf.get('spark.checkpoint.dir')}"
    )
    assert len(set(get_checkpoint_folder(spark).names()) - entries_before) == 1


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
