from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.errors import TargetStateError
from spendlake.runtime import (
    run_in_parallel,
    materialize,
    new_scratch_path,
    shared_folder,
    temporary_scratch,
)
from spendlake.sources.stored_table import StoredTable
from tests.support import assert_rows, get_final_plan, make_df

SCHEMA = StructType().add("ano", "integer").add("key", "string").add("value", "integer")
INITIAL_ROWS = [(2023, "a", 1), (2024, "b", 2), (2024, "c", 3)]


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, partition_by="ano"
    ).create()
    assert (
        stored_table.replace(make_df(spark, SCHEMA, INITIAL_ROWS), {"by": "first"}) == 3
    )
    return stored_table


def test_create_is_idempotent_and_validates_schema(spark, table):
    assert_rows(table.create().read(), INITIAL_ROWS)
    assert StoredTable.open(spark, table.path) == table
    with pytest.raises(TargetStateError, match="other columns"):
        StoredTable(spark, table.path, SCHEMA[:2]).create()
    with pytest.raises(TargetStateError, match="no table"):
        StoredTable.open(spark, f"{table.path}-absent")


def test_replace_partitions_preserves_other_partitions(spark, table):
    untouched_partition = table.folders()[0]
    table.replace_partitions(make_df(spark, SCHEMA, [(2024, "d", 4)]))
    assert_rows(table.read(), [INITIAL_ROWS[0], (2024, "d", 4)])
    assert (
        untouched_partition.endswith("ano=2023")
        and untouched_partition in table.folders()
    )


def test_upsert_updates_existing_keys_and_inserts_new_keys(spark, table):
    table.upsert(
        make_df(spark, SCHEMA, [(2024, "b", None), (2025, "e", 5)]), ["ano", "key"]
    )
    assert_rows(
        table.read(),
        [INITIAL_ROWS[0], (2024, "b", None), INITIAL_ROWS[2], (2025, "e", 5)],
    )


def test_compaction_preserves_rows_and_commit_metadata(spark, table):
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS), {"batch": 1})
    table.compact()
    assert_rows(table.read(), INITIAL_ROWS * 2)
    assert (len(table.folders()), table.notes) == (2, {"batch": 1})


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("key") == "c", F.raise_error("made to fail")).otherwise(0)
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df, {"by": "second"})
    assert_rows(table.read(), INITIAL_ROWS)
    assert table.notes == {"by": "first"}


def test_reads_are_snapshot_isolated_and_obsolete_folders_are_retained(spark, table):
    snapshot = table.read()
    table.replace(make_df(spark, SCHEMA, []))
    assert_rows(table.read(), [])
    assert_rows(snapshot, INITIAL_ROWS)
    assert all(Path(folder).is_dir() for folder in table.obsolete_folders())
    assert len(table.obsolete_folders()) == 2


def test_writer_removes_only_its_own_obsolete_folders(spark, table):
    writer = StoredTable.open(spark, table.path)
    writer.replace(make_df(spark, SCHEMA, INITIAL_ROWS[:1]))
    other_writer_folders = writer.obsolete_folders()
    writer.replace(make_df(spark, SCHEMA, INITIAL_ROWS[1:]))
    writer.remove_own_obsolete()
    assert (
        len(other_writer_folders) == 1
        and writer.obsolete_folders() == other_writer_folders
    )
    assert_rows(writer.read(), INITIAL_ROWS[1:])


def test_second_concurrent_commit_is_rejected(spark, table):
    staged_write = table.draft(make_df(spark, SCHEMA, [(2025, "slow", 0)]))
    table.append(make_df(spark, SCHEMA, [(2025, "fast", 0)]))
    with pytest.raises(TargetStateError, match="another writer"):
        staged_write.append()
    assert_rows(table.read(), [*INITIAL_ROWS, (2025, "fast", 0)])


def test_year_filter_prunes_partitions(table):
    assert "PartitionFilters: [isnotnull(ano" in get_final_plan(
        table.read().filter("ano = 2024")
    )


def test_temporary_scratch_removes_only_data_created_in_its_scope(spark):
    outer_df = materialize(spark.range(2), "kept")
    with temporary_scratch(spark):
        (path,) = run_in_parallel(
            spark, lambda label: new_scratch_path(spark, label), ["from-a-thread"]
        )
        scratch_dir = Path(path.removeprefix("file:")).parent
        assert scratch_dir.is_dir()
    assert not scratch_dir.exists()
    assert outer_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
