from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tallyhouse.errors import MissingInputError, StorageError
from tallyhouse.model import DATE, LONG, schema
from tallyhouse.sources import scratch
from tallyhouse.sources.stored import StoredTable
from tests.inputs import values

TABLE_SCHEMA = schema(date=DATE, count=LONG)
JANUARY, FEBRUARY, MARCH = (date(2025, month, 5) for month in (1, 2, 3))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(
        spark, str(tmp_path / "a [b] table"), TABLE_SCHEMA, monthly_by="date"
    )


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), TABLE_SCHEMA)


def read_sorted_rows(table):
    return sorted(values(table.read()))


def test_missing_table_raises_on_read_but_not_on_read_or_empty(open_table):
    with pytest.raises(MissingInputError):
        open_table().read()
    assert open_table().read_or_empty().schema == TABLE_SCHEMA


def test_readers_have_snapshot_isolation(open_table, rows):
    open_table().replace(rows((JANUARY, 1)))
    snapshot = open_table().read()
    open_table().replace(rows((FEBRUARY, 2)))
    assert values(snapshot) == [(JANUARY, 1)]
    assert read_sorted_rows(open_table()) == [(FEBRUARY, 2)]
    assert len(open_table().unused_folders()) == 1


def test_partition_overwrite_preserves_files_in_other_partitions(open_table, rows):
    table = open_table()
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)))
    january_files = table.read(["2025-01"]).inputFiles()
    table.replace(rows((FEBRUARY, 20)), ["2025-02", "2025-03"])
    assert read_sorted_rows(open_table()) == [(JANUARY, 1), (FEBRUARY, 20)]
    assert table.read(["2025-01"]).inputFiles() == january_files
    assert [folder[-7:] for folder in table.unused_folders()] == ["2025-02", "2025-03"]


def test_compaction_rewrites_only_fragmented_partitions(open_table, rows):
    table = open_table()
    table.append(rows((JANUARY, 1), (MARCH, 3)), notes={"step": 1})
    table.append(rows((MARCH, 4)))
    january_files = table.read(["2025-01"]).inputFiles()
    table.compact(max_folders=1)
    assert (read_sorted_rows(table), table.notes) == (
        [(JANUARY, 1), (MARCH, 3), (MARCH, 4)],
        {"step": 1},
    )
    assert len(table.folders()) == 2
    assert table.read(["2025-01"]).inputFiles() == january_files


def test_failed_write_or_validation_leaves_table_unchanged(open_table, rows):
    def fail_validation(staged_df):
        assert sorted(values(staged_df)) == [(JANUARY, 1), (MARCH, 3)]
        raise LookupError

    open_table().replace(rows((JANUARY, 1)), notes={"step": 1})
    with pytest.raises(LookupError):
        open_table().append(rows((MARCH, 3)), notes={"step": 2}, check=fail_validation)
    with pytest.raises(PySparkException):
        open_table().replace(
            rows((MARCH, 3)).withColumn("count", raise_error(lit("lost")))
        )
    assert (read_sorted_rows(open_table()), open_table().notes) == (
        [(JANUARY, 1)],
        {"step": 1},
    )


def test_stale_writer_fails_after_concurrent_commit(open_table, rows):
    stale_writer = open_table()
    concurrent_writer = open_table()
    concurrent_writer.append(rows((JANUARY, 1)))
    with pytest.raises(StorageError):
        stale_writer.append(rows((MARCH, 3)))
    assert read_sorted_rows(open_table()) == [(JANUARY, 1)]


def test_scratch_space_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = scratch.materialize(spark.range(3))
    assert scratch.new_scratch_path(spark, "trial").startswith(checkpoint_dir)
    assert list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
    assert materialized_df.count() == 3


def mock_session_without_shared_dir(master: str):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_local_mode_falls_back_to_a_single_temp_dir():
    session = mock_session_without_shared_dir("local[2]")
    first, second = (Path(scratch.new_scratch_path(session, "trial")) for _ in range(2))
    assert first != second
    assert first.parent == second.parent
    assert first.parent.is_dir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_disk(master):
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_session_without_shared_dir(master), "trial")
