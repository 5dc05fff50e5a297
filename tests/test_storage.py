"""Test day-partitioned tables, exports and the shared working directory."""

import csv
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from raintide import schemas, storage
from raintide.sinks.day_table import DayTable
from raintide.sources.exports import read_history
from tests.builders import snapshot_files, values
from tests.faults import stopped_at

FIRST = date(2030, 1, 1)
SECOND = date(2030, 1, 2)
THIRD = date(2030, 1, 3)
TABLE_SCHEMA = "day date, k int, v string"


@pytest.fixture
def table(spark, make, tmp_path):
    df = make.table(
        TABLE_SCHEMA, [(FIRST, 1, "old"), (SECOND, 2, "old"), (SECOND, 3, "old")]
    )
    day_table = DayTable(spark, str(tmp_path), df.schema, "day", ["k"])
    day_table.upsert(df)
    return day_table


def test_upsert_rewrites_only_affected_partitions(make, table, tmp_path):
    files_before = snapshot_files(tmp_path / f"day={FIRST}")
    table.upsert(make.table(TABLE_SCHEMA, [(SECOND, 2, None), (THIRD, 4, "new")]))
    assert values(table.read(), "k", "v") == [
        (1, "old"),
        (2, None),
        (3, "old"),
        (4, "new"),
    ]
    assert table.totals([SECOND, THIRD]) == {SECOND: 2, THIRD: 1}
    assert snapshot_files(tmp_path / f"day={FIRST}") == files_before
    assert not snapshot_files(tmp_path / "_staging")


def test_missing_and_empty_partitions_have_no_rows(make, table, tmp_path):
    assert values(table.read([THIRD])) == []
    (tmp_path / f"day={THIRD}").mkdir()
    (tmp_path / f"day={THIRD}" / "part-0.parquet").touch()
    table.upsert(make.table(TABLE_SCHEMA, [(THIRD, 4, "new")]))
    assert values(table.read([THIRD])) == [(THIRD, 4, "new")]


def test_replace_can_empty_a_partition(make, table):
    keys_df = make.table("k int", [(1,), (2,)])
    table.replace(
        keys_df, make.table(TABLE_SCHEMA, [(SECOND, 5, "new")]), [FIRST, SECOND]
    )
    assert values(table.read()) == [(SECOND, 3, "old"), (SECOND, 5, "new")]


def test_partition_lost_during_overwrite_is_recovered_once(make, table, tmp_path):
    def delete_partition(*_):
        shutil.rmtree(tmp_path / f"day={SECOND}")

    with stopped_at("raintide.sinks.day_table.DayTable._publish", delete_partition):
        table.upsert(make.table(TABLE_SCHEMA, [(SECOND, 2, "new")]))
    assert values(table.read(), "k") == [(1,)]

    table.upsert(make.table(TABLE_SCHEMA, [(SECOND, 2, "newer")]))
    table.recover()
    assert values(table.read(), "k", "v") == [(1, "old"), (2, "newer"), (3, "old")]


def test_recovery_ignores_partially_staged_write(make, table):
    def write_partial_output(df, path):
        df.limit(1).write.parquet(path)

    rows_before = values(table.read())
    with stopped_at("raintide.storage.materialize", write_partial_output):
        table.upsert(make.table(TABLE_SCHEMA, [(SECOND, 2, "new")]))
    table.recover()
    assert values(table.read()) == rows_before


def test_read_history_returns_empty_if_missing_and_raises_if_malformed(spark, tmp_path):
    assert values(read_history(spark, str(tmp_path / "none"))) == []
    malformed_path = tmp_path / "history.csv"
    malformed_path.write_text(
        ",".join(schemas.HISTORY_FILE_HEADER) + "\n2030-01-01,08:00:00,A,x,,,\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_history(spark, str(malformed_path)).collect()


def test_scratch_tables_use_shared_dir_and_are_deleted_on_exit(spark):
    shared_dir = Path(spark.conf.get(storage.CHECKPOINT_DIR_KEY))
    entries_before = set(shared_dir.iterdir())
    with storage.scratch_tables(spark) as save:
        assert all(
            str(shared_dir) in path for path in save(spark.range(3)).inputFiles()
        )
    assert set(shared_dir.iterdir()) == entries_before


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
