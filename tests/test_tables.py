"""Tests for persisted tables and the shared checkpoint directory."""

from datetime import date
from posixpath import basename, dirname
from types import SimpleNamespace

import pytest

from tapemart.session import materialize, run_concurrently, get_shared_folder
from tapemart.sources.tables import INITIAL_STEP, KeyedTable, MonthPartitionedTable
from tests.compare import assert_same_rows
from tests.faults import InjectedFailure
from tests.feeds import frame

ROWS = "id string, day date"
JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


@pytest.mark.parametrize("compact_after", [1, 16])
def test_replace_overwrites_only_rows_in_scope(spark, tmp_path, compact_after):
    table = KeyedTable(
        spark, str(tmp_path), ROWS, ["id"], since="day", compact_after=compact_after
    )
    initial_rows = [
        (key, day) for key in ("a", "b", None) for day in (JANUARY, MARCH, MARCH)
    ]
    steps = [
        (initial_rows, initial_rows),
        ([("a", FEBRUARY), (None, JANUARY)], [("a", FEBRUARY)]),
        ([("b", MARCH), ("b", MARCH), ("c", JANUARY)], [("b", MARCH), ("c", MARCH)]),
        ([("c", MARCH)], []),
    ]
    expected, snapshots = [], []
    for step, (scope, rows) in enumerate(steps):
        table.replace(step, frame(spark, scope, ROWS), frame(spark, rows, ROWS))
        expected = [
            row
            for row in expected
            if not any(row[0] == key and row[1] >= day for key, day in scope)
        ] + rows
        snapshots.append(expected)
    for step, (_, rows) in enumerate(steps):
        assert_same_rows(table.read(through=step), snapshots[step])
        assert_same_rows(table.read_step(step), rows)

    obsolete_folders = {basename(folder) for folder in table.retired_folders()}
    active_folders = {
        basename(dirname(file))
        for step in (2, 3)
        for file in table.read(step).inputFiles()
    }
    assert (
        len(obsolete_folders) == (2 if compact_after == 1 else 0)
        and not obsolete_folders & active_folders
    )


def test_upsert_is_idempotent_and_rejects_out_of_order_steps(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROWS, ["id"])
    table.upsert(INITIAL_STEP, frame(spark, [("a", JANUARY), ("b", JANUARY)], ROWS))
    table.upsert(5, frame(spark, [("a", FEBRUARY)], ROWS))
    table.upsert(5, frame(spark, [("a", MARCH)], ROWS))
    assert_same_rows(table.read(), [("a", FEBRUARY), ("b", JANUARY)])
    with pytest.raises(ValueError, match="ascending"):
        table.upsert(4, frame(spark, [], ROWS))


def test_replacing_month_partitions_does_not_rewrite_other_partitions(spark, tmp_path):
    table = MonthPartitionedTable(spark, str(tmp_path), ROWS, "day")
    year_one_date = date(1, 1, 31)
    table.replace(
        1, frame(spark, [("a", year_one_date), ("a", JANUARY), ("a", FEBRUARY)], ROWS)
    )
    original_files = table.read({date(1, 1, 1)}).inputFiles()
    table.replace(
        2,
        frame(spark, [("b", date(2020, 1, 9)), ("b", MARCH)], ROWS),
        clear={JANUARY, FEBRUARY},
    )
    assert_same_rows(
        table.read(), [("a", year_one_date), ("b", date(2020, 1, 9)), ("b", MARCH)]
    )
    assert original_files and table.read({date(1, 1, 1)}).inputFiles() == original_files
    assert table.read(through=1).count() == 3 and table.retired_folders() == []

    table.replace(3, frame(spark, [("c", MARCH)], ROWS))
    assert table.retired_folders() == [
        table.partitions(through=1)[month] for month in (JANUARY, FEBRUARY)
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []

    def fail():
        raise InjectedFailure

    with pytest.raises(InjectedFailure):
        run_concurrently(spark, fail, lambda: results.append(spark.range(5).count()))
    assert results == [5]
