"""Tests that sinks stay consistent after failed, repeated and empty writes."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from coverdesk.sinks.append_table import AppendTable
from coverdesk.sinks.buckets import BUCKETS_SETTING, BucketedCopy
from coverdesk.sinks.folders import (
    CHECKPOINT_SETTING,
    Folder,
    materialize,
    materialized,
    get_checkpoint_root,
)
from coverdesk.sinks.keyed_table import KeyedTable
from coverdesk.sources.schemas import BIGINT, TEXT, build_schema
from tests.builders import get_parquet_mtimes, collect_sorted_rows

SCHEMA = build_schema(id=BIGINT, value=TEXT)


@pytest.fixture
def rows(spark):
    def make_df(ids, value):
        id_column = F.explode(F.lit(list(ids)).cast("array<bigint>")).alias("id")
        return spark.range(1, numPartitions=1).select(
            id_column, F.lit(value).alias("value")
        )

    return make_df


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after other tasks have written their partitions."""
    value_expr = "if(id < 39, 'partial', raise_error('lost executor')) AS value"
    return spark.range(40, numPartitions=20).selectExpr("id", value_expr)


def test_append_is_idempotent_per_run(output, rows):
    table = AppendTable(output / "table", "run")
    for run_id, value in [(1, "a"), (2, "b"), (1, "again")]:
        assert table.append(rows([7], value), run_id)
    assert collect_sorted_rows(table.folder.read()) == [(7, "a", 1), (7, "b", 2)]
    assert table.runs() == ["1", "2"]


def test_failed_append_commits_no_partial_data(output, rows, failing):
    table = AppendTable(output / "table")
    with pytest.raises(Exception, match="lost executor"):
        table.append(failing, 1)
    assert not table.holds(1)
    table.append(rows([1], "whole"), 1)
    assert collect_sorted_rows(table.read(SCHEMA)) == [(1, "whole")]


def test_empty_append_writes_nothing(output, rows):
    table = AppendTable(output / "table")
    assert not table.append(rows([], "a"), 1)
    assert not get_parquet_mtimes(output)
    assert (
        collect_sorted_rows(table.read(SCHEMA))
        == collect_sorted_rows(table.read_run(1, SCHEMA))
        == []
    )


def test_upsert_replaces_all_rows_for_key_across_compactions(output, rows):
    table = KeyedTable(output / "table", SCHEMA, ["id"], compact_after=3)
    expected = []
    for step, ids in enumerate([[1, 2, 2], [2, 3], [], [1, 1], [4], [2], [3, 4]]):
        table.upsert(rows(ids, str(step)))
        expected = [row for row in expected if row[0] not in ids] + [
            (n, str(step)) for n in ids
        ]
        assert collect_sorted_rows(table.read()) == sorted(expected)
        assert collect_sorted_rows(table.read_keys(rows([2, 2, 9], ""))) == [
            r for r in expected if r[0] == 2
        ]
    # With this upsert, only the bucket for key 2 reaches four changes and is compacted.
    table.upsert(rows([2], "last"))
    assert collect_sorted_rows(table.read()) == sorted(
        [r for r in expected if r[0] != 2] + [(2, "last")]
    )
    assert all(
        "snapshot=7" in path for path in table.read_keys(rows([2], "")).inputFiles()
    )
    assert collect_sorted_rows((table.folder / "snapshot=7").read(), "id") == [(2,)]


def test_key_lookup_reads_only_matching_bucket(output, rows, configure):
    table = KeyedTable(output / "table", SCHEMA, ["id"])
    table.upsert(rows(range(200), "a"))
    bucketed_copy = BucketedCopy(table.read(), ["id"])
    configure({BUCKETS_SETTING: "5"})
    table.upsert(rows(range(100), "b"))
    matched_df = table.read_keys(rows([7], ""))
    assert collect_sorted_rows(matched_df) == [(7, "b")]
    assert len(matched_df.inputFiles()) == 2 and len(table.read().inputFiles()) == 32
    bucket_df = bucketed_copy.around(rows([7], ""))
    assert (7, "a") in collect_sorted_rows(bucket_df) and len(
        bucket_df.inputFiles()
    ) == 1


def test_upsert_skips_replayed_version(output, rows):
    table = KeyedTable(output / "table", SCHEMA, ["id"])
    table.upsert(rows([1], "first"), version=0)
    table.upsert(rows([1], "replayed"), version=0)
    assert collect_sorted_rows(table.read()) == [(1, "first")]


def test_failed_upsert_preserves_previous_state(output, rows, failing):
    table = KeyedTable(output / "table", SCHEMA, ["id"])
    table.upsert(rows([1], "before"))
    with pytest.raises(Exception, match="lost executor"):
        table.upsert(failing)
    assert collect_sorted_rows(table.read()) == [(1, "before")]


def test_upsert_changed_skips_unchanged_rows(output, rows):
    table = KeyedTable(output / "table", SCHEMA, ["id"])
    table.upsert_changed(rows([1, 2], "a"))
    table.upsert_changed(rows([1], "a").union(rows([2, 3], "b")))
    assert collect_sorted_rows(table.last_change()) == [(2, "b"), (3, "b")]


def test_upsert_newer_skips_stale_rows(output, rows):
    table = KeyedTable(output / "table", SCHEMA, ["id"])
    table.upsert_newer(rows([1, 2], "2024-02"), "value")
    table.upsert_newer(rows([1, 3], "2024-01").union(rows([2], "2024-03")), "value")
    assert collect_sorted_rows(table.read()) == [
        (1, "2024-02"),
        (2, "2024-03"),
        (3, "2024-01"),
    ]


def test_replace_is_all_or_nothing_and_archives_old_files(output, rows, failing):
    folder = output / "extract"
    folder.replace(rows([1, 2], "old").write)
    old_files = {path.name for path in get_parquet_mtimes(folder)}
    with pytest.raises(Exception, match="lost executor"):
        folder.replace(failing.write)
    assert collect_sorted_rows(folder.read()) == [(1, "old"), (2, "old")]
    folder.replace(rows([3], "new").write)
    assert collect_sorted_rows(folder.read()) == [(3, "new")]
    assert {path.name for path in get_parquet_mtimes(output / "_replaced")} == old_files


def test_replace_recovers_from_failure_between_renames(output, rows, monkeypatch):
    folder = output / "extract"
    original_move = Folder._move_to
    folder.replace(rows([1], "old").write)

    def move_or_fail(source, target):
        if target == folder:
            raise OSError("stopped for the test")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "_move_to", move_or_fail)
        folder.replace(rows([2], "new").write)
    assert not folder.exists() and collect_sorted_rows(folder.read()) == [(2, "new")]
    folder.replace(rows([3], "newer").write)
    assert collect_sorted_rows(folder.read()) == [(3, "newer")]


def test_materialized_deletes_temporary_files_on_exit(spark, rows):
    with materialized(rows([1], "a")) as materialized_df:
        files = [Folder(spark, path) for path in materialized_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_materialize_writes_under_checkpoint_root(spark, rows):
    checkpoint_root = get_checkpoint_root(spark).removeprefix("file://")
    assert all(
        checkpoint_root in path for path in materialize(rows([1], "a")).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_root():
    def make_stub_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_checkpoint_root(make_stub_session({CHECKPOINT_SETTING: "hdfs:///scratch"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(make_stub_session({}))
