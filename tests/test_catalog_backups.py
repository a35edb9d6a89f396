"""Tests for backing up and archiving Spark catalog tables."""

from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from coverdesk.plans.reports import backup, queries
from coverdesk.sinks.catalog_table import SPLIT_SETTING, CatalogTable
from coverdesk.sinks.folders import Folder
from tests.builders import (
    parse_timestamp,
    get_parquet_mtimes,
    request,
    collect_sorted_rows,
)
from tests.running import (
    NO_BROADCAST_CONF,
    count_input_rows,
    count_shuffled_rows,
    collect_stage_metrics,
)


@pytest.fixture
def database(spark, output):
    """Create a database whose `lines` table has two identical rows for each of four requests."""
    name = f"reports_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{output.path}'")
    lines_df = spark.range(8).selectExpr(
        "id DIV 2 AS request_id", "'x' AS text", "id DIV 4 AS run"
    )
    lines_df.write.partitionBy("run").saveAsTable(f"{name}.lines")
    return name


def test_backs_up_catalog_tables_to_catalog_or_directory(spark, database, tmp_path):
    catalog_location = f"catalog:{database}"
    options = {"pairs": ["lines"]}
    for backup_location in (catalog_location, str(tmp_path / "backups")):
        for day in (4, 5, 5):
            run_options = {"run_date": date(2024, 3, day)}
            summary_df = queries.back_up_tables(
                spark,
                catalog_location,
                output_dir=backup_location,
                **run_options,
                **options,
            )
        assert collect_sorted_rows(summary_df, "backup_name", "rows_total") == [
            ("lines_bkp", 8),
            ("lines_bkp", 16),
        ]
        validation_df = queries.check_backups(
            spark, catalog_location, backup_dir=backup_location, **options
        )
        assert collect_sorted_rows(validation_df, "backup_rows", "matches") == [
            (8, True)
        ]
    assert spark.table(f"{database}.lines_bkp").count() == 16


@pytest.mark.parametrize(
    "stop_at", ["archive_batch=0", "_incoming/lines", "output/lines"]
)
def test_interrupted_archive_recovers_without_data_loss_or_duplicates(
    spark, database, inputs, output, monkeypatch, stop_at
):
    def run_archive(cutoff_day, *closed_ids):
        requests = [
            request(n, status="Closed", modified=parse_timestamp(f"2024-01-0{n + 1}"))
            for n in closed_ids
        ]
        options = {
            "database": database,
            "cutoff": date(2024, 1, cutoff_day),
            "pairs": ["lines"],
        }
        return collect_sorted_rows(
            queries.archive_closed_reports(spark, inputs(requests=requests), **options)
        )

    original_move = Folder._move_to

    def move_or_fail(folder, target):
        if target.path.endswith(stop_at):
            raise OSError("stopped for the test")
        original_move(folder, target)

    with monkeypatch.context() as patch, pytest.raises(
        backup.BackupError, match="archive lines"
    ):
        patch.setattr(Folder, "_move_to", move_or_fail)
        run_archive(3, 0)
    run_archive(3, 0, 1, 2)
    assert collect_sorted_rows(spark.table(f"{database}.lines")) == [
        (n, "x", 1) for n in (2, 2, 3, 3)
    ]
    assert run_archive(4, 0, 1, 2) == [("lines", 2)]
    mtimes = get_parquet_mtimes(output)
    assert (
        run_archive(4, 0, 1, 2) == [("lines", 0)]
        and get_parquet_mtimes(output) == mtimes
    )
    assert collect_sorted_rows(
        spark.table(f"{database}.lines_archive").drop("archive_batch")
    ) == [(n, "x", n // 2, date(2024, 1, 3 + n // 2)) for n in (0, 0, 1, 1, 2, 2)]


def archive_first_request(spark, inputs, database, table):
    source_dir = inputs(
        requests=[request(0, status="Closed", modified=parse_timestamp("2024-01-01"))]
    )
    options = {"database": database, "cutoff": date(2024, 2, 1), "pairs": [table]}
    return queries.archive_closed_reports(spark, source_dir, **options)


def test_archive_sorts_within_files_without_shuffling_rows(
    spark, database, inputs, output
):
    unsorted_df = spark.range(0, 6000, 1, 2).selectExpr(
        "id AS line", "id % 3 AS request_id"
    )
    unsorted_df.write.saveAsTable(f"{database}.mixed")
    original_split_setting = spark.conf.get(SPLIT_SETTING)
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: archive_first_request(spark, inputs, database, "mixed")
    )
    assert (
        0 < shuffled_row_count < 100
        and spark.conf.get(SPLIT_SETTING) == original_split_setting
    )
    assert collect_sorted_rows(spark.table(f"{database}.mixed")) == collect_sorted_rows(
        unsorted_df.where("request_id > 0")
    )
    archived_df = spark.table(f"{database}.mixed_archive")
    assert collect_sorted_rows(
        archived_df, *unsorted_df.columns
    ) == collect_sorted_rows(unsorted_df.where("request_id = 0"))
    ids_per_file = [
        pq.read_table(file)["request_id"].to_pylist()
        for file in get_parquet_mtimes(output / "mixed")
    ]
    assert ids_per_file and all(ids == sorted(ids) for ids in ids_per_file)


def test_archive_preserves_rows_inserted_after_copy(
    spark, database, inputs, monkeypatch
):
    add_partition = CatalogTable.add_partition

    def insert_then_add_partition(archive_table, values):
        spark.sql(f"INSERT INTO {database}.lines VALUES (0, 'x', 0), (0, 'late', 2)")
        add_partition(archive_table, values)

    monkeypatch.setattr(CatalogTable, "add_partition", insert_then_add_partition)
    assert collect_sorted_rows(
        archive_first_request(spark, inputs, database, "lines")
    ) == [("lines", 2)]
    remaining_df = spark.table(f"{database}.lines").where("request_id = 0")
    assert collect_sorted_rows(remaining_df) == [(0, "late", 2), (0, "x", 0)]


def test_archive_scans_tracker_and_archived_rows_once(spark, database, inputs):
    tables = ["first", "second"]
    df = spark.range(1000).selectExpr("id % 2 AS request_id")
    for table in tables:
        df.write.saveAsTable(f"{database}.{table}")
    source_dir = inputs(
        requests=[request(0, status="Closed"), *map(request, range(1, 300))]
    )
    options = {"database": database, "cutoff": date(2024, 2, 1), "pairs": tables}
    rows_read = count_input_rows(
        spark, lambda: queries.archive_closed_reports(spark, source_dir, **options)
    )
    tracker_rows = 300
    copy_rows = 1000
    batch_rows = 500
    rewrite_rows = 1000
    assert rows_read == pytest.approx(
        tracker_rows + len(tables) * (copy_rows + batch_rows + rewrite_rows), abs=10
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_archive_handles_null_and_duplicate_request_ids(
    spark, database, inputs, configure, settings
):
    configure(settings)
    spark.sql(f"INSERT INTO {database}.lines VALUES (NULL, 'x', 0), (0, NULL, 0)")
    spark.table(f"{database}.lines").limit(0).write.saveAsTable(f"{database}.empty")
    closed_requests = [request(n, status="Closed") for n in (0, 0, None, 9)]
    source_dir = inputs(
        requests=[*closed_requests, request(0), request(1, status=None)]
    )
    options = {
        "database": database,
        "cutoff": date(2024, 2, 1),
        "pairs": ["lines", "empty"],
    }
    first_run_df, rerun_df = (
        queries.archive_closed_reports(spark, source_dir, **options) for _ in range(2)
    )
    assert collect_sorted_rows(first_run_df) == [("empty", 0), ("lines", 3)]
    assert collect_sorted_rows(rerun_df) == [("empty", 0), ("lines", 0)]
    remaining_rows = collect_sorted_rows(spark.table(f"{database}.lines"), "request_id")
    assert remaining_rows == [(n,) for n in (None, 1, 1, 2, 2, 3, 3)]


def test_partition_column_lookup_does_not_trigger_spark_job(spark, database):
    table = CatalogTable(spark, f"{database}.nested")
    schema_ddl = "a INT DEFAULT 3, `b c` INT, d INT"
    spark.sql(
        f"CREATE TABLE {table.name} ({schema_ddl}) USING parquet PARTITIONED BY (d, `b c`)"
    )
    assert table.partition_columns() == ["d", "b c"]
    assert not collect_stage_metrics(spark, table.partition_columns)
