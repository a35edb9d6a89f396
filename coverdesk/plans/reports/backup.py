"""Dated full-table snapshots, stored in folders or in a catalog."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, chain

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverdesk.functions.numbers import sum_or_zero
from coverdesk.operators.frames import (
    conform_to_schema,
    frame_from_rows,
    kept_on_disk,
    row_hash,
    union_all,
)
from coverdesk.operators.parallel import run_concurrently
from coverdesk.sinks.append_table import AppendTable
from coverdesk.sinks.catalog_table import CatalogTable
from coverdesk.sinks.folders import Folder
from coverdesk.sources.schemas import BIGINT, BOOLEAN, DATE, TEXT, build_schema
from coverdesk.sources.tables import (
    CATALOG_PREFIX,
    FACT_TABLE_ACCOUNT_KEYS,
    get_catalog_table_name,
)

BACKUP_SUFFIX = "_bkp"

SNAPSHOT_SIZES_SCHEMA = build_schema(
    table_name=TEXT,
    snapshot_date=DATE,
    backup_name=TEXT,
    rows_inserted=BIGINT,
    rows_total=BIGINT,
)
COMPARISON_SCHEMA = build_schema(
    table_name=TEXT,
    snapshot_date=DATE,
    source_rows=BIGINT,
    backup_rows=BIGINT,
    missing_rows=BIGINT,
    extra_rows=BIGINT,
    matches=BOOLEAN,
    same_columns=BOOLEAN,
)

_ROW_COUNT_FILE = "_rows.json"

Table = Folder | CatalogTable


class BackupError(RuntimeError):
    """Raised when a table cannot be copied or differs from its copy."""


@contextmanager
def failing_as(message: str) -> Iterator[None]:
    """Re-raise Spark and storage errors as a `BackupError` with the given message."""
    try:
        yield
    except (PySparkException, Py4JError, OSError) as error:
        raise BackupError(message) from error


def resolve_table(spark: SparkSession, location: str, name: str) -> Table:
    """Resolve a table name within `location`, either a folder or 'catalog:DATABASE'."""
    qualified_name = get_catalog_table_name(location, name)
    return (
        CatalogTable(spark, qualified_name)
        if qualified_name
        else Folder(spark, str(location)) / name
    )


@dataclass(frozen=True)
class TablePair:
    """A source table and its backup table."""

    name: str
    source: Table
    backup: Table

    @property
    def backup_name(self) -> str:
        """The backup's unqualified name, without its folder or database."""
        in_catalog = isinstance(self.backup, CatalogTable)
        return self.backup.name.rpartition(".")[2] if in_catalog else self.backup.name

    @property
    def snapshots(self) -> AppendTable:
        """The backup's files, partitioned by snapshot date."""
        in_catalog = isinstance(self.backup, CatalogTable)
        return AppendTable(
            self.backup.folder if in_catalog else self.backup, "snapshot_date"
        )


def parse_table_pairs(
    spark: SparkSession,
    specs: Sequence[str],
    source_location: str,
    backup_location: str,
    suffix: str = BACKUP_SUFFIX,
) -> list[TablePair]:
    """Parse 'TABLE=BACKUP' specs. For a bare 'TABLE', the backup name is TABLE plus `suffix`."""
    return [
        TablePair(
            name,
            resolve_table(spark, source_location, name),
            resolve_table(spark, backup_location, backup_name or name + suffix),
        )
        for name, _, backup_name in (spec.partition("=") for spec in specs)
    ]


def get_source_table_pairs(
    spark: SparkSession, input_dir: str, backup_location: str
) -> list[TablePair]:
    """Pair the fact tables and the tracker in an input folder or database with their backups."""
    extension = "" if str(input_dir).startswith(CATALOG_PREFIX) else ".parquet"
    return [
        TablePair(
            name,
            resolve_table(spark, input_dir, name + extension),
            resolve_table(spark, backup_location, name + BACKUP_SUFFIX),
        )
        for name in (*FACT_TABLE_ACCOUNT_KEYS, "requests")
    ]


def write_snapshots(
    spark: SparkSession, pairs: Sequence[TablePair], snapshot_date: date
) -> None:
    """Append each table, with its current schema, to its backup as the `snapshot_date` snapshot.

    Tables whose snapshot exists are skipped, so a restart copies only what is missing.
    """

    def write_snapshot(pair: TablePair) -> None:
        in_catalog = isinstance(pair.backup, CatalogTable)
        with failing_as(f"could not back up {pair.name} to {pair.backup_name}"):
            if in_catalog:
                pair.backup.create(pair.source.read().schema, snapshot_date=DATE)
            if not pair.snapshots.holds(snapshot_date):
                pair.snapshots.append(
                    pair.source.read(), snapshot_date, keep_empty=True
                )
            if in_catalog:
                pair.backup.add_partition({"snapshot_date": snapshot_date})

    run_concurrently(spark, write_snapshot, pairs)


def _checksum(side: int) -> Column:
    """Aggregate one side's row count (`size`) and the sums of both halves of its row hashes."""
    matches_side = F.col("side") == side
    hash_sums = (
        sum_or_zero(F.col(name).cast("decimal(19,0)"), matches_side).alias(name)
        for name in "ab"
    )
    return F.struct(F.count_if(matches_side).alias("size"), *hash_sums)


def _count_unmatched_rows(hashes: DataFrame, side: int) -> tuple[int, int]:
    """Return the missing and extra row counts of `side` relative to the source (side 0)."""
    sign = F.when(F.col("side") == 0, 1).otherwise(-1)
    delta = F.col("n")
    compared_hashes = hashes.where(F.col("side").isin(0, side))
    count_deltas = compared_hashes.groupBy("a", "b").agg(F.sum(sign).alias("n"))
    return count_deltas.agg(
        sum_or_zero(delta, delta > 0), sum_or_zero(-delta, delta < 0)
    ).first()


def _compare_with_source(
    source: DataFrame, snapshots: Sequence[DataFrame]
) -> list[tuple[int, int, int, int]]:
    """Return the (source, snapshot, missing, extra) row counts for each snapshot.

    Each side is scanned once into 128-bit row hashes. Checksums confirm the common case of identical
    data without a shuffle; individual hashes are compared only when a snapshot's checksum differs.
    """
    hashed_dfs = [
        df.select(row_hash(df, 1), row_hash(df, 2), F.lit(side)).toDF("a", "b", "side")
        for side, df in enumerate([source, *snapshots])
    ]
    differences = []
    with kept_on_disk(union_all(hashed_dfs)) as hashes:
        [[source_checksum, *checksums]] = hashes.agg(
            *map(_checksum, range(len(hashed_dfs)))
        ).collect()
        for side, checksum in enumerate(checksums, 1):
            row_counts = source_checksum.size, checksum.size
            if checksum == source_checksum:
                unmatched_counts = 0, 0
            elif 0 in row_counts:
                unmatched_counts = row_counts
            else:
                unmatched_counts = _count_unmatched_rows(hashes, side)
            differences.append((*row_counts, *unmatched_counts))
    return differences


def _read_snapshot(
    pair: TablePair, snapshot_date: date, source: DataFrame
) -> tuple[DataFrame, bool]:
    """Return a snapshot conformed to the source schema, and whether its columns and types matched."""
    snapshot_exists = pair.backup.exists() and pair.snapshots.holds(snapshot_date)
    empty_df = source.sparkSession.range(0).select()
    snapshot = (
        pair.snapshots.partition(snapshot_date).read() if snapshot_exists else empty_df
    )
    missing_columns = {
        name: F.lit(None) for name in source.columns if name not in snapshot.columns
    }
    same_columns = dict(snapshot.dtypes) == dict(source.dtypes)
    return (
        conform_to_schema(snapshot.withColumns(missing_columns), source.schema),
        same_columns,
    )


def compare_snapshots(
    spark: SparkSession,
    pairs: Sequence[TablePair],
    snapshot_date: date,
    *more_dates: date,
) -> DataFrame:
    """Compare each current table with its snapshot for each date, returning `COMPARISON_SCHEMA` rows.

    Row order is ignored, but duplicates count. A snapshot with a different schema is conformed to
    the table's schema first. A missing snapshot is treated as having no rows and no columns.
    """
    dates = snapshot_date, *more_dates

    def compare_pair(pair: TablePair) -> list[tuple]:
        source = pair.source.read()
        snapshots, schema_matches = zip(
            *(_read_snapshot(pair, day, source) for day in dates), strict=True
        )
        results = zip(
            dates, _compare_with_source(source, snapshots), schema_matches, strict=True
        )
        return [
            (
                pair.name,
                day,
                *row_counts,
                missing,
                extra,
                missing == extra == 0,
                same_columns,
            )
            for day, (*row_counts, missing, extra), same_columns in results
        ]

    return frame_from_rows(
        spark,
        chain.from_iterable(run_concurrently(spark, compare_pair, pairs)),
        COMPARISON_SCHEMA,
    )


def _record_row_counts(snapshots: Sequence[Folder]) -> None:
    """Count snapshot rows from Parquet footers in one job and write each count to a sidecar file."""
    tagged = union_all(
        folder.read(build_schema(unread=BIGINT)).select(F.lit(index).alias("snapshot"))
        for index, folder in enumerate(snapshots)
    )
    counts = dict(tagged.groupBy("snapshot").count().collect())
    for index, folder in enumerate(snapshots):
        with (folder / _ROW_COUNT_FILE).drafted(folder.parent.staging()) as staged_file:
            staged_file.write_json(counts.get(index, 0))


def get_snapshot_sizes(spark: SparkSession, pairs: Sequence[TablePair]) -> DataFrame:
    """Return each snapshot's row count and the running total for its backup table.

    Snapshots are immutable, so each count is computed once and cached.
    """
    tables = [pair.snapshots for pair in pairs]
    table_snapshots = [
        {day: table.partition(day) for day in table.runs()} for table in tables
    ]
    folders = (folder for snapshots in table_snapshots for folder in snapshots.values())
    if uncounted := [
        folder for folder in folders if not (folder / _ROW_COUNT_FILE).exists()
    ]:
        _record_row_counts(uncounted)
    rows = []
    for pair, snapshots in zip(pairs, table_snapshots, strict=True):
        row_counts = [
            (folder / _ROW_COUNT_FILE).read_json() for folder in snapshots.values()
        ]
        for day, row_count, running_total in zip(
            snapshots, row_counts, accumulate(row_counts), strict=True
        ):
            rows.append(
                (
                    pair.name,
                    date.fromisoformat(day),
                    pair.backup_name,
                    row_count,
                    running_total,
                )
            )
    return frame_from_rows(spark, rows, SNAPSHOT_SIZES_SCHEMA)
