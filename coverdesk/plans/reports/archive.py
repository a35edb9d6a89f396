"""Move the reports of long-closed requests from published catalog tables to archive tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.dates import timestamp_literal
from coverdesk.operators.frames import empty_frame
from coverdesk.operators.joins import Lookup
from coverdesk.operators.parallel import run_concurrently
from coverdesk.plans.reports.backup import TablePair, failing_as
from coverdesk.plans.reports.tracker import CLOSED
from coverdesk.sinks.catalog_table import CatalogTable, small_splits
from coverdesk.sinks.folders import Folder, materialized
from coverdesk.sources.schemas import DATE, INT

ARCHIVE_SUFFIX = "_archive"

# Marks an archive batch whose rows have been deleted from the published table.
_MOVE_MARKER_FILE = "_moved.json"


def _list_batches(archive: CatalogTable) -> list[Folder]:
    cutoff_folders = [
        archive.folder / name
        for name in archive.folder.names()
        if "cutoff_date=" in name
    ]
    return [folder / name for folder in cutoff_folders for name in folder.names()]


@contextmanager
def _batch_request_lookup(
    archived: DataFrame, chosen_by: Lookup | None
) -> Iterator[Lookup]:
    """Yield a lookup of a batch's request ids, materialized and sized unless `chosen_by` is small."""
    request_ids = archived.select("request_id").distinct()
    if chosen_by and chosen_by.is_small:
        yield chosen_by.narrowed_to(request_ids)
    else:
        with materialized(request_ids) as materialized_ids:
            yield Lookup(materialized_ids, ["request_id"])


def _complete_move(
    table: CatalogTable,
    archive: CatalogTable,
    batch: Folder,
    copied_from: set[str] | None = None,
    chosen_by: Lookup | None = None,
) -> None:
    """Register a written batch as an archive partition, then delete exactly its rows from the table.

    If the table's files still equal `copied_from`, the batch contains every row of its requests.
    Otherwise those requests may have new rows, so a full-row comparison is required.
    """
    archive.add_partition(
        dict(folder.name.split("=") for folder in (batch.parent, batch))
    )
    published = table.read()
    archived = batch.read(published.schema)
    with _batch_request_lookup(archived, chosen_by) as request_lookup:
        remaining = request_lookup.join(published, "left_anti").select(
            *published.columns
        )
        if set(published.inputFiles()) != copied_from:
            candidates = request_lookup.join(published, "left_semi").select(
                *published.columns
            )
            remaining = candidates.exceptAll(archived).unionByName(remaining)
        table.replace(remaining, "request_id")
    (batch / _MOVE_MARKER_FILE).write_json({"table": table.name})


def _archive_table(
    table: CatalogTable, archive: CatalogTable, closed_lookup: Lookup, cutoff: date
) -> DataFrame:
    table.folder.recover()
    archive.create(table.read().schema, cutoff_date=DATE, archive_batch=INT)
    existing_batches = _list_batches(archive)
    for batch in existing_batches:
        if not (batch / _MOVE_MARKER_FILE).exists():
            _complete_move(table, archive, batch)
    published = table.read()
    source_files = set(published.inputFiles())
    rows_to_archive = closed_lookup.join(published, "left_semi").sortWithinPartitions(
        "request_id"
    )
    batch = (
        archive.folder
        / f"cutoff_date={cutoff}"
        / f"archive_batch={len(existing_batches)}"
    )
    if not batch.write_once(
        rows_to_archive, archive.folder.staging(), keep_empty=False
    ):
        return empty_frame(table.spark, rows_to_archive.schema)
    _complete_move(
        table, archive, batch, copied_from=source_files, chosen_by=closed_lookup
    )
    return batch.read(rows_to_archive.schema)


def archive_closed_requests(
    pairs: Sequence[TablePair], requests: DataFrame, cutoff: date
) -> list[DataFrame]:
    """Archive all rows of closed requests last modified before `cutoff` (midnight UTC).

    Returns the rows moved from each table. Rows are first appended to the archive as one atomic
    batch, and only that batch's rows are then deleted. A restart completes an interrupted move
    before starting another, so no row is lost or duplicated, even if the tracker has changed since.
    """
    is_before_cutoff = F.col("modified") < timestamp_literal(cutoff)
    archivable_requests = requests.where((F.col("status") == CLOSED) & is_before_cutoff)
    with materialized(archivable_requests.select("request_id")) as request_ids:
        closed_lookup = Lookup(request_ids, ["request_id"])

        def archive_pair(pair: TablePair) -> DataFrame:
            with failing_as(f"could not archive {pair.name} to {pair.backup_name}"):
                return _archive_table(pair.source, pair.backup, closed_lookup, cutoff)

        with small_splits(requests.sparkSession):
            return run_concurrently(requests.sparkSession, archive_pair, pairs)
