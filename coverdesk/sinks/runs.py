"""Run identifiers and step tracking for resumable jobs."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.operators.frames import row_hash
from coverdesk.sinks.folders import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatedRun:
    """A single job run. Restarting with the same date and ID resumes it."""

    run_date: date
    run_id: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9._@-]+", self.run_id):
            raise ValueError(
                f"run id {self.run_id!r} may have only letters, digits and . _ @ -"
            )

    def __str__(self) -> str:
        """Return the run's partition path without the leading 'run_date='."""
        return f"{self.run_date}/run_id={self.run_id}"


def compute_content_hash(df: DataFrame) -> str:
    """Compute a run ID from the contents of `df`, independent of row order. Requires a full scan."""
    checksum = F.sum(row_hash(df).cast("decimal(19,0)"))
    return df.agg(F.concat(F.lit("rows-"), F.hex(F.xxhash64(checksum)))).first()[0]


@dataclass(frozen=True)
class RunLog:
    """A log of a run's completed steps, with one JSON file per step under `<output>/run_log`."""

    output: Folder
    run: DatedRun

    def _entry(self, step: str) -> Folder:
        return self.output / "run_log" / f"run_date={self.run}" / f"{step}.json"

    def skips(self, step: str) -> bool:
        """Return whether the step has already completed, logging a warning if so."""
        if is_complete := self._entry(step).exists():
            log.warning(
                "skipped %s: run %s has done it; new input needs a new id",
                step,
                self.run,
            )
        return is_complete

    def once(self, step: str, write: Callable[[], bool]) -> None:
        """Run a step unless it has already completed. `write` returns whether it wrote any rows.

        A step with no rows is also marked complete, so it stays empty if its sources change later.
        """
        if self.skips(step):
            return
        outcome = "written" if write() else "empty"
        with self._entry(step).drafted(
            (self.output / "run_log").staging()
        ) as staging_file:
            staging_file.write_json({"step": step, "outcome": outcome})
