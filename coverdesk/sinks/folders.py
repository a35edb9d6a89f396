"""Output and shared scratch folders on any file system that Spark is configured to use."""

import json
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from coverdesk.operators.frames import empty_frame

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Name of this process's scratch folder under the shared checkpoint root.
_SCRATCH_NAME = f"coverdesk-{uuid4().hex}"

# Maps each DataFrame returned by `materialize` to its backing scratch folder.
_MATERIALIZED: WeakKeyDictionary[DataFrame, "Folder"] = WeakKeyDictionary()


@dataclass(frozen=True)
class Folder:
    """A path accessible to all executors. `folder / "name"` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self) -> JavaObject:
        # Resolving the fully qualified name in one call avoids a classpath search per package.
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.getName()

    @property
    def parent(self) -> "Folder":
        """The parent folder."""
        return Folder(self.spark, self._location.getParent().toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.getFileStatus(self._location).isFile()

    def stamp(self) -> str:
        """Return a fingerprint of the file's modification time and size, for change detection."""
        status = self._files.getFileStatus(self._location)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the folder as Parquet. Passing `schema` avoids a schema inference job.

        If an ongoing or interrupted `replace` has moved the old data away, read the new data.
        """
        source = (
            self if self.exists() or not self._successor.exists() else self._successor
        )
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            source.path
        )

    def read_json(self) -> Any:
        """Read and parse the small JSON file at this path."""
        with closing(self._files.open(self._location)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, value: Any) -> None:
        """Write a small JSON file to this path, which must not already exist."""
        with closing(self._files.create(self._location, False)) as stream:
            stream.write(json.dumps(value).encode())

    @contextmanager
    def drafted(self, staging: "Folder") -> Iterator["Folder"]:
        """Yield a temporary path under `staging` and atomically rename it here on success."""
        temp_folder = staging / uuid4().hex
        yield temp_folder
        temp_folder._move_to(self)

    def write_once(
        self,
        rows: DataFrame,
        staging: "Folder",
        keep_empty: bool = True,
        **options: str | int,
    ) -> bool:
        """Write `rows` unless the folder exists, and return whether it exists afterwards.

        Data is written under `staging` and committed with an atomic rename. Readers never see a
        partial write, and a restarted job can treat an existing folder as a completed step.
        """
        if self.exists():
            return True
        temp_folder = staging / uuid4().hex
        rows.write.options(**options).parquet(temp_folder.path)
        if not keep_empty and not temp_folder._has_rows():
            self._files.delete(temp_folder._location, True)
            return False
        temp_folder._move_to(self)
        return True

    def _has_rows(self) -> bool:
        """Return whether a write produced any rows.

        Only the first part file can be empty, so the footer is checked only for single-file output.
        """
        part_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            "part-*"
        )
        part_files = self._files.listStatus(self._location, part_filter)
        if len(part_files) != 1:
            return len(part_files) > 1
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(
            reader_class.open(self._files.getConf(), part_files[0].getPath())
        ) as reader:
            return reader.getRecordCount() > 0

    def replace(self, writer: DataFrameWriter) -> None:
        """Replace the folder's contents, keeping the old data readable until the write completes.

        Nothing is deleted: the old data is archived in the sibling `_replaced` folder.
        """
        self.recover()
        with self._successor.drafted(self.staging()) as temp_folder:
            writer.save(temp_folder.path)
        self.recover()

    def recover(self) -> None:
        """Complete a `replace` whose new data is fully written but not yet moved into place."""
        if self._successor.exists():
            if self.exists():
                self._move_to(self.parent / "_replaced" / self.name / uuid4().hex)
            self._successor._move_to(self)

    @cached_property
    def _successor(self) -> "Folder":
        return self.parent / "_incoming" / self.name

    def staging(self) -> "Folder":
        """Return the sibling staging folder, hidden from Spark readers by its underscore prefix."""
        return self.parent / "_staging"

    def _move_to(self, target: "Folder") -> None:
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")


def read_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: StructType, **options: str
) -> DataFrame:
    """Read the columns in `schema` from zero or more Parquet folders."""
    if not folders:
        return empty_frame(spark, schema)
    reader = spark.read.schema(schema).options(**options)
    return reader.parquet(*(folder.path for folder in folders)).select(*schema.names)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path in shared storage that is deleted when the application exits."""
    scratch = Folder(spark, get_checkpoint_root(spark)) / _SCRATCH_NAME
    if not scratch.exists():
        scratch._files.mkdirs(scratch._location)
        scratch._files.deleteOnExit(scratch._location)
    return scratch / uuid4().hex


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder at `output_dir`, or a scratch folder for a dry run if it is not set."""
    return Folder(spark, str(output_dir)) if output_dir else new_scratch_folder(spark)


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write `rows` to shared scratch space and return a DataFrame that reads them back.

    This truncates the lineage and, unlike caching, survives executor loss. The data is read with
    its original schema unless `schema` is given.
    """
    folder = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder.path)
    materialized_df = folder.read(schema or rows.schema)
    _MATERIALIZED[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch data of DataFrames from `materialize`. They must not be read again."""
    for folder in map(_MATERIALIZED.pop, dfs):
        folder._files.delete(folder._location, True)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the block and delete the scratch data on exit."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)
