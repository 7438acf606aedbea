"""A folder of input tables, each a Parquet file or folder named `<name>.parquet`."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbline import schemas
from kerbline.session import configure
from kerbline.sources.filesystem import Folder
from kerbline.sources.parquet_files import FILES_PER_BATCH, ParquetFiles, ReadableSource
from kerbline.sources.snapshot_log import Log, UnpartitionedLog, StoredLog

LOG = "bronze_incidents"
CURRENT = "silver_incidents"
RECORDS = "source_records"
WATERMARKS = "source_watermarks"
LANDED_FILES = "landed_files"
RUNS = "snapshot_runs"

SCHEMAS = {
    LOG: schemas.LOG,
    CURRENT: schemas.CURRENT,
    RECORDS: schemas.SOURCE_RECORDS,
    WATERMARKS: schemas.WATERMARKS,
    LANDED_FILES: schemas.LANDED_FILES,
    RUNS: schemas.SNAPSHOT_RUNS,
    "landed_runs": schemas.LANDED_RUNS,
    "landed_pages": schemas.LANDED_PAGES,
    "archived_history": schemas.HISTORY,
}


class Dataset:
    """Read-only access to the input tables in `folder`, with optional per-table `overrides`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, ReadableSource] | None = None,
    ):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self._stored = dict(overrides or {})

    @classmethod
    def of(cls, spark: SparkSession, inputs: "Input") -> "Dataset":
        """Return `inputs` if it is already a dataset; otherwise create one from that path."""
        return inputs if isinstance(inputs, cls) else cls(spark, inputs)

    def names(self) -> list[str]:
        """Return the sorted names of the available tables."""
        paths = Folder(self.spark, self.folder).find(f"{{{','.join(SCHEMAS)}}}.parquet")
        return sorted(
            {path.removesuffix(".parquet") for path in paths}.union(self._stored)
        )

    def source(self, name: str) -> ReadableSource:
        """Return the table's override if it has one, or its Parquet source otherwise."""
        parquet_source = ParquetFiles(
            self.spark, f"{self.folder}/{name}.parquet", SCHEMAS[name]
        )
        return self._stored.get(name, parquet_source)

    def table(self, name: str) -> DataFrame:
        """Read a table with its predefined schema."""
        return self.source(name).read()

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a file stream."""
        return self.source(name).stream(files_per_batch)

    @cached_property
    def log(self) -> DataFrame:
        """The append-only log: one row per observation of a record by a run."""
        return self.table(LOG)

    @cached_property
    def log_source(self) -> Log:
        """The log as a source that supports filtered reads."""
        source = self.source(LOG)
        return source if isinstance(source, StoredLog) else UnpartitionedLog(self.log)

    @cached_property
    def current(self) -> DataFrame:
        """The current-state table: one row per incident."""
        return self.table(CURRENT)

    @cached_property
    def records(self) -> DataFrame:
        """The raw, unvalidated source records."""
        return self.table(RECORDS)


# The input to a named query: a dataset or the path to its folder.
Input = Dataset | str
