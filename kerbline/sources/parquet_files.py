"""Batch and streaming reads of existing Parquet files in place."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Process a large backlog in bounded micro-batches, so that a failure only replays the last one.
FILES_PER_BATCH = 10_000

_READ_OPTIONS = {
    # By default, Spark ignores files more than a week older than the latest file seen.
    "maxFileAge": "36500d",
    # Disable partition inference so that day folders created mid-stream do not add a column.
    "recursiveFileLookup": "true",
}


class ReadableSource(Protocol):
    """A source that supports batch and streaming reads, such as plain files or a stored table."""

    def read(self) -> DataFrame:
        """Read the current rows as a batch."""

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read existing and new rows as a stream."""


@dataclass(frozen=True)
class ParquetFiles:
    """A Parquet source at `path`, which can be a file, a folder or a glob pattern."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the existing files as a batch."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read existing and new files as a stream."""
        reader = self.spark.readStream.schema(self.schema).options(**_READ_OPTIONS)
        # Spark's file stream source only accepts a single file as a glob pattern.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
