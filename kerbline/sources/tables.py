"""Versioned file-based tables supporting full overwrite, append and day partition overwrite.

Each write is staged in a hidden folder and committed by renaming it to the next version number.
Committed files are never modified or deleted, so a job can read a table while writing its next
version. Batch and streaming readers never see partial writes, and if two writers race for the
same version, the second to commit fails. Requires atomic folder renames, as provided by HDFS.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from kerbline.clock import midnight, to_utc
from kerbline.functions.times import utc_day
from kerbline.sources.filesystem import Folder, TemporaryFolder
from kerbline.sources.parquet_files import FILES_PER_BATCH, ParquetFiles, ReadableSource
from kerbline.sources.values import create_local_df

# Each version's manifest lists the table's live folders. The prefix marks staging folders.
MANIFEST_FILE = "_CONTENT"
UNCOMMITTED_PREFIX = "_unfinished-"
MAX_RETAINED_TOKENS = 100

_FORMAT_OPTIONS = {
    "parquet": {},
    # By default, Spark omits null fields, truncates to milliseconds and tolerates malformed lines.
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "mode": "FAILFAST",
    },
}
_REPLACE = "replace"
_APPEND = "append"
_DAYS = "days"


class ConcurrentWriteError(OSError):
    """Another writer committed first. The failed write had no effect and is safe to retry."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning, sort order and file format.

    If `day_of` names a non-null timestamp column, rows are partitioned by its UTC date, with
    `day_name` as the partition column. Files are sorted by `cluster_by` for data skipping.
    If `day_of` is not in `schema`, writes must still supply it and only full reads are supported.
    """

    schema: StructType
    day_of: str | None = None
    day_name: str = "day"
    cluster_by: tuple[str, ...] = ()
    file_format: str = "parquet"


@dataclass
class _Manifest:
    """The live `folders` per day and the versions of the latest full and partition overwrites."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    replaced_by: int = 0
    days_replaced_by: dict[str, int] = field(default_factory=dict)
    tokens: dict[str, str] = field(default_factory=dict)


class Table:
    """A versioned table stored under `path`.

    `origin` provides the table's initial rows. It is read in place and never modified, so even
    a very large table can be cloned without copying data.

    Writes accept an idempotency `token`, such as a streaming batch ID. A write is skipped if its
    token is among the last `MAX_RETAINED_TOKENS` committed, which makes retries safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        origin: ReadableSource | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self._origin = origin
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has an origin or at least one committed write."""
        return bool(self._origin) or not self._lacks(1)

    def version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, which allows binary search."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self._read(self._content(), None, Table.read)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given day partitions."""
        df = self._read(self._content(), days, lambda origin: origin.read_days(days))
        # Plain files have no day partitions, but a timestamp filter can use their statistics.
        df = df.where(
            F.col(self.layout.day_of) >= midnight(min(days, default=date.max))
        )
        return self._where_day(df, self._is_on(days)) if self._origin else df

    def read_since(self, start_ts: datetime | str | None) -> DataFrame:
        """Read rows with a partition timestamp at or after `start_ts`, or all if it is None."""
        if start_ts is None:
            return self.read()
        manifest, start_ts = self._content(), to_utc(start_ts)
        days = [day for day in manifest.folders if day >= str(start_ts.date())]
        df = self._read(manifest, days, lambda origin: origin.read_since(start_ts))
        return df.where(F.col(self.layout.day_of) >= start_ts)

    def read_newest(self) -> DataFrame:
        """Read from the latest day partition onward, which includes the most recent row."""
        manifest = self._content()
        if not manifest.version and isinstance(self._origin, Table):
            return self._origin.read_newest()
        return self.read_since(max(manifest.folders, default=None))

    def appended_since(self, version: int) -> DataFrame | None:
        """Return rows appended after `version`, or None if there has been an overwrite since."""
        manifest = self._content()
        if max([manifest.replaced_by, *manifest.days_replaced_by.values()]) > version:
            return None
        return self._load(
            [
                folder
                for folder in _get_live_folders(manifest)
                if _parse_version(folder) > version
            ]
        )

    def days_changed_since(self, version: int) -> set[date] | None:
        """Return the days changed after `version`, or None if the whole table was overwritten."""
        manifest = self._content()
        if manifest.replaced_by > version:
            return None
        version_by_day = {
            day: _parse_version(folders[-1])
            for day, folders in manifest.folders.items()
        }
        version_by_day = manifest.days_replaced_by | version_by_day
        return {
            date.fromisoformat(day)
            for day, latest in version_by_day.items()
            if latest > version
        }

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the origin's rows along with all existing and future appends."""
        pattern = f"{self.path}/write=*/kind={_APPEND}"
        sources = self._origin, ParquetFiles(self.spark, pattern, self.layout.schema)
        return reduce(
            DataFrame.union,
            (source.stream(files_per_batch) for source in sources if source),
        )

    def live_folders(self) -> list[str]:
        """Return the current version's data folders under the table path, for external readers."""
        return [
            f"{self.path}/{folder}" for folder in _get_live_folders(self._content())
        ]

    def replace(
        self, rows: DataFrame, token: str = "", one_day: bool = False
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as read back from storage.

        Set `one_day` if all rows belong to one day partition to skip the rebalance shuffle.
        """
        return self._load([self._write(self._arrange(rows, one_day), _REPLACE, token)])

    def append(self, rows: DataFrame, token: str = "") -> DataFrame:
        """Append `rows` to the table and return them as read back from storage."""
        return self._load([self._write(self._arrange(rows), _APPEND, token)])

    def replace_days(
        self, rows: DataFrame, days: Collection[date], token: str = ""
    ) -> None:
        """Overwrite the `days` partitions with `rows`. Every row must belong to one of them."""
        self._write(self._arrange(rows), _DAYS, token, days)

    def _lacks(self, version: int) -> bool:
        return not self._folder.has(format_version_folder(version))

    def _content(self) -> _Manifest:
        if not (version := self.version()):
            return _Manifest()
        text = self._folder.read_text(
            f"{format_version_folder(version)}/{MANIFEST_FILE}"
        )
        return _Manifest(**json.loads(text))

    def _read(
        self,
        manifest: _Manifest,
        days: Collection | None,
        read_origin: Callable[["Table"], DataFrame],
    ) -> DataFrame:
        """Read `days` (all if None) plus the origin, pruned by `read_origin` if it is a table."""
        df = self._load(
            (
                _get_collapsed_live_paths(manifest)
                if days is None
                else _get_live_folders(manifest, days)
            ),
            days,
        )
        if not self._origin or manifest.replaced_by:
            return df
        origin_df = (
            read_origin(self._origin)
            if isinstance(self._origin, Table)
            else self._origin.read()
        )
        if manifest.days_replaced_by:
            origin_df = self._where_day(
                origin_df, ~self._is_on(manifest.days_replaced_by)
            )
        return df.union(origin_df) if manifest.folders else origin_df

    def _load(self, folders: list[str], days: Collection | None = None) -> DataFrame:
        layout = self.layout
        if not folders:
            return create_local_df(self.spark, [], layout.schema)
        partition_fields = (
            [StructField(layout.day_name, DateType())] if layout.day_of else []
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        options = _FORMAT_OPTIONS[layout.file_format] | {"basePath": self.path}
        schema = StructType([*layout.schema, *partition_fields])
        df = self.spark.read.load(paths, layout.file_format, schema, **options)
        if days is not None:
            df = df.where(self._is_on(days))
        return df.drop("write", "kind", *(column.name for column in partition_fields))

    def _is_on(self, days: Collection) -> Column:
        date_literals = ", ".join(f"date '{day}'" for day in sorted(days))
        return F.expr(
            f"{self.layout.day_name} IN ({date_literals})" if days else "false"
        )

    def _where_day(self, rows: DataFrame, condition: Column) -> DataFrame:
        partition_col = self.layout.day_name
        return (
            rows.withColumn(partition_col, utc_day(self.layout.day_of))
            .where(condition)
            .drop(partition_col)
        )

    def _arrange(self, rows: DataFrame, one_day: bool = False) -> DataFrame:
        layout = self.layout
        partition_cols = (
            [utc_day(layout.day_of).alias(layout.day_name)] if layout.day_of else []
        )
        rows = rows.select(*layout.schema.names, *partition_cols)
        sort_cols = layout.cluster_by
        if layout.day_of:
            # Rebalancing avoids small files while still splitting days too large for one task.
            rows = rows if one_day else rows.hint("rebalance", layout.day_name)
            sort_cols = (layout.day_name, *sort_cols)
        return rows.sortWithinPartitions(*sort_cols) if sort_cols else rows

    def _write(
        self, rows: DataFrame, mode: str, token: str, days: Collection[date] = ()
    ) -> str:
        """Commit a new version and return its folder, or the existing one for a repeated token."""
        manifest = self._content()
        if token in manifest.tokens:
            return manifest.tokens[token]
        manifest.version += 1
        folder = f"{format_version_folder(manifest.version)}/kind={mode}"
        if token:
            manifest.tokens = dict(
                [*manifest.tokens.items(), (token, folder)][-MAX_RETAINED_TOKENS:]
            )
        if mode == _REPLACE:
            manifest.folders, manifest.days_replaced_by, manifest.replaced_by = (
                {},
                {},
                manifest.version,
            )
        for day in map(str, days):
            manifest.folders.pop(day, None)
            manifest.days_replaced_by[day] = manifest.version

        staging_dir = TemporaryFolder(
            self.spark, f"{self.path}/{UNCOMMITTED_PREFIX}{uuid.uuid4().hex}"
        )
        try:
            self._save(rows, staging_dir, f"kind={mode}")
            for day, subfolder in self._partitions_in(staging_dir).items():
                manifest.folders.setdefault(day, []).append(folder + subfolder)
            staging_dir.write_text(MANIFEST_FILE, json.dumps(vars(manifest)))
            if not staging_dir.rename(format_version_folder(manifest.version)):
                raise ConcurrentWriteError(
                    f"{self.path} was changed while this write was running."
                )
        finally:
            staging_dir.remove()
        return folder

    def _save(self, rows: DataFrame, staging_dir: Folder, name: str) -> None:
        layout = self.layout
        partition_col = layout.day_name if layout.day_of else None
        writer = rows.write.options(**_FORMAT_OPTIONS[layout.file_format])
        writer.save(
            f"{staging_dir.path}/{name}", layout.file_format, partitionBy=partition_col
        )

    def _partitions_in(self, staging_dir: Folder) -> dict[str, str]:
        if not self.layout.day_of:
            return {"": ""}
        days = [
            path.rpartition("=")[2]
            for path in staging_dir.find(f"kind=*/{self.layout.day_name}=*")
        ]
        return {day: f"/{self.layout.day_name}={day}" for day in days}


def format_version_folder(version: int) -> str:
    """Return the folder name for a table version."""
    return f"write={version:06d}"


def _parse_version(folder: str) -> int:
    return int(folder.partition("/")[0].removeprefix("write="))


def _get_live_folders(manifest: _Manifest, days: Collection | None = None) -> list[str]:
    selected_days = manifest.folders if days is None else sorted(set(map(str, days)))
    return [folder for day in selected_days for folder in manifest.folders.get(day, ())]


def _get_collapsed_live_paths(manifest: _Manifest) -> list[str]:
    """Like `_get_live_folders`, but return one path per version with no later day overwrite."""
    last_overwrite_version = max(manifest.days_replaced_by.values(), default=0)
    paths = (
        (
            "/".join(folder.split("/")[:2])
            if _parse_version(folder) >= last_overwrite_version
            else folder
        )
        for folder in _get_live_folders(manifest)
    )
    return list(dict.fromkeys(paths))
