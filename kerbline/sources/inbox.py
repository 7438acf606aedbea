"""Data file discovery under a set of paths, including hidden files that Spark ignores."""

import posixpath
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.sources.filesystem import Folder
from kerbline.sources.tables import (
    MANIFEST_FILE,
    UNCOMMITTED_PREFIX,
    TableLayout,
    Table,
)

LANDING_LAYOUT = TableLayout(schemas.LOG, file_format="json")

# Metadata and uncommitted output from Spark and stored tables. These contain no data to load.
_NON_DATA_NAMES = ("_SUCCESS", "_temporary", "_spark_metadata", MANIFEST_FILE)


@dataclass(frozen=True)
class Inbox:
    """Input `paths` and the entries under them that are excluded from loading.

    Spark cannot read the `hidden` files, whose file or folder name starts with `_` or `.`. The
    `superseded` folders contain landed data that a later run replaced.
    """

    paths: list[str]
    hidden: list[str]
    superseded: list[str]

    @classmethod
    def examine(cls, spark: SparkSession, paths: Sequence[str]) -> "Inbox":
        """Scan `paths` recursively for hidden files and superseded table versions."""
        hidden, version_dirs = [], []
        for entry in (
            item for path in paths for item in Folder(spark, path).hidden_entries()
        ):
            parent, name = posixpath.split(entry)
            if name == MANIFEST_FILE:
                version_dirs.append(parent)
            elif not (
                name in _NON_DATA_NAMES
                or name.startswith(UNCOMMITTED_PREFIX)
                or name.endswith(".crc")
            ):
                hidden += Folder(spark, entry).files()
        multi_version_tables = {
            table
            for table, n in Counter(map(posixpath.dirname, version_dirs)).items()
            if n > 1
        }
        live_dirs = {
            posixpath.dirname(folder)
            for table in multi_version_tables
            for folder in Table(spark, table, LANDING_LAYOUT).live_folders()
        }
        superseded = [
            path
            for path in set(version_dirs) - live_dirs
            if posixpath.dirname(path) in multi_version_tables
        ]
        return cls(list(map(str, paths)), hidden, superseded)

    def is_live(self, file_url: Column) -> Column:
        """Check that a URL-encoded file path from a scan is outside the superseded folders."""
        if not self.superseded:
            return F.lit(True)
        version_dir = F.regexp_extract(file_url, r"^(.*/write=\d+)/", 1)
        return ~F.url_decode(F.replace(version_dir, F.lit("+"), F.lit("%2B"))).isin(
            self.superseded
        )
