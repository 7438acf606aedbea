"""Warehouse tables and their storage layouts under a single root directory."""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline import schemas
from kerbline.models.marts import StarSchema
from kerbline.models.snapshots import BACKFILL, PULL
from kerbline.session import configure
from kerbline.sources import dataset
from kerbline.sources.inbox import LANDING_LAYOUT
from kerbline.sources.parquet_files import ReadableSource
from kerbline.sources.scratch import Scratch
from kerbline.sources.snapshot_log import StoredLog
from kerbline.sources.tables import TableLayout, Table

logger = logging.getLogger(__name__)

_LOGGED_FINDINGS = 3
_BY_INCIDENT = ("incident_id",)
_BY_INCIDENT_AND_CELL = ("incident_id", "location_key")

MARTS = {
    "dim_incident": TableLayout(
        schemas.DIM_INCIDENT, "loaded_at", "loaded_date", _BY_INCIDENT
    ),
    "dim_incident_history": TableLayout(
        schemas.HISTORY, "valid_from", "valid_from_date", _BY_INCIDENT
    ),
    "dim_location": TableLayout(schemas.DIM_LOCATION),
    "fact_incident": TableLayout(
        schemas.FACT_INCIDENT, "loaded_at", "loaded_date", _BY_INCIDENT_AND_CELL
    ),
    "fact_incident_snapshot": TableLayout(
        schemas.FACT_SNAPSHOT, "snapshot_ts", "snapshot_date", _BY_INCIDENT_AND_CELL
    ),
    "fact_snapshot_enriched": TableLayout(
        schemas.FACT_ENRICHED, "snapshot_ts", "snapshot_date", _BY_INCIDENT_AND_CELL
    ),
    "run_log": TableLayout(schemas.RUN_LOG),
}

LAYOUTS = {
    dataset.LOG: TableLayout(
        schemas.LOG,
        "snapshot_ts",
        "snapshot_date",
        ("run_type", "quadrant", "incident_id"),
    ),
    dataset.CURRENT: TableLayout(
        schemas.CURRENT, "loaded_at", "loaded_date", ("incident_id", "quadrant")
    ),
    dataset.WATERMARKS: TableLayout(schemas.WATERMARKS),
    dataset.LANDED_FILES: TableLayout(
        schemas.LANDED_FILES, "modified_at", "modified_date"
    ),
    dataset.RUNS: TableLayout(schemas.SNAPSHOT_RUNS),
    **MARTS,
    "marts_progress": TableLayout(schemas.MARTS_PROGRESS),
    "daily_locations": TableLayout(schemas.DIM_LOCATION, "loaded_at", "loaded_date"),
    "check_report": TableLayout(schemas.CHECK_REPORT),
    "quarantined_records": TableLayout(schemas.QUARANTINED_RECORDS),
    "refused_files": TableLayout(schemas.FILE_AUDIT),
    "bad_pages": TableLayout(schemas.BAD_PAGES),
    "repaired_history": TableLayout(schemas.REPAIRED_HISTORY, cluster_by=_BY_INCIDENT),
    "quarantined_history": TableLayout(schemas.HISTORY),
}


class Warehouse:
    """The tables stored under `root`. `origins` maps table names to their seed data sources."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        origins: Mapping[str, ReadableSource] | None = None,
    ):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self._origins = dict(origins or {})

    @classmethod
    def over(cls, data: dataset.Dataset, root: str | None = None) -> "Warehouse":
        """Create a warehouse seeded with a dataset's tables, whose files are never modified.

        Without `root`, the warehouse is created in scratch space and lasts only for the session.
        """
        seed_tables = [name for name in data.names() if name in LAYOUTS]
        origins = {name: data.source(name) for name in seed_tables}
        return cls(data.spark, root or Scratch(data.spark).path, origins)

    def as_dataset(self, data: dataset.Dataset) -> dataset.Dataset:
        """Return `data` with this warehouse's tables overriding its own, for the named queries."""
        tables = {name: self.table(name) for name in LAYOUTS if name in dataset.SCHEMAS}
        existing_tables = {
            name: table for name, table in tables.items() if table.exists()
        }
        return dataset.Dataset(self.spark, data.folder, existing_tables)

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        """Return a table registered in `LAYOUTS`, or a custom table with the given `layout`."""
        path = f"{self.root}/{name}"
        table_cls = StoredLog if name == dataset.LOG else Table
        return table_cls(
            self.spark, path, layout or LAYOUTS[name], self._origins.get(name)
        )

    def landing(self, name: str, folder: str | None = None) -> Table:
        """Return the NDJSON table of log rows in `folder`, or under `name` in the landing zone."""
        return Table(self.spark, folder or f"{self.root}/raw/{name}", LANDING_LAYOUT)

    @property
    def landing_folders(self) -> list[str]:
        """The default output directories for pulls, backfills and landed runs."""
        names = PULL.query_name, BACKFILL.query_name, "runs"
        return [self.landing(name).path for name in names]

    @property
    def log(self) -> StoredLog:
        """The append-only log: one row for each record ingested by each run."""
        return self.table(dataset.LOG)

    @property
    def current(self) -> Table:
        """The current table: one row per incident."""
        return self.table(dataset.CURRENT)

    @property
    def watermarks(self) -> Table:
        """The watermark table: the timestamp from which each source's next pull resumes."""
        return self.table(dataset.WATERMARKS)

    def report(self, name: str, findings: DataFrame, token: str = "") -> DataFrame:
        """Append `findings` to table `name`, log a sample as a warning, and return the new rows."""
        table = self.table(name)
        appended = table.append(findings, token)
        if examples := appended.head(_LOGGED_FINDINGS):
            logger.warning("New rows in %s, such as %s", table.path, examples)
        return appended

    def star_schema(
        self, built_at: datetime | None = None, derive: Collection[str] = ()
    ) -> StarSchema:
        """Load the stored marts, recomputing any that are listed in `derive` or have no table."""
        star = StarSchema(self.log, self.current.read(), built_at)
        for name in MARTS:
            if name not in derive and (table := self.table(name)).exists():
                setattr(star, name, table.read())
        return star

    def create_views(self) -> list[str]:
        """Register each existing table as a Spark SQL temporary view, and return the view names."""
        names = [name for name in LAYOUTS if self.table(name).exists()]
        for name in names:
            self.table(name).read().createOrReplaceTempView(name)
        return names
